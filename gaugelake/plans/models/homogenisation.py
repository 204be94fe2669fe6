"""Pairwise homogenisation of monthly temperatures to correct for relocations and sensor changes.

Nearby stations share weather and climate, so a persistent shift in their difference series is
non-climatic. One pair cannot identify which station shifted, so a breakpoint is attributed to a
station when most of its neighbours confirm it. This follows Menne and Williams, "Homogenization
of Temperature Series via Pairwise Comparisons" (2009).

No table is broadcast, because each grows with the network and is joined again in every iteration.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.elements import TEMPERATURES
from gaugelake.functions import rules
from gaugelake.functions.arrays import array_sum
from gaugelake.functions.dates import month_number
from gaugelake.functions.pairs import find_pairwise_breaks
from gaugelake.operators.nearest import find_nearest_neighbours, get_station_positions
from gaugelake.operators.series import SERIES_KEY, compute_monthly_means
from gaugelake.operators.skew import hint_shuffle_join, salted_join
from gaugelake.schemas import DOUBLE, INT, STRING, schema
from gaugelake.sinks.scratch import materialize
from gaugelake.sources.records import from_records
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

# Neighbours are selected per year. Distant pairs are less correlated, so only large shifts show up.
NEIGHBOURS, RADIUS_M = 5, 2_000_000
NEIGHBOUR_KEY = ("neighbour_id", "element")
# A breakpoint needs a year of data on each side and a shift of MIN_SCORE standard errors.
MIN_MONTHS_PER_SIDE, MIN_SCORE = 12, 5.0
MIN_MONTHS = 2 * MIN_MONTHS_PER_SIDE
# Breakpoints against different neighbours form one event if at most this many months apart.
DATING_TOLERANCE_MONTHS = 3
MIN_CONFIRMING_NEIGHBOURS = 2
# Smaller shifts are within thermometer calibration tolerance.
MIN_SHIFT_C = 0.2

BREAKPOINTS_SCHEMA = schema(
    station_id=STRING, element=STRING, start=INT, shift_c=DOUBLE
)


def homogenised_temperature(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Return the archive's monthly temperatures adjusted for non-climatic shifts."""
    tables = InputTables(spark, tables_dir, scope)
    return homogenise(tables.silver(), tables.stations())


def homogenise(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each monthly mean as ``raw_c`` and ``homogenised_c``, with the adjustment applied.

    Months before a breakpoint are shifted to the level after it, aligning each series with its
    latest segment. One station's breakpoint can mask another's, so detection repeats on the adjusted
    series until it finds nothing new. The loop always terminates because a series can break only
    once per month. ``break_count`` is the number of breakpoints in the series. Stations with a
    ``neighbour_count`` below two are not adjusted.
    """
    monthly_means = compute_monthly_means(
        silver.where(rules.is_plausible()), TEMPERATURES
    )
    series = unadjusted = materialize(_build_unadjusted_series(monthly_means))
    pairs = pairs_to_check = materialize(_build_neighbour_pairs(series, stations))
    breakpoints = from_records(silver.sparkSession, [], BREAKPOINTS_SCHEMA)
    while True:
        detected = hint_shuffle_join(
            _find_candidate_breakpoints(
                _detect_pairwise_breakpoints(series, pairs_to_check)
            )
        )
        candidates = materialize(
            detected.join(breakpoints, [*SERIES_KEY, "start"], "left_anti")
        )
        if candidates.isEmpty():
            break
        breakpoints = materialize(
            breakpoints.union(
                _without_rivals(candidates).select(*BREAKPOINTS_SCHEMA.names)
            )
        )
        series = _append_breakpoints(unadjusted, breakpoints)
        pairs_to_check = _filter_affected_pairs(pairs, candidates)

    neighbour_counts = pairs.groupBy(*SERIES_KEY).agg(
        F.count("*").cast("int").alias("neighbours")
    )
    return (
        series.join(hint_shuffle_join(neighbour_counts), list(SERIES_KEY), "left")
        .select("*", F.inline("months"))
        .withColumn("adjustment_c", _cumulative_adjustment(F.col("number")))
        .select(
            *SERIES_KEY,
            "year",
            "month",
            "raw_c",
            "adjustment_c",
            (F.col("raw_c") + F.col("adjustment_c")).alias("homogenised_c"),
            F.size(F.array_distinct("breaks.start")).alias("break_count"),
            F.coalesce("neighbours", F.lit(0)).alias("neighbour_count"),
        )
    )


def _build_unadjusted_series(monthly_means: DataFrame) -> DataFrame:
    """Return one row per series, with a sorted ``months`` array and an empty ``breaks`` array."""
    raw_c = F.col("mean_c").alias("raw_c")
    month_entry = F.struct(month_number().alias("number"), "year", "month", raw_c)
    return monthly_means.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(month_entry)).alias("months"),
        F.array().cast("array<struct<start: int, shift_c: double>>").alias("breaks"),
    )


def _build_neighbour_pairs(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair each series with its nearest neighbours in each year when both could have a breakpoint.

    Many series are short, so the nearest stations overall may have no overlapping months.
    """
    eligible_years = F.slice(
        "months.year", MIN_MONTHS_PER_SIDE + 1, F.size("months") - MIN_MONTHS + 1
    )
    series_positions = (
        series.where(F.size("months") >= MIN_MONTHS)
        .select(*SERIES_KEY, F.explode(F.array_distinct(eligible_years)).alias("year"))
        .join(hint_shuffle_join(get_station_positions(stations)), "station_id")
    )
    neighbours = find_nearest_neighbours(
        series_positions, NEIGHBOURS, RADIUS_M, within=["element", "year"]
    )
    return neighbours.select(*SERIES_KEY, "neighbour_id").distinct()


def _filter_affected_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep all pairs for series that have a candidate breakpoint or a neighbour with one.

    The inputs for all other series are unchanged, so rechecking them would find nothing new.
    """
    pairs = hint_shuffle_join(pairs)
    changed_keys = candidates.select(*SERIES_KEY)
    adjacent_pairs = pairs.join(
        changed_keys.toDF(*NEIGHBOUR_KEY), list(NEIGHBOUR_KEY), "left_semi"
    )
    return pairs.join(
        changed_keys.union(adjacent_pairs.select(*SERIES_KEY)),
        list(SERIES_KEY),
        "left_semi",
    )


def _cumulative_adjustment(month_index: Column) -> Column:
    """Sum the shifts of all later breakpoints to align a month with the latest segment."""
    later_breakpoints = F.filter("breaks", lambda bp: bp["start"] > month_index)
    return array_sum(later_breakpoints["shift_c"], "double")


def _detect_pairwise_breakpoints(series: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each pair's breakpoints, with each neighbour's detectable month range in ``watches``."""
    adjusted = F.transform(
        "months", lambda month: month["raw_c"] + _cumulative_adjustment(month["number"])
    )
    series_values = F.struct(
        F.col("months.number").alias("numbers"), adjusted.alias("temps")
    )
    target_series = series.select(*SERIES_KEY, series_values.alias("own"))
    neighbour_series = target_series.toDF(*NEIGHBOUR_KEY, "theirs")
    margin = MIN_MONTHS_PER_SIDE
    detectable_range = F.array(F.get("shared", margin), F.element_at("shared", -margin))
    breakpoints = find_pairwise_breaks(F.col("own"), F.col("theirs"), margin, MIN_SCORE)
    # Salt the join to handle skew: co-located stations all share the same few neighbours.
    return (
        salted_join(
            hint_shuffle_join(pairs), neighbour_series, NEIGHBOUR_KEY, ["station_id"]
        )
        .repartition(*SERIES_KEY)
        .join(hint_shuffle_join(target_series), list(SERIES_KEY))
        .withColumn("shared", F.array_intersect("own.numbers", "theirs.numbers"))
        .where(F.size("shared") >= MIN_MONTHS)
        .withColumn(
            "watches",
            F.collect_list(detectable_range).over(Window.partitionBy(*SERIES_KEY)),
        )
        .select(*SERIES_KEY, "neighbour_id", "watches", F.inline(breakpoints))
    )


def _find_candidate_breakpoints(pairwise_breakpoints: DataFrame) -> DataFrame:
    """Return breakpoints confirmed by a majority of the neighbours able to detect them.

    ``witnesses`` holds the ids of the confirming neighbours.
    """
    direction_key = [*SERIES_KEY, "is_rise"]
    window = Window.partitionBy(*direction_key).orderBy("start")
    is_new_event = (
        F.col("start") - F.lag("start").over(window) > DATING_TOLERANCE_MONTHS
    )
    eligible_count = F.size(
        F.filter("watches", lambda span: F.col("start").between(span[0], span[1]))
    )
    return (
        pairwise_breakpoints.withColumn("is_rise", F.col("shift_c") > 0)
        .withColumn("opens_event", is_new_event)
        .withColumn("event", F.count_if("opens_event").over(window))
        .groupBy(*direction_key, "event")
        .agg(
            F.median("start").cast("int").alias("start"),
            F.median("shift_c").alias("shift_c"),
            F.collect_set("neighbour_id").alias("witnesses"),
            F.first("watches").alias("watches"),
        )
        .where(
            (F.size("witnesses") >= MIN_CONFIRMING_NEIGHBOURS)
            & (F.size("witnesses") * 2 > eligible_count)
        )
        .where(F.abs("shift_c") >= MIN_SHIFT_C)
        .select(*SERIES_KEY, "start", "shift_c", "witnesses")
    )


def _without_rivals(candidates: DataFrame) -> DataFrame:
    """Keep only one candidate when the same shift is attributed to both stations in a pair.

    Adjusting both would invert the shift instead of removing it. Prefer the candidate with more
    confirming neighbours, then the higher station id. The other is rechecked in the next iteration.
    """
    priority = F.struct(F.size("witnesses").alias("witnesses"), "station_id").alias(
        "standing"
    )
    prioritised = candidates.withColumn("claim", F.struct(priority, "start", "shift_c"))
    neighbour_candidates = prioritised.select(*SERIES_KEY, "claim").toDF(
        *NEIGHBOUR_KEY, "rival"
    )
    confirmations = prioritised.withColumn("neighbour_id", F.explode("witnesses"))
    deferred = confirmations.join(
        hint_shuffle_join(neighbour_candidates), list(NEIGHBOUR_KEY)
    ).where(
        (F.abs(F.col("rival.start") - F.col("start")) < MIN_MONTHS_PER_SIDE)
        & (F.col("rival.shift_c") * F.col("shift_c") < 0)
        & (F.col("rival.standing") > F.col("claim.standing"))
    )
    return candidates.join(
        hint_shuffle_join(deferred), BREAKPOINTS_SCHEMA.names, "left_anti"
    )


def _append_breakpoints(series: DataFrame, breakpoints: DataFrame) -> DataFrame:
    sorted_breakpoints = F.sort_array(
        F.collect_list(F.struct("start", "shift_c"))
    ).alias("found")
    return (
        hint_shuffle_join(series)
        .join(
            breakpoints.groupBy(*SERIES_KEY).agg(sorted_breakpoints),
            list(SERIES_KEY),
            "left",
        )
        .withColumn("breaks", F.concat("breaks", F.coalesce("found", F.array())))
        .drop("found")
    )
