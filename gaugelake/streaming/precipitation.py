"""Streaming precipitation aggregates: the monthly Gold table and wet spells.

Both streams append each pre-aggregated micro-batch to a state table and recompute the affected
output from it. Unlike a streaming aggregation, this also allows output rows to be deleted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugelake.elements import PRCP, PRECIPITATION, WET_DAY_TENTHS
from gaugelake.functions import rules
from gaugelake.operators.gold import monthly_precipitation
from gaugelake.operators.landing import is_first_delivery, parse_landing_lines
from gaugelake.operators.streaks import find_streaks
from gaugelake.periods import ALL_YEARS, Month, YearRange
from gaugelake.schemas import BIGINT, DATE, DOUBLE, INT, STRING, schema
from gaugelake.sinks.lakehouse import gold_table
from gaugelake.sinks.scratch import cached
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.tables import ARCHIVE_SCOPE, ReportScope
from gaugelake.streaming.runner import (
    ExactlyOnceAppender,
    StreamState,
    run_incremental_stream,
)

DELIVERY_TOTALS_SCHEMA = schema(
    delivery=INT,
    element=STRING,
    station_id=STRING,
    row_count=BIGINT,
    value_sum=BIGINT,
    year=INT,
    month=INT,
)
WET_DAYS_SCHEMA = schema(
    station_id=STRING, obs_date=DATE, value=INT, year=INT, month=INT
)
WET_SPELLS_SCHEMA = schema(
    station_id=STRING,
    start_date=DATE,
    end_date=DATE,
    days=INT,
    total_mm=DOUBLE,
    year=INT,
    month=INT,
)
MIN_SPELL_DAYS = 2


def stream_gold_precipitation(
    spark: SparkSession, tables_dir: str, work_path: str | None = None
) -> DataFrame:
    """Stream the landing table and return the resulting monthly precipitation table."""
    gold_path = run_incremental_stream(
        spark, tables_dir, start_gold_precipitation, work_path
    )
    return gold_table(spark, gold_path, "monthly_precipitation").read()


def start_gold_precipitation(
    lines: DataFrame, gold_path: str, state: StreamState
) -> StreamingQuery:
    """Start a stream that updates Gold ``monthly_precipitation`` only for months with new data.

    Each month uses only its highest-numbered delivery, which supersedes earlier ones as soon as
    its first line arrives, even if it has no valid lines.
    """
    spark = lines.sparkSession
    gold = gold_table(spark, gold_path, "monthly_precipitation")
    state_table = ParquetTable(
        spark,
        f"{state.path}/delivery_totals",
        DELIVERY_TOTALS_SCHEMA,
        MONTH_PARTITION_COLUMNS,
    )
    append_batch = ExactlyOnceAppender(state_table, state)

    def update_monthly_totals(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_delivery_totals(batch_df)) as totals:
            affected_months = state_table.partitions_of(totals)
            append_batch(totals, batch_id)
        gold.recover()
        unchanged_df = gold.read().where(~state_table.is_in(affected_months))
        updated_df = monthly_precipitation(
            _get_latest_delivery_totals(state_table.read(affected_months))
        )
        gold.rewrite(unchanged_df.unionByName(updated_df))

    return state.for_each_batch(lines, update_monthly_totals)


def stream_wet_spells(
    spark: SparkSession,
    tables_dir: str,
    work_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Stream the landing table and return each station's wet spells."""
    start_query = partial(start_wet_spells, years=scope.feed_years)
    return (
        _wet_spells_table(
            spark, run_incremental_stream(spark, tables_dir, start_query, work_path)
        )
        .read()
        .drop(*MONTH_PARTITION_COLUMNS)
    )


def start_wet_spells(
    lines: DataFrame, table_path: str, state: StreamState, years: YearRange = ALL_YEARS
) -> StreamingQuery:
    """Start a stream that tracks each station's consecutive wet days, including ongoing spells.

    Only first deliveries are used. Late data can extend a spell or merge two, replacing the old
    rows. A day's amount is its maximum reading, so a wet day never becomes dry and dry readings
    need not be stored. Spells are partitioned by end month, and each micro-batch recomputes only
    those that contain or are adjacent to its dates.
    """
    spark = lines.sparkSession
    table = _wet_spells_table(spark, table_path)
    state_table = ParquetTable(
        spark, f"{state.path}/wet_days", WET_DAYS_SCHEMA, MONTH_PARTITION_COLUMNS
    )
    wet_readings = parse_landing_lines(lines.where(is_first_delivery())).where(
        rules.is_clean()
        & rules.has_station()
        & rules.in_years(years)
        & (F.col("element") == PRCP)
        & (F.col("value") >= WET_DAY_TENTHS)
    )

    def update_spells(batch_df: DataFrame, _batch_id: int) -> None:
        table.recover()
        with cached(_aggregate_daily_max(batch_df)) as wet_days:
            if affected_months := state_table.partitions_of(wet_days):
                # Replays are safe: appending a batch twice does not change any daily maximum.
                state_table.append(wet_days)
                _recompute_wet_spells(
                    table, state_table, wet_days, Month(*affected_months[0])
                )

    readings = wet_readings.select(
        "station_id", "obs_date", "value", *MONTH_PARTITION_COLUMNS
    )
    return state.for_each_batch(readings, update_spells)


def _aggregate_delivery_totals(lines: DataFrame) -> DataFrame:
    """Aggregate station totals per delivery. Excluded lines produce a row with a null element."""
    is_included = (
        rules.is_clean() & rules.is_element(PRECIPITATION) & rules.in_own_folder()
    )
    reading = F.when(is_included, F.struct("element", "station_id", "value"))
    year, month = rules.folder_period(F.col("folder"))
    return (
        parse_landing_lines(lines, keep_blank=True)
        .select("folder", "delivery", F.inline(F.array(reading)))
        .groupBy("folder", "delivery", "element", "station_id")
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("value_sum"))
        .withColumns({"year": year, "month": month})
        .where(F.col("month").between(1, 12))
    )


def _get_latest_delivery_totals(delivery_totals: DataFrame) -> DataFrame:
    """Return the station totals from each month's highest-numbered delivery."""
    latest_deliveries = delivery_totals.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        F.max("delivery").alias("delivery")
    )
    # The broadcast side is small: one row per month.
    return (
        delivery_totals.join(
            F.broadcast(latest_deliveries), [*MONTH_PARTITION_COLUMNS, "delivery"]
        )
        .groupBy(*MONTH_PARTITION_COLUMNS, "element", "station_id")
        .agg(
            F.sum("row_count").alias("row_count"), F.sum("value_sum").alias("value_sum")
        )
    )


def _recompute_wet_spells(
    table: ParquetTable,
    state_table: ParquetTable,
    new_days: DataFrame,
    first_month: Month,
) -> None:
    """Recompute spells containing or adjacent to ``new_days``, all in ``first_month`` or later."""
    min_end_month = Month.before(first_month.span()[0])
    recent_spells = table.read(
        [month for month in table.all_stored() if month >= min_end_month]
    ).alias("spell")
    join_condition = F.expr(
        "spell.station_id = day.station_id AND obs_date BETWEEN start_date - 1 AND end_date + 1"
    )
    superseded_spells = recent_spells.join(
        new_days.alias("day"), join_condition, "left_semi"
    )

    # A wet day adjacent to a new one is either in a superseded spell or isolated.
    adjacent_dates = F.sequence(F.date_sub("obs_date", 1), F.date_add("obs_date", 1))
    affected_days = new_days.select(
        "station_id", F.explode(adjacent_dates).alias("obs_date")
    ).union(
        superseded_spells.select(
            "station_id", F.explode(F.sequence("start_date", "end_date"))
        )
    )
    stored_days = state_table.read(
        state_table.partitions_of(_with_year_month(affected_days, "obs_date"))
    )
    wet_days = _aggregate_daily_max(
        stored_days.join(affected_days, ["station_id", "obs_date"], "left_semi")
    )
    total_mm = (F.sum("value") / 10).alias("total_mm")
    spells = _with_year_month(
        find_streaks(wet_days, ["station_id"], MIN_SPELL_DAYS, total_mm), "end_date"
    )
    with cached(spells):
        table.merge(
            superseded_spells.unionByName(spells), spells, on=["station_id", "end_date"]
        )


def _with_year_month(df: DataFrame, date_column: str) -> DataFrame:
    return df.withColumns({"year": F.year(date_column), "month": F.month(date_column)})


def _aggregate_daily_max(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id", "obs_date", *MONTH_PARTITION_COLUMNS).agg(
        F.max("value").alias("value")
    )


def _wet_spells_table(spark: SparkSession, table_path: str) -> ParquetTable:
    return ParquetTable(
        spark,
        table_path,
        WET_SPELLS_SCHEMA,
        MONTH_PARTITION_COLUMNS,
        ("station_id", "start_date"),
    )
