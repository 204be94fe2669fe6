"""Station reporting completeness, outages and churn."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.functions.dates import days_in_month, days_in_year
from gaugelake.operators.series import (
    MONTH_KEY,
    explode_day_bitmask,
    day_bit,
    is_day_bit_set,
    aggregate_day_bitmasks,
)
from gaugelake.periods import YearRange
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

# A month is complete if at most this many days have no report.
MAX_MISSING_DAYS = 5


def station_completeness(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Measure the annual completeness of each station in the archive."""
    return measure_completeness(InputTables(spark, tables_dir, scope).silver())


def measure_completeness(silver: DataFrame) -> DataFrame:
    """Count the reported days and complete months per station, year and element."""
    monthly_coverage = (
        silver.where(rules.has_station())
        .groupBy(*MONTH_KEY)
        .agg(
            F.bit_count(F.bit_or(day_bit())).alias("days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    is_complete = days_in_month() - F.col("days") <= MAX_MISSING_DAYS
    return monthly_coverage.groupBy("station_id", "year", "element").agg(
        F.sum("days").cast("int").alias("days_reported"),
        (F.sum("days") / days_in_year()).alias("completeness"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_if(is_complete).cast("int").alias("complete_months"),
    )


def station_reporting_gaps(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """List the archive's outages of a week or longer."""
    return find_outages(InputTables(spark, tables_dir, scope).silver())


def find_outages(silver: DataFrame, min_days: int = 7) -> DataFrame:
    """Return each reporting gap of at least ``min_days`` within a station's period of record."""
    day_bits = F.col("day_bits")
    run_starts = day_bits.bitwiseAND(F.bitwise_not(F.shiftleft(day_bits, 1)))
    run_ends = day_bits.bitwiseAND(F.bitwise_not(F.shiftright(day_bits, 1)))
    # Only days next to a missing day or a month boundary can border a gap, so a fully reported
    # month explodes to just two rows.
    boundary_days = explode_day_bitmask(
        aggregate_day_bitmasks(silver, ["station_id", "year", "month"]),
        run_starts.bitwiseOR(run_ends),
    )
    previous_date = F.lag("obs_date").over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        boundary_days.withColumn("gap_start", F.date_add(previous_date, 1))
        .where(is_day_bit_set(run_starts))
        .select(
            "station_id",
            "gap_start",
            F.date_sub("obs_date", 1).alias("gap_end"),
            F.datediff("obs_date", "gap_start").alias("missing_days"),
        )
        .where(F.col("missing_days") >= min_days)
    )


def station_network_churn(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Count each country's new, continuing, returned and lost stations per year of the archive."""
    return count_churn(InputTables(spark, tables_dir, scope).silver(), scope.years)


def count_churn(silver: DataFrame, years: YearRange) -> DataFrame:
    """Count stations per country and year by churn state relative to the previous year.

    A station is ``lost`` in the first year it stops reporting and ``returned`` when it reports
    again. All stations are ``new`` in the first year of ``years``.
    """
    year = F.col("year")
    station_window = Window.partitionBy("station_id").orderBy("year")
    previous_year = F.lag(year).over(station_window)
    next_year = F.lead(year).over(station_window)
    active_years = (
        silver.where(rules.has_station() & rules.in_years(years))
        .select("station_id", "year")
        .distinct()
        .select(
            rules.country_code(),
            "year",
            F.when(previous_year.isNull(), "new")
            .when(previous_year == year - 1, "continuing")
            .otherwise("returned")
            .alias("state"),
            F.when(~next_year.eqNullSafe(year + 1), "lost").alias("next_state"),
        )
    )
    exploded_states = F.posexplode(F.array("state", "next_state")).alias(
        "ahead", "state"
    )
    states = (
        active_years.select("country_code", "year", exploded_states)
        .withColumn("year", year + F.col("ahead"))
        .where(F.col("state").isNotNull() & (year <= years.last))
    )
    return states.groupBy("country_code", "year").agg(
        F.count_if(F.col("state") != "lost").alias("active_stations"),
        *(
            F.count_if(F.col("state") == state).alias(f"{state}_stations")
            for state in ("new", "continuing", "returned", "lost")
        ),
    )
