"""Year-over-year volume checks that flag missing, low or high monthly row counts per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.functions.dates import month_number
from gaugelake.periods import YearRange
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def monthly_volume_check(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Compare each country's monthly row counts in the archive year over year."""
    return check_monthly_volume(
        InputTables(spark, tables_dir, scope).silver(), scope.years
    )


def check_monthly_volume(silver: DataFrame, years: YearRange) -> DataFrame:
    """Return the row count, prior-year count and status per country for every month in ``years``.

    The baseline is the same calendar month because many stations report only in one season.
    """
    country_counts = (
        silver.where(rules.has_station() & rules.in_years(years))
        .groupBy(rules.country_code(), month_number().alias("month_number"))
        .count()
        .groupBy("country_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month_number", "count"))).alias(
                "counts"
            )
        )
    )
    current_year_count, prior_year_count = (
        F.coalesce(F.try_element_at("counts", month_number() - lag_months), F.lit(0))
        for lag_months in (0, 12)
    )
    row_count = F.col("row_count")
    prior_count = F.col("prior_count")
    status = (
        F.when(prior_count.isNull() | (prior_count == 0), "no_baseline")
        .when(row_count == 0, "missing")
        .when(row_count * 2 < prior_count, "low")
        .when(row_count > prior_count * 2, "high")
        .otherwise("ok")
    )
    return (
        country_counts.withColumn(
            "year", F.explode(F.sequence(F.lit(years.first), F.lit(years.last)))
        )
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn("row_count", current_year_count)
        .withColumn(
            "prior_count", F.when(F.col("year") > years.first, prior_year_count)
        )
        .withColumn("status", status)
        .drop("counts")
    )
