"""Gold metrics by country. As in Gold, all Silver rows are weighted equally."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.elements import PRECIPITATION, TEMPERATURES
from gaugelake.functions import rules
from gaugelake.operators.gold import (
    mean_of_totals,
    station_totals,
    sum_scaled_totals,
    aggregate_totals,
)
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def country_annual_temperature(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Return the archive's annual mean temperatures by country, including country names."""
    tables = InputTables(spark, tables_dir, scope)
    return temperature_by_country(tables.silver(), tables.countries())


def temperature_by_country(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each country's annual mean TMAX and TMIN, with the year-over-year change."""
    temperatures = silver.where(rules.has_station() & rules.is_element(TEMPERATURES))
    annual_means = (
        aggregate_totals(temperatures, ["year", "element", "station_id"])
        .groupBy(rules.country_code(), "year", "element")
        .agg(
            mean_of_totals().alias("avg_temp_c"),
            F.count("*").alias("station_count"),
            F.sum("row_count").alias("record_count"),
        )
    )
    prior_year_window = (
        Window.partitionBy("country_code", "element")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    yoy_change = F.col("avg_temp_c") - F.max("avg_temp_c").over(prior_year_window)
    return annual_means.join(countries, "country_code", "left").select(
        "country_code",
        "year",
        "element",
        "country_name",
        "avg_temp_c",
        F.round(yoy_change, 2).alias("change_c"),
        "station_count",
        "record_count",
    )


def precipitation_rollup(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Return the archive's precipitation by country, year and month, with subtotals and totals."""
    return roll_up_precipitation(InputTables(spark, tables_dir, scope).silver())


def roll_up_precipitation(silver: DataFrame) -> DataFrame:
    """Return PRCP and SNOW metrics at the month, year, country and total grains.

    Rolled-up dimensions are filled with ``ALL`` for country and 0 for year and month. Reports
    without a station are assigned to the country ``unknown``.
    """
    rollup_cols = ["element", "country_code", "year", "month"]
    grain = (
        F.when(F.col("month").isNotNull(), "month")
        .when(F.col("year").isNotNull(), "year")
        .when(F.col("country_code").isNotNull(), "country")
        .otherwise("total")
    )
    return (
        station_totals(silver.where(rules.is_element(PRECIPITATION)))
        .withColumn("country_code", F.coalesce(rules.country_code(), F.lit("unknown")))
        .groupingSets(
            [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)],
            *rollup_cols,
        )
        .agg(
            sum_scaled_totals().alias("total_mm"),
            mean_of_totals().alias("avg_mm"),
            F.count_distinct("station_id").alias("station_count"),
            F.sum("row_count").alias("record_count"),
        )
        .select(
            "element",
            grain.alias("grain"),
            *rollup_cols[1:],
            "total_mm",
            "avg_mm",
            "station_count",
            "record_count",
        )
        .fillna({"country_code": "ALL", "year": 0, "month": 0})
    )
