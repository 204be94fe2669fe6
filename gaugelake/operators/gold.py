"""Aggregations for the three Gold tables.

All three can be derived from ``station_totals``, so a refresh scans Silver once. Its grain is fine
enough to count stations exactly, and coarse enough that a high-volume station pre-aggregates to a
few rows before the shuffle. All Silver rows have equal weight, including duplicates and rows from
unknown stations.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake import schemas
from gaugelake.elements import PRECIPITATION, TEMPERATURES, TRACKED
from gaugelake.functions import rules
from gaugelake.functions.units import WIDE_INTEGER, to_standard_units, rounded_mean

STATION_MONTH = ("year", "month", "element", "station_id")


def station_totals(silver: DataFrame) -> DataFrame:
    """Aggregate Silver to one row per year, month, element and station id."""
    return aggregate_totals(silver, STATION_MONTH)


def aggregate_totals(silver: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return the count, sum, minimum and maximum of each group's values, in reported units."""
    return silver.groupBy(*grain).agg(
        F.count("*").alias("row_count"),
        F.sum("value").alias("value_sum"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def mean_of_totals() -> Column:
    """Aggregate totals of one element into their mean per row, to two decimals."""
    return rounded_mean(_value_sum(), F.sum("row_count"))


def sum_scaled_totals() -> Column:
    """Aggregate totals of one element into their sum in degrees or millimetres."""
    return to_standard_units(_value_sum())


def annual_temperature_trends(totals: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum TMAX and TMIN of each year in degrees Celsius."""
    return (
        totals.where(rules.is_element(TEMPERATURES))
        .groupBy("year", "element")
        .agg(
            mean_of_totals().alias("avg_temp_c"),
            to_standard_units(F.min("lowest")).alias("min_temp_c"),
            to_standard_units(F.max("highest")).alias("max_temp_c"),
            F.sum("row_count").alias("record_count"),
        )
    )


def monthly_precipitation(totals: DataFrame) -> DataFrame:
    """Return the total and mean precipitation and snowfall of each month in millimetres."""
    return (
        totals.where(rules.is_element(PRECIPITATION))
        .groupBy("year", "month", "element")
        .agg(
            sum_scaled_totals().alias("total_mm"),
            mean_of_totals().alias("avg_mm"),
            F.count("station_id").alias("station_count"),
            F.sum("row_count").alias("record_count"),
        )
    )


def station_coverage(totals: DataFrame) -> DataFrame:
    """Return each year's station, record and country counts, and the elements covered."""
    elements = sorted(TRACKED)
    station_years = totals.groupBy("year", "station_id").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.bool_or(F.col("element") == element).alias(element)
            for element in elements
        ),
    )
    covered_elements = [F.when(F.bool_or(element), element) for element in elements]
    return station_years.groupBy("year").agg(
        F.count("station_id").alias("active_stations"),
        F.sum("row_count").alias("total_records"),
        F.array_compact(F.array(*covered_elements)).alias("elements_covered"),
        F.count_distinct(rules.country_code()).alias("countries_covered"),
    )


def _value_sum() -> Column:
    return F.sum(F.col("value_sum").cast(WIDE_INTEGER))


class GoldTableDefinition(NamedTuple):
    """A Gold table definition: ``build`` computes the table from totals at ``grain`` or finer.

    It is stored sorted by ``keys``, and ``records_column`` counts each row's source Silver rows.
    """

    build: Callable[[DataFrame], DataFrame]
    grain: tuple[str, ...]
    schema: StructType
    keys: tuple[str, ...]
    records_column: str

    def from_silver(self, silver: DataFrame) -> DataFrame:
        """Build this table directly from Silver, reading and shuffling only the data it needs."""
        return self.build(aggregate_totals(silver, self.grain))


GOLD_TABLES = {
    "annual_temperature_trends": GoldTableDefinition(
        annual_temperature_trends,
        grain=("year", "element"),
        schema=schemas.ANNUAL_TEMPERATURE_TRENDS,
        keys=("year", "element"),
        records_column="record_count",
    ),
    "monthly_precipitation": GoldTableDefinition(
        monthly_precipitation,
        grain=STATION_MONTH,
        schema=schemas.MONTHLY_PRECIPITATION,
        keys=("year", "month", "element"),
        records_column="record_count",
    ),
    "station_coverage": GoldTableDefinition(
        station_coverage,
        grain=("year", "element", "station_id"),
        schema=schemas.STATION_COVERAGE,
        keys=("year",),
        records_column="total_records",
    ),
}
