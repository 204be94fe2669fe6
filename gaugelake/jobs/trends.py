"""Snapshot the temperature trend over all years in Gold after each load."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.periods import Month
from gaugelake.plans.climate.trends import fit_annual_trend
from gaugelake.schemas import DOUBLE, INT, STRING, schema
from gaugelake.sinks.lakehouse import gold_table
from gaugelake.sinks.table import ParquetTable

BY_LOAD = ("load_year", "load_month")
TREND_HISTORY = schema(
    element=STRING,
    year_count=INT,
    first_year=INT,
    last_year=INT,
    slope_c_per_decade=DOUBLE,
    r_squared=DOUBLE,
    warmest_year=INT,
    coldest_year=INT,
    load_year=INT,
    load_month=INT,
)


def refresh_trends(
    spark: SparkSession, gold_path: str, year: int, month: int
) -> DataFrame:
    """Fit the temperature trend over all years in Gold, then write and return it.

    ``year`` and ``month`` identify the triggering load and do not filter the input. A rerun for the
    same load overwrites its partition. Partial years have the same weight as full years.
    """
    load_period = Month.checked(year, month)
    annual_table = gold_table(spark, gold_path, "annual_temperature_trends")
    annual_table.recover()
    if not annual_table.is_intact():
        raise FileNotFoundError(
            f"no complete table at {annual_table.path}; refresh Gold first"
        )
    trends = fit_annual_trend(annual_table.read()).withColumns(
        dict(zip(BY_LOAD, map(F.lit, load_period)))
    )
    history_table = trend_history_table(spark, gold_path)
    history_table.replace(trends, [load_period])
    return history_table.read([load_period])


def trend_history_table(spark: SparkSession, gold_path: str) -> ParquetTable:
    """Return the trend history table, which has one row per load and element."""
    path = posixpath.join(gold_path, "temperature_trend_history")
    return ParquetTable(spark, path, TREND_HISTORY, BY_LOAD, ("element",))
