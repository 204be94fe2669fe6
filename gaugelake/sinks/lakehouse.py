"""Storage paths and table definitions for the lakehouse layers."""

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators.gold import GOLD_TABLES
from gaugelake.periods import Month, Period, format_months
from gaugelake.schemas import SILVER
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable

log = logging.getLogger(__name__)

# Sorting by element and station improves compression and lets readers skip whole row groups.
SERIES_SORT_COLUMNS = ("element", "station_id", "obs_date")


@dataclass(frozen=True)
class Lakehouse:
    """The standard directory layout under a base path."""

    base_path: str

    @property
    def landing_path(self) -> str:
        """Path to the delivered CSV files, in ``YYYY/MM`` directories."""
        return posixpath.join(self.base_path, "landing")

    @property
    def silver_path(self) -> str:
        """Path to the cleaned reports, partitioned as ``year=YYYY/month=M``."""
        return posixpath.join(self.base_path, "silver")

    @property
    def gold_path(self) -> str:
        """Path to the aggregate tables, each in a directory named after the table."""
        return posixpath.join(self.base_path, "gold")

    @property
    def runs_path(self) -> str:
        """Path to the run history, with one record per monthly run."""
        return posixpath.join(self.base_path, "runs")


def silver_table(spark: SparkSession, silver_path: str) -> ParquetTable:
    """Return the Silver table stored at ``silver_path``."""
    return ParquetTable(
        spark, silver_path, SILVER, MONTH_PARTITION_COLUMNS, SERIES_SORT_COLUMNS
    )


def gold_table(spark: SparkSession, gold_path: str, name: str) -> ParquetTable:
    """Return the Gold table ``name``, which is unpartitioned and sorted by its keys."""
    definition = GOLD_TABLES[name]
    path = posixpath.join(gold_path, name)
    return ParquetTable(spark, path, definition.schema, sort_by=definition.keys)


def months_in_doubt(silver: ParquetTable) -> list[Month]:
    """Return the Silver months that may be incomplete until they are reloaded."""
    return sorted(Month(*partition) for partition in silver.journal.in_doubt())


def read_silver(spark: SparkSession, silver_path: str, period: Period) -> DataFrame:
    """Read only the Silver partitions in ``period``, warning if any may be incomplete."""
    silver = silver_table(spark, silver_path)
    months = period.months()
    if in_doubt_months := [
        month for month in months_in_doubt(silver) if month in months
    ]:
        log.warning(
            "these Silver months may be incomplete: %s", format_months(in_doubt_months)
        )
    return silver.read(
        months if len(months) == 1 else {(month.year,) for month in months}
    )


def read_silver_month(
    spark: SparkSession, silver_path: str, year: int, month: int
) -> DataFrame:
    """Read one Silver month, returning an empty DataFrame if its partition does not exist."""
    return read_silver(spark, silver_path, Month.checked(year, month))
