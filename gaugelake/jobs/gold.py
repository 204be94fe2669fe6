"""Build and write the Gold tables from Silver."""

import logging
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators.gold import GOLD_TABLES, station_totals
from gaugelake.periods import Month, format_months
from gaugelake.sinks.journal import Partition
from gaugelake.sinks.lakehouse import gold_table, months_in_doubt, silver_table
from gaugelake.sinks.scratch import cached, scratch_path
from gaugelake.sinks.table import WHOLE_TABLE, ParquetTable
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldReport:
    """Metrics for a Gold job: Silver rows read and the resulting row count of each table.

    Any Silver rows missing from ``months_in_doubt`` are also missing from Gold until reloaded.
    """

    silver_rows: int
    table_rows: dict[str, int]
    period: Month | None = None
    months_in_doubt: tuple[Month, ...] = ()

    def __str__(self) -> str:
        incomplete_months = format_months(self.months_in_doubt)
        status = (
            f"incomplete for {incomplete_months}" if incomplete_months else "complete"
        )
        label = f" after {self.period}" if self.period else ""
        table_counts = ", ".join(
            f"{name} {count:,}" for name, count in self.table_rows.items()
        )
        return f"Gold {status}{label}: {self.silver_rows:,} Silver rows read; rows in {table_counts}"


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    year: int | None = None,
    month: int | None = None,
) -> GoldReport:
    """Rebuild the three Gold tables from all of Silver, overwriting all existing rows.

    ``year`` and ``month`` identify the load that triggered the refresh and only label the report.
    """
    period = None if year is None and month is None else Month.checked(year, month)
    silver = _get_silver_table(spark, silver_path)
    return _publish(silver, WHOLE_TABLE, gold_path, ParquetTable.replace, period)


def update_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    changed_months: Iterable[Month],
) -> GoldReport:
    """Incrementally update Gold, reading only the Silver years that contain ``changed_months``.

    No Gold row spans two years, so replacing those years is equivalent to a full refresh: groups
    are inserted, updated and deleted, and min/max no longer reflect deleted readings. Falls back
    to a full refresh if any table is missing or was left incomplete by an interrupted refresh.
    """
    years = sorted({Month.checked(*month).year for month in changed_months})
    for name in GOLD_TABLES:
        table = gold_table(spark, gold_path, name)
        table.recover()
        if not table.is_intact():
            log.warning(
                "%s is missing or incomplete, so Gold is rebuilt from all of Silver",
                name,
            )
            return refresh_gold(spark, silver_path, gold_path)

    def replace_years(table: ParquetTable, rows: DataFrame) -> int:
        unchanged_rows = table.read().where(~F.col("year").isin(years))
        return table.rewrite(unchanged_rows.unionByName(rows))

    changed_partitions = [(year,) for year in years]
    return _publish(
        _get_silver_table(spark, silver_path),
        changed_partitions,
        gold_path,
        replace_years,
    )


def describe_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Return the row count, number of Silver rows covered and year range of each Gold table."""
    summaries = [
        gold_table(spark, gold_path, name)
        .read()
        .agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(definition.records_column), F.lit(0)).alias(
                "records_covered"
            ),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        for name, definition in GOLD_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def read_all_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Union the Gold tables with a ``table_name`` column, filling missing columns with null."""
    tables = [
        gold_table(spark, gold_path, name)
        .read()
        .select(F.lit(name).alias("table_name"), "*")
        for name in GOLD_TABLES
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    ).select(
        *("table_name", "year", "month", "element"),
        *("avg_temp_c", "min_temp_c", "max_temp_c"),
        *("total_mm", "avg_mm", "station_count", "record_count"),
        *("active_stations", "total_records", "elements_covered", "countries_covered"),
    )


def gold_annual_temperature_trends(
    spark: SparkSession,
    tables_dir: str,
    gold_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Write the annual temperature table directly from the archive table and return it."""
    return _write_from_archive(
        spark, tables_dir, gold_path, "annual_temperature_trends", scope
    )


def gold_monthly_precipitation(
    spark: SparkSession,
    tables_dir: str,
    gold_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Write the monthly precipitation table directly from the archive table and return it."""
    return _write_from_archive(
        spark, tables_dir, gold_path, "monthly_precipitation", scope
    )


def gold_station_coverage(
    spark: SparkSession,
    tables_dir: str,
    gold_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Write the station coverage table directly from the archive table and return it."""
    return _write_from_archive(spark, tables_dir, gold_path, "station_coverage", scope)


def _publish(
    silver: ParquetTable,
    partitions: Collection[Partition],
    gold_path: str,
    write_fn: Callable[[ParquetTable, DataFrame], int],
    period: Month | None = None,
) -> GoldReport:
    """Scan ``partitions`` once and write the three Gold tables concurrently with ``write_fn``."""
    spark = silver.spark
    rows = silver.read(partitions)
    with cached(station_totals(rows)) as totals, ThreadPoolExecutor() as pool:
        # Trigger the expensive scan first, so the existing tables stay readable until it succeeds.
        silver_row_count = totals.agg(F.sum("row_count")).first()[0] or 0

        def write_table(name: str) -> int:
            return write_fn(
                gold_table(spark, gold_path, name), GOLD_TABLES[name].build(totals)
            )

        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_table), name)
            for name in GOLD_TABLES
        }
        table_row_counts = {name: future.result() for name, future in futures.items()}
    report = GoldReport(
        silver_row_count, table_row_counts, period, tuple(months_in_doubt(silver))
    )
    log.log(logging.WARNING if report.months_in_doubt else logging.INFO, "%s", report)
    return report


def _write_from_archive(
    spark: SparkSession,
    tables_dir: str,
    gold_path: str | None,
    name: str,
    scope: ReportScope,
) -> DataFrame:
    rows = GOLD_TABLES[name].from_silver(InputTables(spark, tables_dir, scope).silver())
    table = gold_table(spark, gold_path or scratch_path(spark, "gold"), name)
    # rewrite() keeps the previous version readable while the archive is being scanned.
    table.rewrite(rows)
    return table.read()


def _get_silver_table(spark: SparkSession, silver_path: str) -> ParquetTable:
    silver = silver_table(spark, silver_path)
    if not silver.exists():
        raise FileNotFoundError(
            f"no Silver table at {silver_path}; Gold is left as it was"
        )
    silver.recover()
    return silver
