"""Orchestrate end-to-end runs: the one-time historical load, monthly runs and catch-up runs."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from time import sleep
from typing import TypeVar

from pyspark.sql import SparkSession

from gaugelake.jobs.gold import GoldReport, refresh_gold
from gaugelake.jobs.history import (
    FAILED,
    INCOMPLETE,
    RUN_RECORDS,
    SUCCEEDED,
    run_log_table,
)
from gaugelake.jobs.silver import LoadConflictError, LoadReport, append_month, backfill
from gaugelake.jobs.trends import refresh_trends
from gaugelake.periods import ARCHIVE_YEARS, Month, format_months
from gaugelake.sinks.lakehouse import Lakehouse, silver_table
from gaugelake.sinks.load_log import LoadLog, LoadSource
from gaugelake.sources.csv_reports import (
    CsvFiles,
    list_delivered_months,
    month_folder_path,
)
from gaugelake.sources.records import from_records

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Retry a failed step twice with exponential backoff, starting at two minutes.
MAX_RETRIES = 2
FIRST_RETRY_SECONDS = 120.0
RETRY_BACKOFF = 2.0


@dataclass(frozen=True)
class RunReport:
    """Results of the Silver and Gold steps of a successful run."""

    silver: LoadReport
    gold: GoldReport

    def __str__(self) -> str:
        return f"Silver {self.silver}\n{self.gold}"


@dataclass(frozen=True)
class MonthsReport:
    """Results of a successful multi-month run: each month's load and the Gold refresh."""

    loads: dict[Month, LoadReport]
    gold: GoldReport

    def __str__(self) -> str:
        return "".join(
            f"{month} {report}\n" for month, report in self.loads.items()
        ) + str(self.gold)


def historical_load(
    spark: SparkSession,
    source_path: str,
    silver_path: str,
    gold_path: str,
    year_start: int = ARCHIVE_YEARS.first,
    year_end: int = ARCHIVE_YEARS.last,
) -> RunReport:
    """Backfill Silver from the archive's CSV files and, if that succeeds, build Gold from it."""
    load_report = backfill(spark, source_path, silver_path, year_start, year_end)
    return RunReport(load_report, refresh_gold(spark, silver_path, gold_path))


def monthly_run(
    spark: SparkSession,
    base_path: str,
    year: int,
    month: int,
    reprocess: bool = False,
    retry_seconds: float = FIRST_RETRY_SECONDS,
    origin: str = "manual",
) -> RunReport:
    """Append a month from the landing zone to Silver, refresh Gold and record the outcome.

    Also use this to load a missed month or restart an interrupted run: the Silver load is skipped
    if the month is complete. ``reprocess`` overwrites a loaded month from its folder's current files.
    An invalid period is rejected before anything is written; any other failure is recorded and
    raised. If other months are in doubt, the run is recorded as incomplete and lists them.
    """
    period = Month.checked(year, month)
    lake = Lakehouse(base_path)
    load = partial(_load_month, spark, lake, reprocess=reprocess)
    report = _run_months(spark, lake, [period], load, retry_seconds, origin)
    return RunReport(report.loads[period], report.gold)


def scheduled_run(spark: SparkSession, base_path: str) -> RunReport:
    """Run the monthly pipeline for the last complete month. This is the scheduler entry point."""
    return monthly_run(spark, base_path, *_last_complete_month(), origin="schedule")


def load_missed_months(
    spark: SparkSession, base_path: str, retry_seconds: float = FIRST_RETRY_SECONDS
) -> MonthsReport:
    """Load every delivered month that is missing or incomplete in Silver, then refresh Gold once.

    A month is incomplete if its load was interrupted or new files have landed since. Complete months
    are skipped, so callers need not identify the missed runs. A failed month does not block the
    others. The current month is excluded: its files are still arriving, and loading it now would
    cause its scheduled run to skip it. A reloaded month contains only the rows from its own folder,
    so rerun late row recovery afterwards.
    """
    lake = Lakehouse(base_path)
    last_month = _last_complete_month()
    months = [
        month
        for month in list_delivered_months(spark, lake.landing_path)
        if month <= last_month
    ]
    if not months:
        raise FileNotFoundError(
            f"no month that has ended was delivered to {lake.landing_path}"
        )
    load_sources = LoadLog(silver_table(spark, lake.silver_path)).origins()

    def load(month: Month) -> LoadReport:
        folder = CsvFiles(spark, month_folder_path(lake.landing_path, month))
        return _load_month(
            spark, lake, month, reprocess=_has_new_data(folder, load_sources.get(month))
        )

    return _run_months(spark, lake, months, load, retry_seconds, origin="catch-up")


def _load_month(
    spark: SparkSession, lake: Lakehouse, month: Month, reprocess: bool
) -> LoadReport:
    source_path = month_folder_path(lake.landing_path, month)
    return append_month(spark, source_path, lake.silver_path, *month, reprocess)


def _has_new_data(folder: CsvFiles, load_source: LoadSource | None) -> bool:
    """Return whether a folder has new data since its last load. File expiry is not a change."""
    if load_source is None or load_source.source != folder.path:
        return False
    current_files = set(folder.names())
    loaded_files = set(load_source.files)
    if current_files - loaded_files and loaded_files - current_files:
        raise LoadConflictError(
            f"{folder.path} has new files but lacks some that were loaded. "
            "If it holds the whole month, reprocess that month."
        )
    return (
        current_files >= loaded_files
        and folder.total_bytes() != load_source.total_bytes
    )


def _run_months(
    spark: SparkSession,
    lake: Lakehouse,
    months: Sequence[Month],
    load: Callable[[Month], LoadReport],
    retry_seconds: float,
    origin: str,
) -> MonthsReport:
    """Load each month, refresh Gold unless all loads failed, and log one run record per month."""
    request = {
        "request_id": uuid.uuid4().int >> 65,
        "origin": origin,
        "requested_at": _now(),
    }
    load_reports: dict[Month, LoadReport] = {}
    errors: dict[Month, Exception] = {}
    for month in months:
        try:
            load_reports[month] = _with_retries(partial(load, month), retry_seconds)
        except Exception as error:
            errors[month] = error

    gold_report = None
    try:
        if load_reports:
            gold_report = _with_retries(
                partial(_refresh_month_gold, spark, lake, max(load_reports)),
                retry_seconds,
            )
    except Exception as error:
        errors |= dict.fromkeys(load_reports, error)

    records = [
        {**month._asdict(), **request, "finished_at": _now()}
        | _load_metrics(load_reports.get(month))
        | (
            _failure_fields(errors[month])
            if month in errors
            else _completion_fields(gold_report)
        )
        for month in months
    ]
    run_log_table(spark, lake.runs_path).append(
        from_records(spark, records, RUN_RECORDS)
    )
    if errors:
        raise errors[min(errors)]
    return MonthsReport(load_reports, gold_report)


def _refresh_month_gold(
    spark: SparkSession, lake: Lakehouse, month: Month
) -> GoldReport:
    report = refresh_gold(spark, lake.silver_path, lake.gold_path, *month)
    refresh_trends(spark, lake.gold_path, *month)
    return report


def _with_retries(step: Callable[[], Result], initial_delay_seconds: float) -> Result:
    for attempt in range(MAX_RETRIES):
        try:
            return step()
        except LoadConflictError:
            raise
        except Exception as error:
            delay_seconds = initial_delay_seconds * RETRY_BACKOFF**attempt
            log.warning("step failed, trying again in %.0f s: %s", delay_seconds, error)
            sleep(delay_seconds)
    return step()


def _load_metrics(load: LoadReport | None) -> dict[str, object]:
    if load is None:
        return {}
    return {
        "append_outcome": load.outcome,
        "rows_read": load.rows_read,
        "rows_written": load.rows_written,
        "rows_filtered": load.rows_filtered,
    }


def _failure_fields(error: Exception) -> dict[str, object]:
    return {"status": FAILED, "error": f"{type(error).__name__}: {error}"}


def _completion_fields(gold_report: GoldReport) -> dict[str, object]:
    incomplete_months = format_months(gold_report.months_in_doubt)
    return {
        "status": INCOMPLETE if incomplete_months else SUCCEEDED,
        "error": (
            f"Silver months in doubt: {incomplete_months}"
            if incomplete_months
            else None
        ),
        "silver_rows": gold_report.silver_rows,
        "temperature_rows": gold_report.table_rows["annual_temperature_trends"],
        "precipitation_rows": gold_report.table_rows["monthly_precipitation"],
        "coverage_rows": gold_report.table_rows["station_coverage"],
    }


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _last_complete_month() -> Month:
    return Month.before(_now().date())
