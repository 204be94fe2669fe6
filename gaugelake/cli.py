"""Command-line interface: one subcommand per job, plus ``report`` for the analyses."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugelake.jobs import (
    audit,
    catalog,
    compaction,
    corrections,
    expiry,
    gold,
    history,
    inventory,
    late_rows,
    quarantine,
    replay,
    runs,
    silver,
    trends,
)
from gaugelake.periods import ARCHIVE_YEARS, Month, YearRange
from gaugelake.reports import REPORTS, STREAMS
from gaugelake.session import get_spark_session
from gaugelake.sources.csv_reports import read_reports
from gaugelake.sources.tables import InputTables, ReportScope
from gaugelake.streaming.ingest import start_silver_stream
from gaugelake.streaming.runner import StreamState

PREVIEW_ROWS = 50


def recover_late_rows(
    spark: SparkSession,
    tables_dir: str,
    silver_path: str,
    gold_path: str,
    years: YearRange,
) -> gold.GoldReport:
    """Load late and misrouted reports into the correct Silver partitions, then update Gold.

    If interrupted between the two steps, run ``refresh-gold``: a rerun finds no rows to add.
    """
    landing_df = InputTables(spark, tables_dir).landing_lines()
    recovery = late_rows.recover_late_rows(landing_df, silver_path, years)
    return gold.update_gold(spark, silver_path, gold_path, recovery.changed_months)


def check_expiry(
    spark: SparkSession,
    tables_dir: str,
    silver_path: str,
    retention_days: int = expiry.RETENTION_DAYS,
) -> DataFrame:
    """List landing files with readings missing from Silver, ordered by expiry date."""
    landing_df = InputTables(spark, tables_dir).landing_lines()
    unloaded_files_df = expiry.find_unloaded_files(
        landing_df, silver_path, retention_days
    )
    return unloaded_files_df.orderBy("expires_on", *expiry.FILE_KEY)


def reconcile(
    spark: SparkSession,
    source_path: str,
    silver_path: str,
    gold_path: str,
    year_start: int = ARCHIVE_YEARS.first,
    year_end: int = ARCHIVE_YEARS.last,
) -> DataFrame:
    """Reconcile the archive's CSV files with the Silver and Gold tables by year."""
    years = YearRange(year_start, year_end)
    return audit.reconcile_layers(
        read_reports(spark, source_path), silver_path, gold_path, years
    )


def stream_silver(
    spark: SparkSession,
    landing_path: str,
    silver_path: str,
    state_path: str,
    poll_seconds: int | None = None,
) -> None:
    """Stream landing files into Silver with exactly-once semantics."""
    state = StreamState(state_path, poll_seconds)
    start_silver_stream(spark, landing_path, silver_path, state).awaitTermination()


def stream_table(
    spark: SparkSession,
    stream_name: str,
    tables_dir: str,
    work_path: str,
    scope: ReportScope,
) -> DataFrame:
    """Incrementally update a streaming table with the lines that landed since its last run."""
    return _bind_scope(scope, STREAMS[stream_name])(spark, tables_dir, work_path)


def report(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    scope: ReportScope,
    output_path: str | None = None,
) -> DataFrame:
    """Run an analysis on the input tables, preview the result, and optionally save it in full."""
    result_df = _bind_scope(scope, REPORTS[name])(spark, tables_dir)
    if output_path is None:
        return result_df
    result_df.write.parquet(output_path)
    return spark.read.parquet(output_path)


# Every function parameter after the session is exposed as a command-line option.
COMMANDS: dict[str, Callable[..., object]] = {
    "backfill": silver.backfill,
    "append-month": silver.append_month,
    "refresh-gold": gold.refresh_gold,
    "update-gold": gold.update_gold,
    "refresh-trends": trends.refresh_trends,
    "historical-load": runs.historical_load,
    "monthly-run": runs.monthly_run,
    "scheduled-run": runs.scheduled_run,
    "load-missed-months": runs.load_missed_months,
    "run-history": history.list_runs,
    "replay-requests": replay.run_request_replay,
    "inventory": inventory.silver_inventory,
    "register-tables": catalog.register_tables,
    "compact": compaction.compact_silver,
    "recover-late-rows": recover_late_rows,
    "check-expiry": check_expiry,
    "quarantine": quarantine.rejected_line_quarantine,
    "current-values": corrections.silver_correction_upsert,
    "audit-cleaning": audit.cleaning_audit,
    "reconcile": reconcile,
    "check-gold": audit.compare_with_gold,
    "stream-silver": stream_silver,
    "stream-table": stream_table,
    "report": report,
}

# These parameters are built from several command-line options, all of them optional.
COMPOSITE_OPTIONS = {
    "years": ("first_year", "last_year"),
    "scope": ("first_year", "last_year", "stored_silver"),
}

OPTIONS = {
    "first_year": {
        "type": int,
        "help": f"first year to cover (default {ARCHIVE_YEARS.first})",
    },
    "last_year": {"type": int, "help": "last year to cover (default: the present one)"},
    "stored_silver": {
        "help": "Silver table to take clean rows from, instead of the raw archive"
    },
    "source_path": {"help": "folder of headerless CSV files"},
    "landing_path": {
        "help": "folder that holds the YYYY/MM folders of delivered files"
    },
    "silver_path": {"help": "folder of the Silver table"},
    "gold_path": {"help": "folder that holds the three Gold tables"},
    "base_path": {"help": "folder that holds landing, silver, gold and runs"},
    "runs_path": {"help": "folder of the run log: runs under the base path"},
    "state_path": {"help": "folder in which the stream keeps its progress"},
    "work_path": {"help": "folder that holds the stream's output and state"},
    "table_path": {
        "help": "folder of the table to write (default: a new scratch folder)"
    },
    "output_path": {"help": "new folder for the result, as Parquet"},
    "tables_dir": {"help": "folder of the input tables"},
    "database": {"help": "catalog database, created if it is missing"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "stream_name": {
        "choices": sorted(STREAMS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "year_start": {"type": int, "help": "first year (default %(default)s)"},
    "year_end": {"type": int, "help": "last year (default %(default)s)"},
    "year": {"type": int, "help": "year of the delivered month"},
    "month": {
        "type": int,
        "choices": range(1, 13),
        "metavar": "MONTH",
        "help": "1 to 12",
    },
    "changed_months": {
        "type": Month.parse,
        "nargs": "+",
        "help": "months written as YYYY-MM",
    },
    "reprocess": {
        "action": "store_true",
        "help": "replace months even if they are loaded",
    },
    "replace_all": {
        "action": "store_true",
        "help": "also remove every month that gets no rows",
    },
    "origin": {"help": "who asked for the run, for its record (default %(default)s)"},
    "status": {"choices": history.STATUSES, "help": "list only the runs that ended so"},
    "max_results": {"type": int, "help": "how many runs to list (default %(default)s)"},
    "retention_days": {
        "type": int,
        "help": "how long landing files last (default %(default)s)",
    },
    "retry_seconds": {
        "type": float,
        "help": "wait before the first retry (default %(default)s)",
    },
    "poll_seconds": {
        "type": int,
        "help": "keep running, and look for new files this often",
    },
    "max_file_bytes": {
        "type": int,
        "help": "largest file to aim for (default %(default)s)",
    },
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print its result. Exceptions propagate, giving a non-zero exit status."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugelake").setLevel(logging.INFO)

    if "first_year" in options:
        options["years"] = YearRange.to_date(
            options.pop("first_year"), options.pop("last_year")
        )
    if "stored_silver" in options:
        years = options.pop("years")
        options["scope"] = ReportScope(years, years, options.pop("stored_silver"))

    result = COMMANDS[command](
        get_spark_session(f"gaugelake {command}", spark_conf), **options
    )
    if isinstance(result, DataFrame):
        result.show(options.get("max_results", PREVIEW_ROWS), truncate=False)
    elif result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gaugelake", description="Keep and analyse weather reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], epilog=description
        )
        _session, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="Spark setting as NAME=VALUE",
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name in COMPOSITE_OPTIONS:
        for name in COMPOSITE_OPTIONS[parameter.name]:
            subparser.add_argument(f"--{name}", **OPTIONS[name])
    else:
        is_required = parameter.default is parameter.empty
        option_kwargs = (
            {"required": True} if is_required else {"default": parameter.default}
        )
        subparser.add_argument(
            f"--{parameter.name}", **option_kwargs, **OPTIONS[parameter.name]
        )


def _bind_scope(
    scope: ReportScope, query: Callable[..., DataFrame]
) -> Callable[..., DataFrame]:
    """Bind ``scope`` if the query accepts it. Other queries read their tables for all years."""
    return (
        partial(query, scope=scope)
        if "scope" in inspect.signature(query).parameters
        else query
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
