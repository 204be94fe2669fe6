"""Streaming station readings: the latest value per element and daily TMAX/TMIN pairs.

Readings are partially aggregated before the shuffle, so high-volume stations do not cause skew.
Each micro-batch writes only its changed keys; read the tables with this module's functions, which
merge on read.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugelake.elements import TEMPERATURES, TMAX, TMIN
from gaugelake.functions import rules
from gaugelake.functions.dates import utc_date
from gaugelake.functions.units import temperature_columns
from gaugelake.operators.landing import (
    ARRIVAL_ORDER,
    is_first_delivery,
    parse_landing_lines,
)
from gaugelake.operators.series import SERIES_KEY
from gaugelake.periods import ALL_YEARS, YearRange
from gaugelake.schemas import BIGINT, DATE, INT, STRING, schema
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.tables import ARCHIVE_SCOPE, ReportScope
from gaugelake.streaming.folding import MergeOnReadTable
from gaugelake.streaming.runner import (
    StreamState,
    run_incremental_stream,
    station_bucket,
)

LATEST_READINGS_SCHEMA = schema(
    station_id=STRING,
    element=STRING,
    obs_date=DATE,
    value=INT,
    reports_seen=BIGINT,
    bucket=INT,
)
DAILY_TEMPERATURES_SCHEMA = schema(
    station_id=STRING,
    obs_date=DATE,
    tmax=INT,
    tmin=INT,
    tmax_since=DATE,
    tmin_since=DATE,
    year=INT,
    month=INT,
)
STATION_DAY_KEY = ("station_id", "obs_date")


def stream_station_latest(
    spark: SparkSession, tables_dir: str, work_path: str | None = None
) -> DataFrame:
    """Stream the landing table and return the latest reading per station and element."""
    table_path = run_incremental_stream(
        spark, tables_dir, start_latest_readings, work_path
    )
    return read_latest_readings(spark, table_path)


def read_latest_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by ``start_latest_readings``."""
    return _latest_readings_table(spark, table_path).read().drop("bucket")


def start_latest_readings(
    lines: DataFrame, table_path: str, state: StreamState
) -> StreamingQuery:
    """Start a stream that upserts the latest reading per station and element.

    Readings are ordered by observation date, then by arrival, so late data cannot overwrite a
    newer reading. Readings dated after their arrival are ignored as typos, because they would
    block valid updates.
    """
    is_not_future = F.col("obs_date") <= utc_date("arrived_at")
    latest_readings = (
        parse_landing_lines(lines)
        .where(rules.is_clean() & rules.has_station() & is_not_future)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(F.struct("obs_date", *ARRIVAL_ORDER, "value")).alias("latest"),
            F.count("*").alias("reports_seen"),
        )
        .select(
            *SERIES_KEY,
            "latest.obs_date",
            "latest.value",
            "reports_seen",
            station_bucket(),
        )
    )
    return state.for_each_batch(
        latest_readings, _latest_readings_table(lines.sparkSession, table_path).upsert
    )


def stream_temperature_pairs(
    spark: SparkSession,
    tables_dir: str,
    work_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Stream the landing table and return the station-days that have both TMAX and TMIN."""
    start_query = partial(start_temperature_pairs, years=scope.feed_years)
    return read_temperature_pairs(
        spark, run_incremental_stream(spark, tables_dir, start_query, work_path)
    )


def read_temperature_pairs(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the complete pairs from the table maintained by ``start_temperature_pairs``.

    ``paired_on`` is the later of the first arrival dates of TMAX and TMIN.
    """
    daily_temperatures = _daily_temperatures_table(spark, table_path).read()
    return daily_temperatures.dropna(subset=["tmax", "tmin"]).select(
        *STATION_DAY_KEY,
        *temperature_columns(F.col("tmax"), F.col("tmin")),
        F.greatest("tmax_since", "tmin_since").alias("paired_on"),
    )


def start_temperature_pairs(
    lines: DataFrame, table_path: str, state: StreamState, years: YearRange = ALL_YEARS
) -> StreamingQuery:
    """Start a stream that pairs each day's highest TMAX and TMIN from first deliveries.

    A stream-stream join would multiply the many readings of a shared station ID and need unbounded
    state. Instead, unmatched readings are stored in the output table, so the stream is stateless
    and readings are paired however far apart they arrive.
    """

    def build_element_columns(element: str) -> list[Column]:
        is_element = F.col("element") == element
        name = element.lower()
        arrival_date = F.when(is_element, utc_date("arrived_at"))
        return [
            F.when(is_element, F.col("value")).alias(name),
            arrival_date.alias(f"{name}_since"),
        ]

    is_in_scope = (
        rules.has_station() & rules.is_element(TEMPERATURES) & rules.in_years(years)
    )
    readings = (
        parse_landing_lines(lines.where(is_first_delivery()))
        .where(rules.is_clean() & is_in_scope)
        .select(
            *STATION_DAY_KEY,
            *MONTH_PARTITION_COLUMNS,
            *build_element_columns(TMAX),
            *build_element_columns(TMIN),
        )
    )
    table = _daily_temperatures_table(lines.sparkSession, table_path)
    return state.for_each_batch(readings, table.upsert)


def _latest_readings_table(spark: SparkSession, table_path: str) -> MergeOnReadTable:
    def get_latest_versions(versions: DataFrame) -> DataFrame:
        latest_version = F.max(F.struct("reports_seen", "obs_date", "value")).alias(
            "last"
        )
        latest_by_key = versions.groupBy(*SERIES_KEY, "bucket").agg(latest_version)
        return latest_by_key.select("*", "last.*").select(*LATEST_READINGS_SCHEMA.names)

    base_table = ParquetTable(
        spark, table_path, LATEST_READINGS_SCHEMA, ("bucket",), SERIES_KEY
    )
    return MergeOnReadTable(base_table, get_latest_versions)


def _daily_temperatures_table(spark: SparkSession, table_path: str) -> MergeOnReadTable:
    def aggregate_daily_temperatures(readings: DataFrame) -> DataFrame:
        return readings.groupBy(*STATION_DAY_KEY, *MONTH_PARTITION_COLUMNS).agg(
            *(F.max(name).alias(name) for name in ("tmax", "tmin")),
            *(F.min(name).alias(name) for name in ("tmax_since", "tmin_since")),
        )

    base_table = ParquetTable(
        spark,
        table_path,
        DAILY_TEMPERATURES_SCHEMA,
        MONTH_PARTITION_COLUMNS,
        STATION_DAY_KEY,
    )
    return MergeOnReadTable(base_table, aggregate_daily_temperatures)
