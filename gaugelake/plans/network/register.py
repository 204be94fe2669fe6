"""Reconciliation of reported station ids against the station registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def station_registry_check(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Reconcile the archive's stations against the registry."""
    tables = InputTables(spark, tables_dir, scope)
    return reconcile_register(tables.silver(), tables.stations(), tables.countries())


def reconcile_register(
    silver: DataFrame, stations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the period of record and match status of each reporting or registered station id.

    The status is ``matched``, ``unlisted`` (only in the reports) or ``silent`` (only in the
    registry). Ids are joined on exact equality, which exposes padded and lower-case ids.
    """
    status = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("record_count").isNull(), "silent")
        .otherwise("matched")
    )
    return (
        _compute_record_spans(silver)
        .join(stations.withColumn("is_listed", F.lit(True)), "station_id", "full")
        .withColumn("country_code", rules.country_code())
        .join(countries, "country_code", "left")
        .select(
            "station_id",
            status.alias("status"),
            F.coalesce("record_count", F.lit(0)).alias("record_count"),
            "first_date",
            "last_date",
            "station_name",
            "country_name",
        )
    )


def station_id_repairs(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Map each padded or lower-case id in the archive to its registered station."""
    tables = InputTables(spark, tables_dir, scope)
    return suggest_id_repairs(tables.silver(), tables.stations())


def suggest_id_repairs(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each unlisted id that matches a registered id after trimming and upper-casing.

    Gold counts each variant as a separate station, so those days are missing from the registered
    station's series. Silver is not modified: the result is a mapping for the source or an analyst.
    """
    raw_id = F.col("station_id")
    return (
        _compute_record_spans(silver.where(raw_id != F.upper(F.trim(raw_id))))
        .join(stations, "station_id", "left_anti")
        .withColumn("registered_id", F.upper(F.trim(raw_id)))
        .join(
            stations.withColumnRenamed("station_id", "registered_id"), "registered_id"
        )
        .select(
            "station_id",
            "registered_id",
            (raw_id != F.trim(raw_id)).alias("is_padded"),
            (raw_id != F.upper(raw_id)).alias("is_lower_case"),
            "record_count",
            "first_date",
            "last_date",
        )
    )


def _compute_record_spans(silver: DataFrame) -> DataFrame:
    return (
        silver.where(rules.has_station())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("record_count"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
