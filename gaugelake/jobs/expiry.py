"""Find landing files with unloaded readings that would be lost when the files expire."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.functions.dates import utc_date
from gaugelake.operators.cleaning import READING_KEY
from gaugelake.operators.landing import parse_landing_lines
from gaugelake.operators.prefilter import bloom_filter_rows
from gaugelake.operators.series import MONTH_KEY
from gaugelake.sinks.lakehouse import silver_table
from gaugelake.sinks.scratch import materialize
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS

RETENTION_DAYS = 60
FILE_KEY = ("file_id", "folder")


def find_unloaded_files(
    landing_lines: DataFrame, silver_path: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return each file that has clean readings not in Silver, with its expiration date.

    A line counts as missing if Silver has no row for its station, day and element, and as differing
    if the key matches but no value does (e.g. a correction that was never loaded). This check is
    read-only and scans only the month partitions that the lines are dated in.
    """
    silver = silver_table(landing_lines.sparkSession, silver_path)
    # Pre-aggregate both sides and include the day in the join key to limit skew from hot stations.
    landing_counts = materialize(
        parse_landing_lines(landing_lines)
        .where(rules.is_clean() & rules.has_station())
        .groupBy(*FILE_KEY, *READING_KEY, "value", *MONTH_PARTITION_COLUMNS)
        .count()
    )
    # A single correction pulls in a whole month partition, so prefilter to the relevant stations.
    silver_rows = bloom_filter_rows(
        silver.read(silver.partitions_of(landing_counts)), landing_counts, MONTH_KEY
    )
    silver_values = silver_rows.select(*READING_KEY, "value").distinct()
    silver_keys = silver_values.select(
        *READING_KEY, F.lit(True).alias("is_known")
    ).distinct()
    mismatch_count = F.sum(F.when(F.col("is_known"), F.col("count")).otherwise(0))
    unloaded_counts = (
        landing_counts.join(silver_values, [*READING_KEY, "value"], "left_anti")
        .join(silver_keys, list(READING_KEY), "left")
        .groupBy(*FILE_KEY)
        .agg(
            (F.sum("count") - mismatch_count).alias("missing_rows"),
            mismatch_count.alias("differing_rows"),
        )
    )
    expires_on = F.date_add(F.min(utc_date("arrived_at")), retention_days).alias(
        "expires_on"
    )
    return (
        landing_lines.groupBy(*FILE_KEY)
        .agg(expires_on)
        .join(unloaded_counts, list(FILE_KEY))
    )
