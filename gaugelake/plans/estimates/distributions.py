"""Approximate distributions: monthly value percentiles and heavy-hitter stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def approx_value_percentiles(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Estimate the percentiles of each element in each month of the archive."""
    return estimate_percentiles(InputTables(spark, tables_dir, scope).silver())


def estimate_percentiles(silver: DataFrame) -> DataFrame:
    """Return five percentiles in source units. Unlike Gold means, they are robust to outliers."""
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in PERCENTILES], RANK_ACCURACY
    )
    return silver.groupBy("year", "month", "element").agg(
        F.count("*").alias("record_count"),
        *(
            estimates[index].alias(f"p{percent:02d}")
            for index, percent in enumerate(PERCENTILES)
        ),
    )


def approx_heavy_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the station ids that account for at least 1% of the raw archive."""
    return find_heavy_hitter_stations(InputTables(spark, tables_dir).bronze())


def find_heavy_hitter_stations(
    bronze: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Return station ids that account for at least ``1 / inverse_support`` of the rows with an id.

    These ids dominate Gold's row-weighted means. A Misra-Gries summary yields at most
    ``2 * inverse_support`` candidates with no false negatives, and a second scan counts only those.
    Neither scan shuffles more than that many entries per task, regardless of station cardinality.
    """
    station_ids = bronze.where(rules.has_station()).select("station_id")
    candidates = station_ids.freqItems(
        ["station_id"], support=0.5 / inverse_support
    ).first()[0]
    candidate_id = F.when(F.col("station_id").isin(candidates), F.col("station_id"))
    counts = station_ids.groupBy(candidate_id.alias("station_id")).agg(
        F.count("*").alias("estimated_rows")
    )
    return (
        counts.agg(
            F.collect_list(F.struct(*counts.columns)).alias("counts"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(F.inline("counts"), "total_rows")
        .where(
            rules.has_station()
            & (F.col("estimated_rows") * inverse_support >= F.col("total_rows"))
        )
    )
