"""Joins and rankings that keep partitions balanced under data skew.

Spark splits a hot key automatically when both sides of a join are plain filtered scans. It cannot
when one side is an aggregate, and does not when narrow rows are joined to wide ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of tasks that a single key's rows are distributed across.
NUM_SALT_BUCKETS = 1024


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` to a lookup table that has few rows per key but is too large to broadcast.

    The salt is a hash of ``spread_by``, which should have high cardinality within a key. Lookup rows
    are replicated only for salts that occur, so rare keys cost no more than in a plain join.
    ``skewed_df`` is read twice. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    salted_df = skewed_df.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup_df = (
        salted_df.select(*on, "salt").distinct().join(lookup_df, list(on))
    )
    return salted_df.join(salted_lookup_df, [*on, "salt"], how).drop("salt")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, so that neither side is broadcast.

    Spark estimates a table's size from its compressed files, even if rows are exploded after the
    scan. It could otherwise broadcast an estimated few megabytes that are really gigabytes.
    """
    return df.hint("merge")


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all shuffle partitions, regardless of its size.

    Spark sizes tasks by their input, so it would otherwise put a small table in a single partition
    even if its rows are about to fan out.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies this window group limit before the shuffle, so a task receives at most
    ``n`` rows per group from each upstream task, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)
