"""Sort-based exact deduplication that compares the full text of adjacent rows.

Normalized texts are range-partitioned on sampled bounds, and Spark sorts each partition
externally. Equality is always checked on the full text, never on a hash alone.

The partition key has a bounded size: a text prefix, a checksum of the full text, and the id.
Including the id spreads a large duplicate group across partitions. Runs at either end of a batch
may therefore be incomplete, so they are flagged ``is_open`` and merged later using one row per run.
"""

import hashlib
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import batch_udf_column
from gaugelake.llm.common.rows import filter_by_row_keys, row_key
from gaugelake.llm.common.steps import shuffles_released
from gaugelake.operators.skew import salted_join
from gaugelake.sinks.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]

SPLITTER_BYTES = 32


def find_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, returning one row per input row.

    Output columns are ``doc_id``, ``keep_id`` (the group's smallest or largest id), ``group_size``,
    ``kept`` and the SHA-256 ``digest`` of the normalized text.

    Null text is treated as empty. Exactly one row per group is ``kept``, even if that row is
    duplicated, and a null id is chosen only if the group has no other. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    return _flag_duplicates(docs, keep).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_by_row_keys(docs, _flag_duplicates(docs, keep).where("kept"))


def _flag_duplicates(docs: DataFrame, keep: KeepPolicy) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    sorted_df = _sort_by_content(docs, keep)
    passthrough_ddl = sorted_df.select("row_key", "priority", "place").schema.toDDL()
    run_ddl = f"keep_id {dict(docs.select('doc_id').dtypes)['doc_id']}, run long, group_size long"
    schema = (
        f"{passthrough_ddl}, {run_ddl}, digest binary, is_open boolean, content binary"
    )
    with shuffles_released(docs.sparkSession):
        runs = materialize(sorted_df.mapInArrow(_find_duplicate_runs, schema))

    complete_df = runs.where(~F.col("is_open")).withColumn("winner", F.col("run"))
    merged_df = (
        runs.where("is_open")
        .drop("keep_id", "group_size")
        .join(_merge_boundary_runs(runs), "run")
    )
    return complete_df.unionByName(merged_df).withColumn(
        "kept", F.col("place") == F.col("winner")
    )


def _sort_by_content(docs: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Sort equal texts together, with the row to keep first, and add a row id as ``place``."""
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    normalized_df = docs.select(
        row_key().alias("row_key"),
        F.struct(F.isnull("doc_id").alias("lacks_id"), rank.alias("rank")).alias(
            "priority"
        ),
        batch_udf_column(text_bytes, _lower_case, "content binary")["content"].alias(
            "content"
        ),
    ).withColumns(
        {
            "head": F.substring("content", 1, SPLITTER_BYTES),
            "checksum": F.xxhash64("content"),
        }
    )
    return (
        normalized_df.repartitionByRange("head", "checksum", "priority")
        .sortWithinPartitions("head", "checksum", "content", "priority")
        .withColumn("place", F.monotonically_increasing_id())
        .drop("head")
    )


def _lower_case(texts: pa.Array) -> list[pa.Array]:
    return [pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())).view(pa.binary())]


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal texts in each sorted batch. A run's id is its first row's ``place``."""
    for batch in filter(len, batches):
        content, checksums = batch["content"], batch["checksum"].to_numpy()
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_start = np.concatenate([[True], differs])
        starts, run_indices = np.flatnonzero(is_start), np.cumsum(is_start) - 1
        # Compare checksums, since two colliding texts may both continue in the next partition.
        is_open = (checksums == checksums[0]) | (checksums == checksums[-1])
        digests = [
            hashlib.sha256(content[start].as_buffer()).digest() for start in starts
        ]
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "priority": batch["priority"],
                "place": batch["place"],
                "keep_id": batch["row_key"].field("doc_id").take(starts[run_indices]),
                "run": batch["place"].take(starts[run_indices]),
                "group_size": np.bincount(run_indices)[run_indices],
                "digest": pa.array(digests).take(run_indices),
                "is_open": is_open,
                "content": content.take(
                    pa.array(starts[run_indices], mask=~(is_open & is_start))
                ),
            }
        )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Return the full group's ``group_size``, ``winner`` and ``keep_id`` for each open ``run``."""
    boundary_runs = runs.where(F.col("content").isNotNull())
    survivor = F.min(F.struct("priority", "run", "keep_id"))
    groups = boundary_runs.groupBy("content").agg(
        F.sum("group_size").alias("group_size"),
        survivor["run"].alias("winner"),
        survivor["keep_id"].alias("keep_id"),
    )
    merged_df = salted_join(
        boundary_runs.select("content", "run"), groups, ["content"], ["run"]
    )
    return merged_df.drop("content")
