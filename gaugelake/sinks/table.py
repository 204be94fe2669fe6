"""Snappy-compressed Parquet tables with partition-level overwrites."""

import logging
import posixpath
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.sinks.files import FileSystem
from gaugelake.sinks.journal import NO_COPY_PATH, Journal, Partition
from gaugelake.sources.records import from_records

log = logging.getLogger(__name__)

MONTH_PARTITION_COLUMNS = ("year", "month")
WHOLE_TABLE: tuple[Partition, ...] = ((),)

# Repartitions a DataFrame before a write, which determines the number and size of output files.
Layout = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet table that any engine can read. Concurrent writers are not supported.

    ``partition_by`` must name low-cardinality integer columns, such as year and month. Existing
    rows are only ever removed by a Spark overwrite of their partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @cached_property
    def files(self) -> FileSystem:
        """The file system that stores the table."""
        return FileSystem(self.spark, self.path)

    @cached_property
    def journal(self) -> Journal:
        """The journal of unfinished writes, ignored by readers and preserved across overwrites."""
        parent, name = posixpath.split(self.files.qualified(self.path))
        journal_dir = f"{name}/_journal" if self.partition_by else f"_journal/{name}"
        return Journal(self.files, f"{parent}/{journal_dir}")

    def read(self, partitions: Collection[Partition] = WHOLE_TABLE) -> DataFrame:
        """Read ``partitions`` without listing or opening any other directory.

        A prefix selects all partitions under it: ``(2020,)`` reads a full year of a table
        partitioned by year and month. A missing partition or table yields no rows.
        """
        paths = [
            self.folder(partition) for partition in sorted(self.stored(partitions))
        ]
        if not paths:
            return from_records(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def folder(self, partition: Partition) -> str:
        """Return a partition's directory, such as ``<table>/year=2020/month=1``."""
        segments = (
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        )
        return posixpath.join(self.path, *segments)

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return self.files.exists(self.path)

    def stored(self, partitions: Collection[Partition]) -> set[Partition]:
        """Return the subset of ``partitions`` whose directories exist."""
        return {
            partition
            for partition in partitions
            if self.files.exists(self.folder(partition))
        }

    def all_stored(self) -> set[Partition]:
        """Discover all partitions by listing their directories."""
        paths = self.files.glob(self.folder(("*",) * len(self.partition_by)))
        specs = (path.split("/")[-len(self.partition_by) :] for path in paths)
        return {
            tuple(int(segment.partition("=")[2]) for segment in spec) for spec in specs
        }

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, sorted."""
        return sorted(map(tuple, df.select(*self.partition_by).distinct().collect()))

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        partition_keys = ["/".join(map(str, partition)) for partition in partitions]
        return F.concat_ws("/", *self.partition_by).isin(partition_keys)

    def is_intact(self, partition: Partition = ()) -> bool:
        """Return whether a partition exists and has no unfinished write in the journal."""
        return bool(self.stored([partition]) - self.journal.in_doubt())

    def is_loaded(self, partition: Partition) -> bool:
        """Return whether a partition is intact and non-empty."""
        return self.is_intact(partition) and not self.read([partition]).isEmpty()

    def loaded(self, partitions: Collection[Partition]) -> set[Partition]:
        """Return the intact, non-empty partitions among ``partitions``, checked in one pass."""
        return set(self.partitions_of(self.read(partitions))) - self.journal.in_doubt()

    def balanced(self, df: DataFrame) -> DataFrame:
        """Apply the default layout: one file per small partition, evenly sized files otherwise."""
        if self.sort_by and not self.partition_by:
            return df.repartitionByRange(*self.sort_by)
        return df.hint("rebalance", *self.partition_by)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer with the table's format and sort order. Repartition ``df`` beforehand."""
        df = df.select(*self.schema.names)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write.option("compression", "snappy").partitionBy(*self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self.writer(self.balanced(df)).parquet(self.path, mode="append")

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = WHOLE_TABLE,
        layout: Layout | None = None,
        keep_unwritten: bool = False,
        on_written: Callable[[set[Partition]], None] | None = None,
    ) -> int:
        """Overwrite ``partitions`` with ``df`` and return the number of rows written.

        Other partitions keep their files. A target partition that receives no rows is truncated
        unless ``keep_unwritten`` is set. ``on_written`` is called with the partitions that received
        rows, before the journal entry is removed. Use ``rewrite`` if ``df`` reads from this table.
        """
        self._check_complete(partitions)
        prior_entries = self.journal.open_notes()
        with self.journal.writing(partitions):
            row_count, written = self._overwrite(
                df, () if keep_unwritten else partitions, layout
            )
            if on_written:
                on_written(written)
            unchanged = (
                self.stored(set(partitions) - written) if keep_unwritten else set()
            )
            self.journal.settle(prior_entries, written.union(partitions) - unchanged)
        return row_count

    def replace_covered(self, df: DataFrame) -> int:
        """Dynamically overwrite the partitions present in ``df`` and return the row count."""
        return self.replace(df, partitions=())

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = WHOLE_TABLE,
        layout: Layout | None = None,
    ) -> int:
        """Like ``replace``, for a DataFrame derived from the partitions it overwrites.

        An interrupted overwrite would destroy the only source of the data, so ``df`` is staged
        first and ``recover`` can finish the write from the staging copy. A partition that was
        already incomplete remains in doubt afterwards.
        """
        self._check_complete(partitions)
        open_rewrites = [
            entry for entry in self.journal.open_notes() if entry.copy_path is not None
        ]
        staging_dir = (
            self.journal.work_path("copy") if self.stored(partitions) else None
        )
        if staging_dir:
            df.select(*self.schema.names).write.parquet(staging_dir.path)
            df = self._read_copy(staging_dir.path)
        with self.journal.writing(
            partitions, staging_dir.path if staging_dir else NO_COPY_PATH
        ):
            row_count, _ = self._overwrite(df, partitions, layout)
            self.journal.settle(open_rewrites, partitions)
        if staging_dir:
            staging_dir.remove()
        return row_count

    def merge(
        self, keys_df: DataFrame, updates_df: DataFrame, on: Sequence[str]
    ) -> list[Partition]:
        """Delete rows matching ``keys_df`` on the join keys ``on``, then insert ``updates_df``.

        This applies upserts and deletes in one idempotent operation. Only the partitions present
        in ``keys_df`` are read and rewritten, and those partitions are returned.
        """
        self.recover()
        partitions = self.partitions_of(keys_df)
        if partitions:
            unmatched_df = self.read(partitions).join(
                keys_df.select(*on), list(on), "left_anti"
            )
            self.rewrite(
                unmatched_df.unionByName(updates_df.select(*self.schema.names)),
                partitions,
            )
        return partitions

    def recover(self) -> None:
        """Finish any interrupted ``rewrite``. Call this before relying on the table's contents."""
        for entry in self.journal.open_notes():
            if entry.copy_path in (None, NO_COPY_PATH):
                continue
            staged_df = self._read_copy(entry.copy_path).where(
                self.is_in(entry.partitions)
            )
            self._overwrite(staged_df, entry.partitions)
            self.journal.settle([entry], entry.partitions)
            log.warning(
                "finished a stopped rewrite; %s is no longer needed", entry.copy_path
            )

    def _overwrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        layout: Layout | None = None,
    ) -> tuple[int, set[Partition]]:
        """Write ``df`` and truncate any of ``partitions`` that received no rows.

        Return the row count and the partitions that received rows.
        """
        # Observe after the shuffle, where Spark counts each task once regardless of retries.
        observation = Observation()
        observed_df = (layout or self.balanced)(df).observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(F.struct(*self.partition_by)).alias("partitions"),
        )
        writer = self.writer(observed_df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")

        metrics = observation.get
        written = set(map(tuple, metrics["partitions"]))
        # Dynamic overwrite skips partitions that receive no rows, so truncate them explicitly.
        if self.partition_by:
            self._empty(self.stored(set(partitions) - written))
        return metrics["rows"], written

    def _empty(self, partitions: Collection[Partition]) -> None:
        for partition in partitions:
            empty_df = self.read([]).drop(*self.partition_by)
            empty_df.write.parquet(
                self.folder(partition), "overwrite", compression="snappy"
            )

    def _read_copy(self, copy_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(copy_path)

    def _check_complete(self, partitions: Collection[Partition]) -> None:
        if any(len(partition) != len(self.partition_by) for partition in partitions):
            raise ValueError(f"a write must name each partition by {self.partition_by}")
