"""A merge-on-read table that appends each micro-batch's changes and compacts them periodically."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugelake.sinks.journal import Partition
from gaugelake.sinks.scratch import cached
from gaugelake.sinks.table import ParquetTable

# Compact a partition once it contains files from this many writes.
WRITES_PER_FOLD = 32


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that uses ``combine`` to merge all stored rows for a key into its current row.

    Duplicate rows must not affect the result of ``combine``, so replaying a batch is idempotent.
    """

    stored: ParquetTable
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.combine(self.stored.read())

    def upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Append a micro-batch's changes and compact partitions that reach the write threshold."""
        table = self.stored
        table.recover()
        with cached(self.combine(batch_df)) as changes_df:
            changed_partitions = table.partitions_of(changes_df)
            table.append(changes_df)
        if to_compact := [
            p for p in changed_partitions if self._count_writes(p) >= WRITES_PER_FOLD
        ]:
            table.rewrite(self.combine(table.read(to_compact)), to_compact)

    def _count_writes(self, partition: Partition) -> int:
        """Count distinct write ids in Spark's ``part-<task>-<write id>.<ext>`` file names."""
        files = self.stored.files.glob(f"{self.stored.folder(partition)}/part-*")
        return len(
            {
                path.rpartition("/")[2].split("-", 2)[2].partition(".")[0]
                for path in files
            }
        )
