"""Lineage log that records the source of each Silver month's latest load.

Several jobs write to Silver and must not overwrite or duplicate each other's work. The log lets
catch-up runs detect files that arrived after a month was loaded, lets the stream skip already
loaded files, and stops a backfill from replacing a month with a few late rows from another source.
"""

import json
from collections.abc import Collection
from typing import NamedTuple

from gaugelake.periods import Month
from gaugelake.sinks.journal import Partition
from gaugelake.sinks.table import ParquetTable


class LoadSource(NamedTuple):
    """A load's source directory, size and input files. ``files`` is empty for archive loads."""

    source: str
    total_bytes: int
    files: list[str]

    def lies_within(self, parent_path: str) -> bool:
        """Return whether this source is ``parent_path`` or one of its subdirectories."""
        return f"{self.source}/".startswith(f"{parent_path}/")


class LoadLog:
    """One numbered JSON file per load, stored in a Silver subdirectory that readers ignore."""

    def __init__(self, silver: ParquetTable) -> None:
        self._files = silver.files
        self._prefix = f"{silver.path}/_loads/load-"

    def origins(self) -> dict[Month, LoadSource]:
        """Return each month's latest load source. Months written externally have no entry."""
        sources_by_month = {}
        for path in self._files.glob(f"{self._prefix}*"):
            entry = json.loads(self._files.read_text(path))
            months = [Month(*month) for month in entry.pop("months")]
            sources_by_month.update(dict.fromkeys(months, LoadSource(**entry)))
        return sources_by_month

    def add(self, months: Collection[Partition], load_source: LoadSource) -> None:
        """Record that ``months`` were loaded from ``load_source``."""
        entry_paths = self._files.glob(f"{self._prefix}*")
        sequence_number = (
            int(entry_paths[-1].rpartition("-")[2]) + 1 if entry_paths else 1
        )
        entry = {"months": sorted(months), **load_source._asdict()}
        self._files.publish_text(
            f"{self._prefix}{sequence_number:09d}", json.dumps(entry)
        )
