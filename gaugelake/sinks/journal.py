"""Write-ahead journal that tracks a table's in-doubt (possibly incomplete) partitions.

Spark commits a write one directory at a time, or one file at a time on an object store, so an
interrupted job can leave a month partially written. Its journal entry tells the next run that the
month may be incomplete, and points to a full staging copy of the rows if the write created one.

Journal files are immutable. A later job resolves an entry's partitions by adding a marker file next
to it, so a crash can leave a complete partition flagged, but never an incomplete one unflagged.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from gaugelake.sinks.files import FileSystem, TempPath

# The values of a table's partition columns, such as (2020, 1); () for an unpartitioned table.
Partition = tuple[int, ...]

# The copy_path of a rewrite with no existing data to protect. Regular loads use None instead.
NO_COPY_PATH = ""

_RESOLVED_MARKER = ".settled-"


class JournalEntry(NamedTuple):
    """An entry's file path, its in-doubt partitions and the path of their staging copy, if any."""

    path: str
    partitions: frozenset[Partition]
    copy_path: str | None


class Journal:
    """A table's journal, stored as one small JSON file per entry under ``path``."""

    def __init__(self, fs: FileSystem, path: str) -> None:
        self._files = fs
        self.path = path

    def work_path(self, prefix: str) -> TempPath:
        """Return a unique path in the journal directory, which is as durable as the table."""
        return TempPath(self._files, self.path, prefix)

    def open_notes(self) -> list[JournalEntry]:
        """Return the open entries, each with only its unresolved partitions."""
        entries: dict[str, JournalEntry] = {}
        for record in map(self._load, self._files.glob(f"{self.path}/note-*")):
            path, resolved_marker, _ = record.path.rpartition(_RESOLVED_MARKER)
            if not resolved_marker:
                entries[record.path] = record
            elif entry := entries.get(path):
                entries[path] = entry._replace(
                    partitions=entry.partitions - record.partitions
                )
        return [entry for entry in entries.values() if entry.partitions]

    def in_doubt(self) -> set[Partition]:
        """Return the partitions that may be incomplete."""
        return {
            partition for entry in self.open_notes() for partition in entry.partitions
        }

    def doubt(
        self, partitions: Collection[Partition], copy_path: str | None = None
    ) -> TempPath:
        """Mark ``partitions`` as in doubt until resolved or the returned entry file is removed."""
        entry_file = self.work_path("note")
        self._save(JournalEntry(entry_file.path, frozenset(partitions), copy_path))
        return entry_file

    @contextmanager
    def writing(
        self, partitions: Collection[Partition], copy_path: str | None = None
    ) -> Iterator[None]:
        """Mark ``partitions`` as in doubt, removing the entry only if the block succeeds."""
        entry_file = self.doubt(partitions, copy_path)
        yield
        entry_file.remove()

    def settle(
        self, entries: Iterable[JournalEntry], partitions: Collection[Partition]
    ) -> None:
        """Mark fully written ``partitions`` as resolved in ``entries``."""
        for entry in entries:
            if resolved := entry.partitions.intersection(partitions):
                self._save(
                    JournalEntry(
                        f"{entry.path}{_RESOLVED_MARKER}{uuid.uuid4().hex}",
                        resolved,
                        None,
                    )
                )

    def _save(self, entry: JournalEntry) -> None:
        content = {"partitions": sorted(entry.partitions), "copy_path": entry.copy_path}
        self._files.publish_text(entry.path, json.dumps(content))

    def _load(self, path: str) -> JournalEntry:
        content = json.loads(self._files.read_text(path) or "{}")
        partitions = frozenset(map(tuple, content.get("partitions", ())))
        return JournalEntry(path, partitions, content.get("copy_path"))
