"""Fault injection helpers that simulate a job crashing while it publishes a table."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


class SimulatedCrash(BaseException):
    """Simulates a killed job. Extends ``BaseException`` to bypass the job's error handling."""


@contextmanager
def stopped_while_publishing(
    table_path: str, lost_folder: str | None = None
) -> Iterator[None]:
    """Simulate a crash on the first write to ``table_path``, deleting ``lost_folder`` if given."""
    original_write = DataFrameWriter.parquet

    def write_or_crash(
        writer: DataFrameWriter, path: str, *args: object, **kwargs: object
    ) -> None:
        if path != table_path:
            return original_write(writer, path, *args, **kwargs)
        if lost_folder:
            shutil.rmtree(lost_folder)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        monkeypatch.setattr(DataFrameWriter, "parquet", write_or_crash)
        yield
