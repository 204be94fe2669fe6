"""Input tables, stored as Parquet files or directories named ``<table>.parquet`` under one path."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugelake import schemas
from gaugelake.operators.cleaning import to_silver
from gaugelake.periods import ARCHIVE_YEARS, FIRST_FEED_YEAR, YearRange
from gaugelake.sinks.lakehouse import read_silver, silver_table


@dataclass(frozen=True)
class ReportScope:
    """A report's year ranges: ``years`` for historical data and ``feed_years`` for landing data.

    If ``silver_path`` is set, clean rows are read from that table, which is much cheaper and also
    includes months loaded after the archive. Otherwise the raw archive is cleaned on read.
    """

    years: YearRange
    feed_years: YearRange
    silver_path: str | None = None


# The archive's ten years and the following year of deliveries. Commands cover all years to date.
ARCHIVE_SCOPE = ReportScope(ARCHIVE_YEARS, FIRST_FEED_YEAR)


@dataclass(frozen=True)
class InputTables:
    """Readers for the input tables under ``path``, each using its declared schema."""

    spark: SparkSession
    path: str
    scope: ReportScope = ARCHIVE_SCOPE

    def bronze(self) -> DataFrame:
        """Read the historical archive, with one raw row per report."""
        return self._read("bronze_observations", schemas.BRONZE)

    def silver(self) -> DataFrame:
        """Return the cleaned rows for the years in scope."""
        silver_path = self.scope.silver_path
        years = self.scope.years
        if silver_path is None:
            return to_silver(self.bronze(), years)
        if not silver_table(self.spark, silver_path).exists():
            raise FileNotFoundError(f"no Silver table at {silver_path}")
        return read_silver(self.spark, silver_path, years)

    def landing_lines(self) -> DataFrame:
        """Read the landing table, with one row per text line of each delivered file."""
        return self._read("landing_lines", schemas.LANDING_LINES)

    def landing_stream(self, batch_bytes: int) -> DataFrame:
        """Stream the landing table, reading up to ``batch_bytes`` of new files per micro-batch."""
        return (
            self.spark.readStream.schema(schemas.LANDING_LINES)
            .option("maxBytesPerTrigger", batch_bytes)
            .option("maxFileAge", "36500d")
            # The streaming file source rejects a single file's path but accepts a matching glob.
            .parquet(f"{self.path}/{{landing_lines}}.parquet")
        )

    def stations(self) -> DataFrame:
        """Read the station metadata, with one row per station id."""
        return self._read("stations", schemas.STATIONS)

    def countries(self) -> DataFrame:
        """Read the lookup table of country names by two-letter code."""
        return self._read("countries", schemas.COUNTRIES)

    def run_requests(self) -> DataFrame:
        """Read the scheduled, retry and manual requests for the monthly run."""
        return self._read("run_requests", schemas.RUN_REQUESTS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")
