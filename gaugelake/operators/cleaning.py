"""Clean raw reports into Silver rows.

Cleaning filters rows but never modifies a value: duplicates, unknown stations and unflagged
outliers are retained, and values keep their reported units.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.functions.dates import format_date, parse_date
from gaugelake.functions.evaluation import evaluate_once
from gaugelake.periods import Period
from gaugelake.schemas import SILVER

# The natural key of a reading. It is not unique in Silver.
READING_KEY = ("station_id", "obs_date", "element")


def to_silver(reports: DataFrame, period: Period) -> DataFrame:
    """Return the clean reports in ``period`` as Silver rows."""
    return silver_columns(filter_to_period(reports, period).where(rules.is_clean()))


def silver_columns(reports: DataFrame) -> DataFrame:
    """Add ``country_code`` to reports with parsed dates and select the Silver columns."""
    return reports.withColumn("country_code", rules.country_code()).select(
        *SILVER.names
    )


def with_dates(reports: DataFrame) -> DataFrame:
    """Parse the yyyyMMdd string in ``obs_date`` as a date, and add its ``year`` and ``month``.

    All three are null unless the string is exactly eight digits that form a valid date.
    """
    return with_month(
        reports.withColumn("obs_date", evaluate_once(parse_date(F.col("obs_date"))))
    )


def with_dates_in(reports: DataFrame, period: Period) -> DataFrame:
    """Like ``with_dates``, but dates outside ``period`` also become null.

    A calendar lookup is several times cheaper than parsing the string. The calendar is broadcast:
    it has at most 366 small rows per year, regardless of the volume of reports.
    """
    calendar = F.broadcast(_build_calendar(reports.sparkSession, period))
    return (
        reports.withColumnRenamed("obs_date", "date_text")
        .join(calendar, "date_text", "left")
        .select(*reports.columns, "year", "month")
    )


def filter_to_period(reports: DataFrame, period: Period) -> DataFrame:
    """Return the reports in ``period`` with parsed dates, without applying the cleaning rules."""
    # Valid dates sort lexicographically, and a string range filter lets Parquet skip row groups.
    first, last = (day.isoformat().replace("-", "") for day in period.span())
    in_range = reports.where(F.col("obs_date").between(first, last))
    return with_dates_in(in_range, period).where(rules.has_date())


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of the date in ``obs_date``."""
    return df.withColumns({"year": F.year("obs_date"), "month": F.month("obs_date")})


def _build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    first, last = period.span()
    day = F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int"))
    days = spark.range((last - first).days + 1, numPartitions=1)
    return with_month(
        days.select(format_date(day).alias("date_text"), day.alias("obs_date"))
    )
