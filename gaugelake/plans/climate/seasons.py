"""Snow season and growing season statistics, offset by six months between hemispheres.

A season is labelled by its start year. A station is treated as northern unless the stations table
gives it a valid southern latitude.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import SNOW, TMIN
from gaugelake.functions import rules
from gaugelake.functions.dates import month_start
from gaugelake.operators.series import MIN_DAYS_PER_YEAR, pack_months, unpack_days
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

JANUARY, JULY = 1, 7
# Frosts up to the end of the growing year's seventh (warmest) month count as spring frosts.
SPRING_MONTHS = 7


def snow_seasons(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Summarise the archive's snowfall by station and winter."""
    tables = InputTables(spark, tables_dir, scope)
    return summarise_winters(tables.silver(), tables.stations())


def summarise_winters(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Return first and last snow dates, snow day count and snowfall per station and winter.

    Northern winters run from July to June; southern winters use the calendar year.
    """
    months = pack_months(silver.where(F.col("value") > 0), [SNOW])
    return (
        unpack_days(
            _with_season(months, stations, northern_start=JULY, southern_start=JANUARY)
        )
        .groupBy("station_id", "season_year")
        .agg(
            F.min("obs_date").alias("first_snow"),
            F.max("obs_date").alias("last_snow"),
            F.count("*").cast("int").alias("snow_days"),
            F.sum("value").alias("total_mm"),
            F.max("value").alias("max_mm"),
        )
    )


def frost_free_seasons(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Find each station's frost-free growing seasons in the archive."""
    tables = InputTables(spark, tables_dir, scope)
    return find_frost_free_seasons(tables.silver(), tables.stations())


def find_frost_free_seasons(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the last frost before midsummer, the first after it, and the days between them.

    A frost is a plausible daily TMIN below zero. The growing year is the calendar year in the north
    and July to June in the south. Years with too few reported days are excluded. If there is no
    frost on one side of midsummer, that date and ``frost_free_days`` are null.
    """

    def frost_date(in_period: Column) -> Column:
        return F.when(in_period & (F.col("value") < 0), F.col("obs_date"))

    is_spring = F.col("season_month") <= SPRING_MONTHS
    months = pack_months(silver, [TMIN])
    return (
        unpack_days(
            _with_season(months, stations, northern_start=JANUARY, southern_start=JULY)
        )
        .where(rules.is_plausible())
        .groupBy("station_id", "season_year")
        .agg(
            F.count("*").cast("int").alias("days_reported"),
            F.max(frost_date(is_spring)).alias("last_spring_frost"),
            F.min(frost_date(~is_spring)).alias("first_autumn_frost"),
        )
        .where(F.col("days_reported") >= MIN_DAYS_PER_YEAR)
        .withColumn(
            "frost_free_days", F.datediff("first_autumn_frost", "last_spring_frost") - 1
        )
    )


def _with_season(
    months: DataFrame, stations: DataFrame, northern_start: int, southern_start: int
) -> DataFrame:
    """Add ``season_year`` and ``season_month``, the month's 1-based position in the season."""
    is_southern = (F.col("latitude") < 0) & (F.col("latitude") >= -90)
    start_month = F.when(is_southern, southern_start).otherwise(northern_start)
    shifted_date = F.add_months(month_start(), 1 - start_month)
    return months.join(stations, "station_id", "left").withColumns(
        {"season_year": F.year(shifted_date), "season_month": F.month(shifted_date)}
    )
