"""Raw data profiling: column statistics and quality control failure rates by source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.operators.cleaning import filter_to_period
from gaugelake.periods import YearRange
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column of the raw archive."""
    return profile_columns(InputTables(spark, tables_dir).bronze())


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Return null, empty and distinct counts, length range and most frequent value per column.

    Values are cast to strings. All statistics are exact and computed in one scan. Ties for the most
    frequent value go to the lexicographically smallest.
    """
    string_values = F.array(*(F.col(name).cast("string") for name in bronze.columns))
    value_counts = (
        bronze.select(F.posexplode(string_values).alias("index", "text"))
        .groupBy("index", "text")
        .agg(F.count("*").alias("rows"))
    )
    # Add a zero null count per column so every column gets a row even if the table is empty.
    placeholder_counts = bronze.sparkSession.range(
        len(bronze.columns), numPartitions=1
    ).select(
        F.col("id").cast("int").alias("index"),
        F.lit(None).alias("text"),
        F.lit(0).alias("rows"),
    )
    text, row_count = F.col("text"), F.col("rows")
    most_frequent = F.min(
        F.when(text.isNotNull(), F.struct(-row_count, text, row_count))
    )
    return (
        value_counts.unionByName(placeholder_counts)
        .groupBy("index")
        .agg(
            F.get(F.lit(bronze.columns), "index").alias("column_name"),
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(text.isNull(), row_count)).alias("null_count"),
            F.sum(F.when(text == "", row_count).otherwise(0)).alias("empty_count"),
            F.count(text).alias("distinct_count"),
            F.min(F.length(text)).alias("min_length"),
            F.max(F.length(text)).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            F.coalesce(most_frequent["rows"], F.lit(0)).alias("top_count"),
        )
        .drop("index")
    )


def qc_failure_rates(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Return quality control failure rates for each source in the archive."""
    return count_qc_failures(
        InputTables(spark, tables_dir, scope).bronze(), scope.years
    )


def count_qc_failures(bronze: DataFrame, years: YearRange) -> DataFrame:
    """Return QC failures, missing values and the most frequent flag per year, source and element."""
    source = F.when(F.col("s_flag") != "", F.col("s_flag")).otherwise("none")
    flag_counts = (
        filter_to_period(bronze, years)
        .where(rules.is_element())
        .groupBy("year", source.alias("source"), "element", "q_flag")
        .agg(
            F.count("*").alias("rows"), F.count_if(~rules.has_value()).alias("missing")
        )
    )
    failed_count = F.sum(F.when(rules.passed_qc(), 0).otherwise(F.col("rows")))
    most_frequent = F.min(
        F.when(~rules.passed_qc(), F.struct(-F.col("rows"), "q_flag"))
    )
    return flag_counts.groupBy("year", "source", "element").agg(
        F.sum("rows").alias("row_count"),
        failed_count.alias("failed_count"),
        (failed_count / F.sum("rows")).alias("failure_rate"),
        F.sum("missing").alias("missing_count"),
        most_frequent["q_flag"].alias("top_flag"),
    )
