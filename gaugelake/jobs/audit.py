"""Audits of the rows dropped by cleaning, and row-count reconciliation between layers."""

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.functions.units import rounded_quotient
from gaugelake.jobs.gold import read_all_gold
from gaugelake.operators.cleaning import filter_to_period, with_dates
from gaugelake.operators.gold import aggregate_totals
from gaugelake.periods import YearRange
from gaugelake.sinks.lakehouse import gold_table, silver_table
from gaugelake.sinks.scratch import scratch_path
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def cleaning_audit(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Run the cleaning audit on the archive, append it to the audit table, and return it."""
    audit_df = audit_cleaning(
        InputTables(spark, tables_dir, scope).bronze(), scope.years
    )
    return store_audit(audit_df, table_path or scratch_path(spark, "cleaning-audit"))


def audit_cleaning(bronze_df: DataFrame, years: YearRange) -> DataFrame:
    """Return one row with the counts of reports read, kept, filtered and rejected by each rule.

    A report is counted under every rule it fails, so rule counts can sum to over ``rows_filtered``.
    """
    # Pre-aggregate by date string so that each one is parsed once rather than once per report.
    daily_counts_df = bronze_df.groupBy("obs_date").agg(
        F.count("*").alias("rows"),
        F.count_if(rules.passes_non_date_rules()).alias("sound"),
        F.count_if(rules.passes_non_date_rules() & ~rules.has_station()).alias(
            "sound_without_station"
        ),
        F.count_if(~rules.passed_qc()).alias("failed_qc"),
        F.count_if(~rules.has_value()).alias("no_value"),
        F.count_if(~rules.is_element()).alias("untracked_element"),
    )
    in_range = rules.in_years(years)
    rows_read = _sum_counts("rows")
    rows_kept = _sum_counts("sound", in_range)
    rows_filtered = rows_read - rows_kept
    filtered_per_mille = rounded_quotient(
        rows_filtered * 1000, F.greatest(rows_read, F.lit(1))
    )
    return with_dates(daily_counts_df).agg(
        rows_read.alias("rows_read"),
        rows_kept.alias("rows_kept"),
        rows_filtered.alias("rows_filtered"),
        (filtered_per_mille / 10).alias("pct_filtered"),
        _sum_counts("rows", ~rules.has_date()).alias("bad_date"),
        _sum_counts("rows", rules.has_date() & ~in_range).alias("out_of_range"),
        *(
            _sum_counts(rule).alias(rule)
            for rule in ("failed_qc", "no_value", "untracked_element")
        ),
        _sum_counts("sound_without_station", in_range).alias("kept_without_station"),
    )


def store_audit(audit_df: DataFrame, table_path: str) -> DataFrame:
    """Append an audit to its table with an ``audit_id`` and timestamp, then read it back."""
    audit_id = uuid.uuid4().hex
    stamped_df = audit_df.withColumns(
        {"audit_id": F.lit(audit_id), "audited_at": F.current_timestamp()}
    )
    table = ParquetTable(audit_df.sparkSession, table_path, stamped_df.schema)
    table.append(stamped_df)
    return table.read().where(F.col("audit_id") == audit_id).select(*audit_df.columns)


def silver_checksums(
    silver_df: DataFrame,
    group_cols: tuple[str, ...] = (*MONTH_PARTITION_COLUMNS, "element"),
) -> DataFrame:
    """Return row count, value sum and station count per group, to compare before and after a job."""
    return silver_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.sum("value").alias("value_sum"),
        F.count_distinct("station_id").alias("station_count"),
    )


def compare_with_gold(
    spark: SparkSession, silver_path: str, gold_path: str
) -> DataFrame:
    """Return Silver's row count and value sum with Gold's record count, per year and element.

    The two counts match after a complete run. This check does not need the raw files.
    """
    group_cols = ["year", "element"]
    silver_totals_df = aggregate_totals(
        silver_table(spark, silver_path).read(), group_cols
    )
    return (
        silver_totals_df.unionByName(
            read_all_gold(spark, gold_path), allowMissingColumns=True
        )
        .where(rules.is_element())
        .groupBy(*group_cols)
        .agg(
            _sum_counts("row_count").alias("silver_rows"),
            _sum_counts("value_sum").alias("value_sum"),
            _sum_counts("record_count").alias("gold_records"),
        )
    )


def reconcile_layers(
    bronze_df: DataFrame, silver_path: str, gold_path: str, years: YearRange
) -> DataFrame:
    """Reconcile Bronze, Silver and Gold row counts, returning one row per year. Read-only.

    Silver is compared by month, so a missing month and a duplicated one cannot cancel out. Gold is
    compared with Silver, so ``gold_ok`` is false when Gold is stale.
    """
    spark = bronze_df.sparkSession
    years_df = spark.range(years.first, years.last + 1, numPartitions=1)
    coverage_df = gold_table(spark, gold_path, "station_coverage").read()
    layer_dfs = [
        years_df.select(F.col("id").cast("int").alias("year")),
        filter_to_period(bronze_df, years)
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(rules.is_clean()).alias("clean_rows"),
        ),
        silver_table(spark, silver_path)
        .read()
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(F.count("*").alias("silver_rows")),
        coverage_df.select("year", F.col("total_records").alias("gold_records")),
    ]
    count_cols = ("bronze_rows", "clean_rows", "silver_rows", "gold_records")
    sum_exprs = [_sum_counts(count_col).alias(count_col) for count_col in count_cols]
    mismatched_month = F.when(
        F.col("silver_rows") != F.col("clean_rows"), F.col("month")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layer_dfs)
        .where(rules.in_years(years))
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(*sum_exprs)
        .groupBy("year")
        .agg(
            *sum_exprs,
            (F.count(mismatched_month) == 0).alias("silver_ok"),
            F.sort_array(F.collect_list(mismatched_month)).alias("bad_months"),
        )
        .withColumn("gold_ok", F.col("gold_records") == F.col("silver_rows"))
    )


def _sum_counts(count_col: str, condition: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``condition``. Returns 0 instead of null."""
    counts = (
        F.col(count_col) if condition is None else F.when(condition, F.col(count_col))
    )
    return F.coalesce(F.sum(counts), F.lit(0))
