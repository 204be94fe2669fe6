"""Scalability tests for shuffle size, skew, partitioning and pushdown. All readings are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gaugelake.elements import TRACKED
from gaugelake.functions.dates import format_date
from gaugelake.operators.gold import GOLD_TABLES, station_totals
from gaugelake.operators.landing import is_first_delivery, parse_landing_lines
from gaugelake.operators.series import pack_months
from gaugelake.operators.skew import top_n_per_group, salted_join, repartition_by_keys
from gaugelake.periods import ARCHIVE_YEARS
from gaugelake.plans.climate.extremes import find_heat_waves, rank_extreme_days
from gaugelake.plans.feed.deliveries import profile_delays
from gaugelake.plans.models.screening import screen_reports
from gaugelake.plans.quality.repeats import find_repeats
from gaugelake.plans.quality.sensors import find_implausible_values
from gaugelake.schemas import BRONZE
from gaugelake.sinks.scratch import materialize
from gaugelake.sources.csv_reports import read_reports
from gaugelake.sources.tables import InputTables
from gaugelake.streaming.monitoring import start_record_alerts
from gaugelake.streaming.runner import BATCH_BYTES, StreamState
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    HOT_STATION_ID,
    append_to_table,
    days,
    make_landing_rows,
    make_report,
    make_silver_df,
    utc,
    write_lines,
)
from tests.query_plans import physical_plan, settings, count_shuffled_rows

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
SMALL_PARTITION_SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture(scope="module")
def flood(spark):
    """Return a skewed silver DataFrame with 100,000 reports for one station on a single day."""
    template_df = make_silver_df(
        spark, [make_report(HOT_STATION_ID, "20150101", "TMAX", 1)]
    )
    row = template_df.first()
    literal_columns = (
        F.lit(row[name]).cast(dtype).alias(name) for name, dtype in template_df.dtypes
    )
    reports_df = spark.range(100_000, numPartitions=4).select("id", *literal_columns)
    return reports_df.withColumn("value", (F.col("id") % 5).cast("int")).drop("id")


def pack_all_months(silver):
    return pack_months(silver, TRACKED)


def three_highest(silver):
    return top_n_per_group(silver, ["station_id"], [F.desc("value")], 3)


@pytest.mark.parametrize(
    "analysis",
    [
        station_totals,
        pack_all_months,
        three_highest,
        find_repeats,
        find_heat_waves,
        find_implausible_values,
        rank_extreme_days,
    ],
)
def test_hot_key_is_reduced_before_any_shuffle(flood, analysis):
    assert 0 < count_shuffled_rows(analysis(flood)) < 100


def score_as_raw_reports(silver):
    bronze_df = silver.withColumn("obs_date", format_date(F.col("obs_date"))).select(
        *BRONZE.names
    )
    return screen_reports(bronze_df, ARCHIVE_YEARS, last_training_year=2014).scores


@pytest.mark.parametrize("analysis", [find_repeats, score_as_raw_reports])
def test_analysis_uses_skew_join_for_hot_key(spark, flood, analysis):
    with settings(spark, SMALL_PARTITION_SHUFFLE_JOIN_CONF):
        result_df = analysis(materialize(flood))
        result_df.toArrow()
        assert "skew=true" in physical_plan(result_df)


def test_alert_stream_uses_skew_join_for_hot_key(spark, tmp_path, capsys):
    for file_id in range(4):
        lines = (f"{HOT_STATION_ID},20200101,TMAX,{value}" for value in range(5_000))
        append_to_table(
            tmp_path,
            "landing_lines",
            make_landing_rows(file_id, 1, utc(2020, 2, 1), lines),
        )
    january_days = [
        day for day in days(date(2015, 1, 1), date(2016, 1, 31)) if day.month == 1
    ]
    history_df = make_silver_df(
        spark, [make_report(HOT_STATION_ID, day, "TMAX", 4_998) for day in january_days]
    )
    with settings(spark, SMALL_PARTITION_SHUFFLE_JOIN_CONF):
        lines = InputTables(spark, str(tmp_path)).landing_stream(BATCH_BYTES)
        state = StreamState(f"{tmp_path}/state")
        query = start_record_alerts(lines, f"{tmp_path}/out", state, history_df)
        query.awaitTermination()
    query.explain()
    assert "skew=true" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    for index in range(600):
        write_lines(tmp_path / f"{index}.csv", "A,20200101,TMAX,1")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32m"}):
        num_partitions = (
            read_reports(spark, str(tmp_path))
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )
    # Spark's default openCostInBytes of 4 MB would produce 75 partitions.
    assert num_partitions <= max(10, spark.sparkContext.defaultParallelism)


def test_salted_join_distributes_hot_key_without_losing_rows(spark):
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(8_000).select("id", join_key)
    lookup_df = spark.range(4_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        max_partition_rows = max(
            n
            for _, n in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", "left")
        )
    assert max_partition_rows < 8_000 / 6


def test_small_repartitioned_input_is_not_coalesced(spark):
    partition_ids_df = repartition_by_keys(spark.range(200), ["id"]).select(
        F.spark_partition_id()
    )
    assert len(set(collect_sorted_rows(partition_ids_df))) == 8


def test_gold_table_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    silver_df = InputTables(spark, sample_dir).silver()
    plan = physical_plan(
        GOLD_TABLES["annual_temperature_trends"].from_silver(silver_df)
    )
    assert (
        "ReadSchema: struct<obs_date:string,element:string,value:int,q_flag:string>"
        in plan
    )
    assert "GreaterThanOrEqual(obs_date,20100101)" in plan
    assert "In(element, [TMAX,TMIN])" in plan


def test_landing_lines_are_parsed_once_and_delivery_filter_is_pushed_down(
    spark, sample_dir
):
    landing_df = InputTables(spark, sample_dir).landing_lines()
    assert physical_plan(profile_delays(landing_df)).count("split(line_text") == 1
    assert "EqualTo(delivery,1)" in physical_plan(
        parse_landing_lines(landing_df).where(is_first_delivery())
    )
