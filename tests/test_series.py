"""Daily series are distributed across enough partitions. All readings are synthetic."""

from pyspark.sql import functions as F

from gaugelake.plans.quality.gap_fill import fill_temperature_gaps
from tests.comparison import collect_sorted_rows
from tests.made_up import make_report, make_silver_df


def test_partition_size_stays_bounded_as_series_count_grows(spark, monkeypatch):
    monkeypatch.setattr("gaugelake.operators.series.MONTHS_PER_TASK", 100)
    gap_endpoints = {"20151231": 0, "20160102": 20}
    reports = [
        make_report(f"S{n}", day, "TMAX", gap_endpoints[day])
        for n in range(2_000)
        for day in gap_endpoints
    ]
    filled_df = fill_temperature_gaps(make_silver_df(spark, reports))
    partition_counts = collect_sorted_rows(
        filled_df.where("is_filled").groupBy(F.spark_partition_id(), "temp_c").count()
    )
    assert {temp_c for _, temp_c, _ in partition_counts} == {1.0}
    assert sum(gap_count for *_, gap_count in partition_counts) == 2_000
    assert max(gap_count for *_, gap_count in partition_counts) < 100
