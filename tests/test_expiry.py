"""The expiry check shuffles only the Silver rows it needs. All observations are synthetic."""

from datetime import date

import pytest

from gaugelake.jobs.expiry import find_unloaded_files
from gaugelake.operators import prefilter
from gaugelake.schemas import LANDING_LINES
from gaugelake.sinks.lakehouse import silver_table
from tests.comparison import collect_sorted_rows
from tests.made_up import make_df, make_landing_rows, make_report, make_silver_df, utc
from tests.query_plans import settings, count_shuffled_rows


def test_revision_does_not_shuffle_other_stations_in_same_month(spark, lake):
    bronze_rows = [make_report(f"S{n}", "20150601", "TMAX", n) for n in range(5_000)]
    silver_table(spark, lake.silver_path).append(make_silver_df(spark, bronze_rows))
    csv_lines = ["S1,20150601,TMAX,1", "S2,20150601,TMAX,9", "S2,20150602,TMAX,9"]
    landing_df = make_df(
        spark, make_landing_rows(1, 1, utc(2020, 1, 1), csv_lines), LANDING_LINES
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unloaded_df = find_unloaded_files(landing_df, lake.silver_path)
        assert count_shuffled_rows(unloaded_df) < 100
    assert collect_sorted_rows(unloaded_df) == [
        (1, "landing/2020/01/", date(2020, 3, 1), 1, 1)
    ]


@pytest.mark.parametrize(("words", "most_kept"), [(1, 10_000), (100, 2_000)])
def test_saturated_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(prefilter, "WORDS", words)
    keys_df = spark.range(0, 10_000, 10)
    candidate_rows = collect_sorted_rows(
        prefilter.bloom_filter_rows(spark.range(10_000), keys_df, ["id"])
    )
    assert set(collect_sorted_rows(keys_df)) <= set(candidate_rows)
    assert len(candidate_rows) == len(set(candidate_rows)) <= most_kept
