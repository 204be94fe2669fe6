"""Tests for the shuffle size of report screening. All readings are synthetic."""

from gaugelake.periods import ARCHIVE_YEARS
from gaugelake.plans.models.screening import screen_reports
from gaugelake.schemas import BRONZE
from tests.made_up import make_df, make_report
from tests.query_plans import settings, count_shuffled_rows, written_tables


def test_precipitation_and_snow_rows_are_scored_without_shuffling(spark):
    day_element_pairs = [
        ("20150101", "PRCP"),
        ("20180101", "PRCP"),
        ("20180101", "SNOW"),
    ]
    reports = [
        make_report(f"S{n}", day, element, 5)
        for n in range(1_000)
        for day, element in day_element_pairs
    ]
    bronze_df = make_df(
        spark, [*reports, make_report("S1", "20180101", "TMAX", 5)], BRONZE
    ).coalesce(2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with written_tables(spark) as intermediate_dfs:
            scores_df = screen_reports(bronze_df, ARCHIVE_YEARS).scores
        assert (
            0
            < sum(count_shuffled_rows(df) for df in [*intermediate_dfs, scores_df])
            < 100
        )
    assert scores_df.where("score BETWEEN 0 AND 1").count() == 2_001
