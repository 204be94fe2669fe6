"""Tests that estimates stay within their error bounds of exact results computed by DuckDB."""

from bisect import bisect_left, bisect_right

from gaugelake.plans.estimates import distributions, stations
from gaugelake.schemas import BRONZE
from gaugelake.sql import with_common_ctes
from tests.comparison import collect_sorted_rows, run_sql
from tests.made_up import make_df, make_report, make_silver_df


def run_reference_sql(query, tables_dir):
    return sorted(run_sql(with_common_ctes(query), tables_dir))


def assert_estimates_close(estimated_rows, exact_rows):
    assert [row[:-2] for row in estimated_rows] == [row[:-2] for row in exact_rows]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        for estimate, exact_count in zip(estimated_row[-2:], exact_row[-2:]):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_coverage_is_within_five_percent(spark, tables_dir):
    query = """
        SELECT year, count(*), count(DISTINCT station_id), count(DISTINCT obs_date || station_id)
        FROM silver GROUP BY year
    """
    estimates = collect_sorted_rows(stations.approx_station_coverage(spark, tables_dir))
    assert_estimates_close(estimates, run_reference_sql(query, tables_dir))


def test_rolling_station_counts_are_within_five_percent(spark, tables_dir):
    query = """
        SELECT country_code, m.year, m.month, sum(n),
               count(DISTINCT station_id) FILTER (e.month = m.month), count(DISTINCT station_id)
        FROM (SELECT DISTINCT country_code, year, month FROM silver) m
        JOIN (SELECT country_code, year, month, station_id, count(*) AS n
              FROM silver GROUP BY ALL) e USING (country_code)
        WHERE (m.year - e.year) * 12 + m.month - e.month BETWEEN 0 AND 11 GROUP BY ALL
    """
    estimates = collect_sorted_rows(
        stations.approx_rolling_active_stations(spark, tables_dir)
    )
    assert_estimates_close(estimates, run_reference_sql(query, tables_dir))


def test_new_month_merges_with_stored_high_cardinality_sketches(spark, tmp_path):
    for day, station_numbers in (
        ("20200131", range(20_000)),
        ("20200201", range(10_000, 30_000)),
    ):
        silver_df = make_silver_df(
            spark, [make_report(f"AA{n}", day, "TMAX", 1) for n in station_numbers]
        )
        stations.write_monthly_sketches(silver_df, str(tmp_path))

    assert_estimates_close(
        collect_sorted_rows(stations.rolling_active_stations(spark, str(tmp_path))),
        [
            ("AA", 2020, 1, 20_000, 20_000, 20_000),
            ("AA", 2020, 2, 40_000, 20_000, 30_000),
        ],
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, tables_dir):
    query = """
        SELECT year, month, element, count(*), list_sort(list(value)) FROM silver GROUP BY ALL
    """
    estimates = collect_sorted_rows(
        distributions.approx_value_percentiles(spark, tables_dir)
    )
    for estimated_row, (*group, values) in zip(
        estimates, run_reference_sql(query, tables_dir), strict=True
    ):
        assert list(estimated_row[:4]) == group
        for percentile, value in zip(
            distributions.PERCENTILES, estimated_row[4:], strict=True
        ):
            assert value in values
            assert bisect_left(values, value) <= (percentile + 0.5) / 100 * len(values)
            assert bisect_right(values, value) >= (percentile - 0.5) / 100 * len(values)


def test_finds_heavy_hitters_with_exact_counts(spark, tables_dir):
    query = """
        SELECT station_id, count(*) AS n, sum(n) OVER () AS total
        FROM bronze_observations WHERE station_id IS NOT NULL
        GROUP BY station_id QUALIFY n * 100 >= total
    """
    heavy_hitters = collect_sorted_rows(
        distributions.approx_heavy_stations(spark, tables_dir)
    )
    assert heavy_hitters == run_reference_sql(query, tables_dir)


def test_heavy_hitter_at_threshold_is_not_evicted_by_later_stations(spark):
    station_ids = ["heavy"] * 100 + [f"light {n}" for n in range(9_900)]
    bronze_df = make_df(
        spark,
        [make_report(station_id, None, None, None) for station_id in station_ids],
        BRONZE,
    )
    assert collect_sorted_rows(distributions.find_heavy_hitter_stations(bronze_df)) == [
        ("heavy", 100, 10_000)
    ]
