"""Proximity searches that avoid a cross join match brute-force SQL. Locations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gaugelake.operators.components import connected_components
from gaugelake.plans.network.proximity import nearest_stations, station_proximity_groups
from gaugelake.sql import build_statement
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.made_up import write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a spatially skewed stations table and return the tables directory.

    A third of the stations share one coordinate, a third cluster in one city, and the rest
    cover edge cases such as the poles and the antimeridian.
    """
    rng = random.Random(5)
    locations = [(48.0, 11.0)] * 400
    locations += [(rng.gauss(48, 0.05), rng.gauss(11.1, 0.08)) for _ in range(400)]
    locations += [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(120)]
    locations += [
        (rng.gauss(0, 0.4), rng.gauss(0, 0.4) % 360 - 180) for _ in range(120)
    ]
    locations += [(rng.uniform(-60, -50), rng.uniform(0, 15)) for _ in range(100)]
    locations += [(10 + 0.13 * step, 30.0) for step in range(56)]
    locations += [(-90.0, 0.0), (-90.0, 77.0), (5.0, 180.0), (5.0, -180.0)]
    rng.shuffle(locations)
    stations = [
        (f"S{index}", *location, None, None) for index, location in enumerate(locations)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), stations=stations)


@pytest.mark.parametrize("query", [nearest_stations, station_proximity_groups])
def test_proximity_query_matches_brute_force_on_densely_clustered_stations(
    spark, crowded_dir, query
):
    assert_matches_sql(query(spark, crowded_dir), build_statement(query), crowded_dir)


def test_connected_components_handles_long_chain_and_large_star_graphs(spark):
    # Multiplying by 37 permutes the order of the 101 nodes along the chain.
    edge_id = F.col("id")
    chain_df = (
        spark.range(100)
        .select(edge_id * 37 % 101, (edge_id + 1) * 37 % 101)
        .toDF("a", "b")
    )
    star_df = spark.range(200, 500).select(F.lit(350), edge_id)

    components = collect_sorted_rows(connected_components(chain_df.union(star_df)))
    assert components == [(n, 0) for n in range(1, 101)] + [
        (n, 200) for n in range(201, 500)
    ]
