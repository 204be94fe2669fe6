"""Connected components of a graph, in a number of iterations logarithmic in its size.

This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). Edges point from the larger ``node`` to the smaller ``parent``; the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.skew import salted_join
from gaugelake.sinks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``'s root (smallest node); roots are omitted.

    ``edges`` has two columns, the endpoints of each edge in either order.
    """
    endpoints = edges.columns
    directed = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges = materialize(directed.where(F.col("node") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    min_parents = _least_parents(edges).withColumnRenamed("node", "parent")
    # Salt the join to handle skew: the root of a giant component becomes every edge's parent.
    return salted_join(edges, min_parents, ["parent"], ["node"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(_least_parents(edges), "node")
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _least_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()
