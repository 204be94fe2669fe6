"""End-to-end similarity join: deduplicate, prefilter, join on prefixes, verify and cluster."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.rows import filter_by_row_keys
from gaugelake.llm.common.steps import shuffles_released
from gaugelake.llm.jaccard.candidates import order_sets
from gaugelake.llm.jaccard.links import LinkSearch
from gaugelake.llm.jaccard.screen import TEXT_KEY, prefilter_texts, text_key
from gaugelake.llm.jaccard.shingles import Similarity
from gaugelake.llm.jaccard.variants import assign_variant_keys, deduplicate_variants
from gaugelake.operators.components import connected_components
from gaugelake.operators.skew import salted_join
from gaugelake.sinks.scratch import materialize

# Approximate number of shingles on one side of a comparison, from at most about 1,000 sets.
BLOCK_WEIGHT = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Link documents with similar shingle sets, returning one row per input row.

    Output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's
    connected component) and ``n_links`` (the number of other rows directly linked to it). No link
    is missed; shingles are compared by 64-bit hash. ``block_weight`` bounds memory usage and does
    not affect the result.

    Null or blank text has no shingles and no links. Each row is matched on its own text, so
    duplicate rows link to each other. ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    clusters = _cluster_texts(docs, similarity, block_weight, LinkSearch.all_links)
    doc_keys = materialize(docs.select("doc_id", *text_key()))
    return salted_join(doc_keys, clusters, TEXT_KEY, ["doc_id"]).select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Components match those of ``find_near_duplicates``. Links are not counted, so members of a
    large cluster are compared only until they are known to be connected.
    """
    clusters = _cluster_texts(
        docs, similarity, block_weight, LinkSearch.connecting_links
    )
    return filter_by_row_keys(
        docs, clusters.where("first.row_key = leader").select("first.row_key")
    )


def _cluster_texts(
    docs: DataFrame,
    similarity: Similarity,
    block_weight: int,
    find_links: Callable[[LinkSearch], DataFrame],
) -> DataFrame:
    """Return each distinct text's shingle and link counts and its component's ``leader`` row key."""
    is_candidate = F.size("shingles") > 0
    with shuffles_released(docs.sparkSession):
        texts = materialize(prefilter_texts(docs, similarity))
        candidates = materialize(
            assign_variant_keys(texts.where(is_candidate), similarity)
        )
        sets = materialize(deduplicate_variants(candidates))
        search = LinkSearch(
            materialize(order_sets(sets, similarity)), similarity, block_weight
        )
        link_summary = materialize(
            _summarize_links(sets, materialize(find_links(search)))
        )

    shared_cols = [*TEXT_KEY, "first", F.col("size").alias("n_shingles")]
    singletons = texts.where(~is_candidate).select(
        *shared_cols,
        F.col("first.row_key").alias("leader"),
        F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0).alias("n_links"),
    )
    clustered = salted_join(candidates, link_summary, ["name"], TEXT_KEY)
    return singletons.unionByName(clustered.select(*shared_cols, "leader", "n_links"))


def _summarize_links(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component ``leader`` and ``n_links`` for each set, keyed by ``name``."""
    components = connected_components(links.select("set_id", "root"))
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    nodes = materialize(
        sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(degrees, "set_id", "left")
        .select(
            "name",
            "first",
            F.coalesce("component", "set_id").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    leaders = nodes.groupBy("component").agg(F.min("first")["row_key"].alias("leader"))
    return salted_join(nodes, leaders, ["component"], ["name"]).select(
        "name", "leader", "n_links"
    )
