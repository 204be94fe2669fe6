"""Generate candidate pairs of shingle sets and assign the comparisons to tasks.

Under a global shingle ordering, two similar sets must share one of their first few shingles: their
*prefixes*. Sets with the same prefix and size have the same candidates, and so form one *group*
(Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012).

A near-duplicate cluster has quadratically many candidate pairs, so they are never materialized.
Groups are packed into *blocks* of bounded weight, prefix filtering selects the block pairs to
compare, and a *tile* combines one block with a bounded weight of its candidate blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.evaluation import let
from gaugelake.llm.jaccard.shingles import Similarity
from gaugelake.operators.skew import salted_join
from gaugelake.sinks.scratch import materialize

# Frequency ratio between consecutive tiers. Shingles are sorted by tier, then by hash.
TIER_RATIO = 8
# A set's weight is its shingle count. This minimum bounds the number of sets per block.
MIN_SET_WEIGHT = 256
# For parallelism, families well below that bound still get about one tile per this many sets.
SETS_PER_TILE = 16


def order_sets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Sort each set's frequent shingles last to keep boilerplate out of its prefix.

    Adds ``prefix_length``, ``group`` and ``anchor``, a blocking key that near duplicates tend to
    share: the first shingle of the highest tier in the prefix.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    tiers = materialize(
        postings.groupBy("shingle")
        .count()
        .where(F.col("count") >= TIER_RATIO)
        .select("shingle", F.floor(F.log(float(TIER_RATIO), "count")).alias("tier"))
    )
    common_by_set = (
        postings.join(tiers, "shingle")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("tier", "shingle"))).alias("common"))
    )
    common = F.coalesce("common", F.array())
    prefix_length = similarity.prefix_length(F.col("size"))
    num_common_in_prefix = (prefix_length - F.col("size") + F.size(common)).cast("int")
    anchor = let(
        F.get(common, num_common_in_prefix - 1)["tier"],
        lambda tier: F.get(F.filter(common, lambda entry: entry["tier"] == tier), 0)[
            "shingle"
        ],
    )
    ordered_sets = sets.join(common_by_set, "set_id", "left").select(
        "set_id",
        "size",
        "copies",
        F.concat(
            F.array_except("shingles", common["shingle"]), common["shingle"]
        ).alias("ordered"),
        prefix_length.alias("prefix_length"),
        anchor.alias("anchor"),
    )
    return ordered_sets.withColumns(
        {
            "anchor": F.coalesce("anchor", F.col("ordered")[0]),
            "group": F.xxhash64("size", _prefix()),
        }
    )


def assign_blocks(ordered_sets: DataFrame, block_weight: int) -> DataFrame:
    """Return the ``block`` and ``weight`` of each ``set_id``.

    ``family`` groups sets by anchor and ``clan``, the component id of sets already known to be
    connected (null otherwise). ``is_crowded`` flags families whose weight exceeds ``block_weight``.
    """
    weight = F.greatest("size", F.lit(MIN_SET_WEIGHT)).alias("weight")
    members = ordered_sets.select(
        "set_id", "clan", F.xxhash64("anchor", "clan").alias("family"), weight
    )
    is_oversized = (F.sum("weight") > block_weight).alias("is_crowded")
    families = members.groupBy("family").agg(
        _num_parts(F.count("*"), block_weight), is_oversized
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    joined_df = salted_join(members, families, ["family"], ["set_id"])
    return joined_df.withColumn("block", block).drop("parts")


def candidate_block_pairs(
    ordered_sets: DataFrame, blocks: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair the blocks whose groups share a prefix shingle and pass the size and position filter.

    Each pair appears once, as ``first`` and ``second``. Pairs within the same ``clan`` are skipped.
    """
    prefixes = ordered_sets.select("set_id", "size", _prefix().alias("prefix"))
    groups = (
        prefixes.join(blocks, "set_id")
        .select("block", "clan", "size", "prefix")
        .distinct()
    )
    postings = materialize(
        groups.select(
            "block", "clan", "size", F.posexplode("prefix").alias("position", "shingle")
        )
        .groupBy("shingle", "clan", "block")
        .agg(
            F.min("size").alias("smallest"),
            F.max(similarity.largest_partner(F.col("size"), F.col("position"))).alias(
                "reach"
            ),
        )
    )
    # Drop each shingle's largest component from one join side to avoid forming its internal pairs.
    connected = postings.where("clan IS NOT NULL")
    largest = connected.groupBy("shingle").agg(
        F.mode("clan", deterministic=True).alias("clan")
    )
    return (
        postings.join(largest, ["shingle", "clan"], "left_anti")
        .alias("a")
        .join(postings.alias("b"), "shingle")
        .where(
            "IF(b.clan IS NULL, a.clan IS NULL AND a.block < b.block, NOT a.clan <=> b.clan)"
        )
        .where("a.smallest <= b.reach AND b.smallest <= a.reach")
        .selectExpr(
            "least(a.block, b.block) AS first", "greatest(a.block, b.block) AS second"
        )
        .distinct()
    )


def hub_block_pairs(
    ordered_sets: DataFrame, blocks: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each block with its family's hub block, and pair hubs via ``candidate_block_pairs``."""
    members = blocks.select("family", "block").distinct()
    hubs = members.groupBy("family").agg(F.min("block").alias("hub"))
    spokes = salted_join(members, hubs, ["family"], ["block"]).where("hub != block")
    hub_blocks = blocks.join(
        hubs.select(F.col("hub").alias("block")), "block", "left_semi"
    )
    return candidate_block_pairs(ordered_sets, hub_blocks, similarity).union(
        spokes.select("hub", "block")
    )


def plan_tiles(blocks: DataFrame, pairs: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per ``block`` in each tile (``host``, ``lane``), with an ``is_guest`` flag.

    Each block pair is assigned to one tile, with the higher-weight block as host and the other as
    guest. A block is also paired with itself if it has multiple sets and a null ``clan``.
    """
    total = F.struct(
        F.sum("weight").alias("weight"), F.count("*").alias("sets"), "block"
    )
    stats_df = blocks.groupBy("block", "clan").agg(total.alias("total"))
    unconnected = stats_df.where("total.sets > 1 AND clan IS NULL")
    totals = stats_df.drop("clan")
    self_pairs = unconnected.select("total", "total").toDF("host", "guest")
    cross_pairs = (
        pairs.join(totals.toDF("first", "one"), "first")
        .join(totals.toDF("second", "other"), "second")
        .select(
            F.greatest("one", "other").alias("host"),
            F.least("one", "other").alias("guest"),
        )
    )
    all_pairs = materialize(
        self_pairs.union(cross_pairs).select(
            F.col("host.block").alias("host"), "guest.*"
        )
    )
    tile_counts = all_pairs.groupBy("host").agg(_num_parts(F.sum("sets"), block_weight))
    return (
        salted_join(all_pairs, tile_counts, ["host"], ["block"])
        .select(
            "host",
            F.pmod(F.xxhash64("block"), F.col("parts")).alias("lane"),
            F.posexplode(F.array("host", "block")).alias("role", "block"),
        )
        .groupBy("host", "lane", "block")
        .agg((F.max("role") == 1).alias("is_guest"))
    )


def _prefix() -> Column:
    return F.slice("ordered", 1, F.col("prefix_length"))


def _num_parts(num_sets: Column, max_weight: int) -> Column:
    """Return the number of hash buckets for a group of sets. Each bucket pair becomes a tile."""
    parts_for_parallelism = F.floor(F.sqrt(2 * num_sets / SETS_PER_TILE))
    return F.greatest(
        F.ceil(F.sum("weight") / max_weight), parts_for_parallelism
    ).alias("parts")
