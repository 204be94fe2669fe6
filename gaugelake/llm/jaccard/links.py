"""Find similarity links between ordered sets: all links, or just enough to connect each component.

A cluster of a million near-duplicates has half a trillion links, but a million can connect it.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.jaccard.candidates import (
    assign_blocks,
    hub_block_pairs,
    candidate_block_pairs,
    plan_tiles,
)
from gaugelake.llm.jaccard.shingles import Similarity
from gaugelake.llm.jaccard.tiles import LINKS, verify_tile
from gaugelake.operators.components import connected_components
from gaugelake.operators.skew import salted_join, repartition_by_keys
from gaugelake.sinks.scratch import materialize


@dataclass(frozen=True)
class LinkSearch:
    """Similarity self-join on materialized ``order_sets`` output. Results use the ``LINKS`` schema."""

    ordered: DataFrame
    similarity: Similarity
    block_weight: int

    def all_links(self) -> DataFrame:
        """Verify every candidate pair once, producing exact link counts."""
        return self._verify_candidates(self._blocks())

    def connecting_links(self) -> DataFrame:
        """Return links that form the same components as ``all_links``, without reliable counts.

        Blocks in a dense cluster are first compared with a single hub block. This merges most of the
        cluster into one component (``clan``), so candidate pairs within it can then be skipped.
        """
        blocks = self._blocks()
        dense_blocks = blocks.where("is_crowded")
        if dense_blocks.isEmpty():
            return self._verify_candidates(blocks)
        hub_pairs = hub_block_pairs(self.ordered, dense_blocks, self.similarity)
        hub_links = materialize(self._verify(dense_blocks, hub_pairs))
        return hub_links.union(
            self._verify_candidates(self._blocks(self._clans(dense_blocks, hub_links)))
        )

    def _blocks(self, components: DataFrame | None = None) -> DataFrame:
        if components is None:
            members = self.ordered.withColumn("clan", F.lit(None).cast("long"))
        else:
            members = self.ordered.join(components, "set_id", "left")
        return materialize(assign_blocks(members, self.block_weight))

    def _clans(self, blocks: DataFrame, links: DataFrame) -> DataFrame:
        """Map ``set_id`` to component id (``clan``) for components of at least ``block_weight``."""
        components = connected_components(links.select("set_id", "root")).toDF(
            "set_id", "clan"
        )
        members = materialize(
            blocks.select("set_id", "weight")
            .join(components, "set_id", "left")
            .withColumn("clan", F.coalesce("clan", "set_id"))
        )
        component_weights = members.groupBy("clan").agg(F.sum("weight").alias("total"))
        large_components = component_weights.where(F.col("total") >= self.block_weight)
        return salted_join(
            members, large_components, ["clan"], ["set_id"], "left_semi"
        ).drop("weight")

    def _verify_candidates(self, blocks: DataFrame) -> DataFrame:
        return self._verify(
            blocks, candidate_block_pairs(self.ordered, blocks, self.similarity)
        )

    def _verify(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        similarity = self.similarity

        def verify(tile: pa.Table) -> pa.Table:
            return verify_tile(tile, similarity)

        tile_blocks = plan_tiles(blocks, block_pairs, self.block_weight)
        tile_sets = tile_blocks.join(blocks.select("block", "set_id"), "block")
        members = repartition_by_keys(
            tile_sets.join(self.ordered.drop("anchor"), "set_id"), ["host", "lane"]
        )
        return members.groupBy("host", "lane").applyInArrow(verify, LINKS)
