"""Build verified similarity edges from LSH band buckets without enumerating the pairs in each bucket.

The most central text in each bucket is its *hub*. Buckets with the same hub form a *candidate cluster*, so any two
texts that share a bucket also share a cluster, and a text is shuffled once per cluster rather than once per band.

Each cluster is hash-partitioned into tiles of bounded size, with the hub replicated to every tile. Comparing within
tiles fully resolves a small cluster, and resolves every text that connects to the hub in a large one. The remaining
*unmatched* members are compared across tiles only if no exact similarity bound rules them out.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from axlecast.llm.common.batches import release_memory
from axlecast.llm.near_dedup.bounds import (
    find_bridge_candidates,
    prune_unmatched_candidates,
    assign_member_groups,
)
from axlecast.llm.near_dedup.components import connected_components
from axlecast.llm.near_dedup.tiles import COMPARISON_SCHEMA, compare_tile
from axlecast.operators.joins import SizedDimension, union_all
from axlecast.scratch import Workspace

LARGE_TILE_BYTES = 512 * 1024


def build_candidate_clusters(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Cluster ``nodes`` by their ``buckets``, returning ``hub``, ``node`` and ``size`` per member, including the hub."""
    bucket_entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = SizedDimension.store(
        bucket_entries.groupBy("bucket").count().where(col("count") > 1), work
    )
    members = work.store(shared_buckets.join_to(bucket_entries, ["bucket"], "inner"))
    # An original text shares more buckets with more texts than any near-duplicate derived from it.
    with_centrality = members.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("node"))
    )
    hubs = with_centrality.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub")
    )
    return work.store(
        SizedDimension.store(hubs, work)
        .join_to(members, ["bucket"])
        .select("hub", "node", "size")
        .distinct()
    )


@dataclass(frozen=True)
class CandidateVerifier:
    """Verifies matches within candidate clusters, in blocks of about ``tile_texts`` texts or ``tile_shingles`` shingles."""

    width: int
    percent: int
    tile_texts: int = 512
    tile_shingles: int = 500_000

    def links(
        self, clusters: DataFrame, texts: DataFrame, work: Workspace
    ) -> DataFrame:
        """Return (``node``, ``root``) edges with the same connectivity as an all-pairs comparison within each cluster."""
        cluster_stats = clusters.groupBy("hub").agg(
            self._blocks().alias("blocks"), F.min("size").alias("smallest")
        )
        members = SizedDimension.store(cluster_stats, work).join_to(
            clusters, ["hub"], "inner"
        )
        is_hub = col("node") == col("hub")
        is_split = col("blocks") > 1
        tile_id = _assigned_block_id("blocks").alias("tile")
        member_assignments = members.where(~is_hub).select(
            "hub", tile_id, is_split.alias("wants_novel"), "node"
        )
        hub_assignments = member_assignments.withColumn("node", col("hub")).distinct()
        tiles = member_assignments.union(hub_assignments).join(texts, "node")
        comparisons = work.store(self._compare(tiles))

        all_comparisons = [comparisons]
        split_members = members.where(is_split)
        if not split_members.isEmpty():
            unmatched = self._open_strays(split_members, comparisons, work)
            all_comparisons.append(
                self._compare(
                    self._stray_tiles(
                        split_members.where(~is_hub), unmatched, texts, work
                    )
                )
            )
        return _extract_links(union_all(all_comparisons))

    def _open_strays(
        self, members: DataFrame, comparisons: DataFrame, work: Workspace
    ) -> DataFrame:
        """Return the unmatched members that remain after pruning by similarity bounds.

        If they fit in one block per cluster, comparing them is cheaper than computing further bounds.
        """
        unmatched = work.store(
            prune_unmatched_candidates(members, comparisons, self.percent)
        )
        is_large = self._blocks() > 1
        if (
            unmatched.groupBy("hub")
            .agg(is_large.alias("is_large"))
            .where("is_large")
            .count()
            == 0
        ):
            return unmatched
        grouped_members = assign_member_groups(
            members,
            comparisons,
            unmatched,
            connected_components(_extract_links(comparisons), work),
            work,
        )
        return work.store(
            find_bridge_candidates(
                grouped_members, is_large, self.percent, work
            ).select(*members.columns)
        )

    def _stray_tiles(
        self,
        members: DataFrame,
        unmatched: DataFrame,
        texts: DataFrame,
        work: Workspace,
    ) -> DataFrame:
        """Build one tile for each pair of an ``unmatched`` block and a ``members`` block within a cluster."""
        block_counts = SizedDimension.store(
            unmatched.groupBy("hub").agg(self._blocks().alias("stray_blocks")), work
        )

        def assign_tiles(
            df: DataFrame, partition_col: str, replicate_col: str
        ) -> DataFrame:
            return (
                block_counts.join_to(df, ["hub"], "inner")
                .join(texts, "node")
                .withColumn(partition_col, _assigned_block_id(partition_col))
                .withColumn(replicate_col, explode(_all_block_ids(replicate_col)))
                .withColumns(
                    {"tile": array("blocks", "stray_blocks"), "wants_novel": lit(False)}
                )
            )

        return assign_tiles(members, "blocks", "stray_blocks").unionByName(
            assign_tiles(unmatched, "stray_blocks", "blocks")
        )

    def _blocks(self) -> Column:
        return ceil(
            greatest(count("*") / self.tile_texts, F.sum("size") / self.tile_shingles)
        )

    def _compare(self, tiles: DataFrame) -> DataFrame:
        width, percent = self.width, self.percent

        def compare(tile: pa.Table) -> pa.Table:
            comparisons = compare_tile(tile, width, percent)
            if tile.nbytes > LARGE_TILE_BYTES:
                release_memory()
            return comparisons

        projected = tiles.select("hub", "tile", "node", "text", "wants_novel")
        return projected.groupBy("hub", "tile").applyInArrow(compare, COMPARISON_SCHEMA)


def _extract_links(comparisons: DataFrame) -> DataFrame:
    return comparisons.where(col("node") != col("root")).select("node", "root")


def _assigned_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)
