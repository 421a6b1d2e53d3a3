"""Exact similarity bounds that prune most cross-tile comparisons for the unmatched members of a large cluster.

A shingle unique to one text in a candidate cluster contributes to no intersection. A shingle unique to an already
connected group contributes to no intersection that could merge two groups. A text with too many such shingles
cannot reach the similarity threshold and needs no further comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    size,
)

from axlecast.operators.joins import SizedDimension
from axlecast.scratch import Workspace

_MEMBER_KEY = ["hub", "node"]


def prune_unmatched_candidates(
    members: DataFrame, comparisons: DataFrame, percent: int
) -> DataFrame:
    """Return the unmatched members, excluding those with too many unique shingles to match anything in the cluster.

    This eliminates clusters whose texts share only boilerplate.
    """
    unique_counts = (
        comparisons.select(*_MEMBER_KEY, explode("novel").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy(*_MEMBER_KEY)
        .agg(count("*").alias("own"))
    )
    unmatched = comparisons.where(col("root") != col("hub")).select(*_MEMBER_KEY)
    return (
        members.join(unmatched, _MEMBER_KEY, "left_semi")
        .join(unique_counts, _MEMBER_KEY, "left")
        .where(_can_reach_threshold(coalesce("own", lit(0)), percent))
        .select(*members.columns)
    )


def assign_member_groups(
    members: DataFrame,
    comparisons: DataFrame,
    unmatched: DataFrame,
    components: DataFrame,
    work: Workspace,
) -> DataFrame:
    """Return the ``unmatched`` members and the members connected to their hubs, with ``novel`` shingles and ``group``.

    ``is_settled`` is true if a text is in the same group as its hub, even if only through edges in another cluster.
    """
    hubs = (
        unmatched.select("hub")
        .distinct()
        .join(components.toDF("hub", "hub_component"), "hub", "left")
    )
    matched = comparisons.where(
        (col("root") == col("hub")) & (col("node") != col("hub"))
    )
    remaining = matched.unionByName(
        comparisons.join(unmatched, _MEMBER_KEY, "left_semi")
    )
    group = coalesce("component", "node")
    is_in_hub_group = group == coalesce("hub_component", "hub")
    return work.store(
        SizedDimension.store(hubs, work)
        .join_to(remaining, ["hub"], "inner")
        .join(members, _MEMBER_KEY)
        .join(components, "node", "left")
        .select(
            *members.columns,
            "novel",
            group.alias("group"),
            is_in_hub_group.alias("is_settled"),
        )
    )


def find_bridge_candidates(
    members: DataFrame, is_large: Column, percent: int, work: Workspace
) -> DataFrame:
    """Return unmatched members that cover at least one endpoint of every edge between two groups.

    ``members`` is the output of ``assign_member_groups``. A single text outside a large group can share most of
    that group's shingles, which weakens the bound. Groups that satisfy the aggregate expression ``is_large`` are
    therefore pruned again, against only the hub's group and each other. Their edges to the remaining groups are
    found from the other endpoint.
    """
    candidates = _filter_by_cross_group_overlap(members, percent, work)
    large_groups = (
        candidates.groupBy("hub", "group")
        .agg(is_large.alias("is_large"))
        .where("is_large")
    )
    flagged = SizedDimension.store(large_groups, work).join_to(
        candidates, ["hub", "group"]
    )
    is_in_hub_or_large_group = col("is_settled") | isnotnull("is_large")
    refiltered = _filter_by_cross_group_overlap(
        flagged.where(is_in_hub_or_large_group), percent, work
    )
    return flagged.where(~is_in_hub_or_large_group).unionByName(
        refiltered.where(~col("is_settled"))
    )


def _filter_by_cross_group_overlap(
    members: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """Keep members that are in the hub's group or share enough shingles with the hub or other groups in ``members``."""
    shingles = members.select(*_MEMBER_KEY, "group", explode("novel").alias("shingle"))
    shared_shingles = (
        shingles.groupBy("hub", "shingle")
        .agg((F.min("group") < F.max("group")).alias("is_shared"))
        .where("is_shared")
    )
    shared_counts = (
        SizedDimension.store(shared_shingles, work)
        .join_to(shingles, ["hub", "shingle"], "left_semi")
        .groupBy(*_MEMBER_KEY)
        .count()
    )
    num_unshared = size("novel") - coalesce("count", lit(0))
    candidates = members.join(shared_counts, _MEMBER_KEY, "left").where(
        col("is_settled") | _can_reach_threshold(num_unshared, percent)
    )
    return work.store(candidates.select(*members.columns))


def _can_reach_threshold(num_unshared: Column, percent: int) -> Column:
    """Check if a text can reach the Jaccard threshold with a cluster member lacking ``num_unshared`` of its shingles."""
    max_intersection = col("size") - num_unshared
    min_union = col("size") + greatest(col("smallest") - max_intersection, lit(0))
    return 100 * max_intersection >= percent * min_union
