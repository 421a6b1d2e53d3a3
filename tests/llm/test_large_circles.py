"""Test that near-duplicate clusters in one candidate group are separated without cross-comparison or lost edges."""

from itertools import combinations

import pytest

from axlecast.llm.near_dedup.links import CandidateVerifier
from axlecast.scratch import workspace
from axlecast.session import create_small_dataframe
from tests.llm.corpus import run_named_jobs


def make_passage(prefix, length):
    return [f"{prefix}.{i}" for i in range(length)]


def make_duplicate_cluster(name, words, size):
    return [[*words, f"{name}-copy{i}"] for i in range(size)]


BOILERPLATE = make_passage("shared", 70)
FIRST, SECOND, THIRD = (
    BOILERPLATE + make_passage(name, 30) for name in ("first", "second", "third")
)
CLUSTERS = (
    make_duplicate_cluster("first", FIRST, 40)
    + make_duplicate_cluster("second", SECOND, 40)
    + make_duplicate_cluster("third", THIRD, 40)
)
# Similar to the second cluster but below the threshold, so that cluster's shingles are no longer unique to it.
OUTLIERS = make_duplicate_cluster("outsider", SECOND + make_passage("tail", 30), 2)
# A chain of near-duplicates that transitively connects the second and third clusters.
BRIDGE_DOCS = [
    words[:length] for words in (SECOND, THIRD) for length in (94, 86, 78)
] + [BOILERPLATE]
CASES = {
    "apart": CLUSTERS,
    "with_outsiders": CLUSTERS + OUTLIERS,
    "bridged": CLUSTERS + OUTLIERS + BRIDGE_DOCS,
}


def shingles(words):
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def partition(num_nodes, edges):
    components = [frozenset([node]) for node in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return set(components)


def verify_candidate_group(spark, texts):
    """Return verified edges and the nodes compared across tiles, grouping all texts and clusters 2 and 3 separately."""
    candidate_groups = {0: range(len(texts)), 40: range(40, 80), 80: range(80, 120)}
    members = [
        (hub, node, len(shingles(texts[node])))
        for hub, nodes in candidate_groups.items()
        for node in nodes
    ]
    cross_tile_nodes = set()

    class SpyVerifier(CandidateVerifier):
        def _stray_tiles(self, members_df, outliers_df, *args):
            cross_tile_nodes.update(row.node for row in outliers_df.collect())
            return super()._stray_tiles(members_df, outliers_df, *args)

    with workspace(spark) as scratch:
        edges_df = SpyVerifier(width=5, percent=85, tile_texts=8).links(
            create_small_dataframe(spark, members, "hub long, node long, size long"),
            create_small_dataframe(
                spark, enumerate(map(" ".join, texts)), "node long, text string"
            ),
            scratch,
        )
        return edges_df.collect(), cross_tile_nodes


@pytest.fixture(scope="module")
def runs(spark):
    return run_named_jobs(
        spark,
        **{
            name: lambda texts=texts: verify_candidate_group(spark, texts)
            for name, texts in CASES.items()
        },
    )


@pytest.mark.parametrize(
    "name, groups", [("apart", 3), ("with_outsiders", 4), ("bridged", 3)]
)
def test_connected_components_match_all_pairs_comparison(runs, name, groups):
    shingle_sets = list(map(shingles, CASES[name]))
    pairs = combinations(range(len(shingle_sets)), 2)
    expected_edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    edges, _ = getattr(runs, name)
    assert partition(len(shingle_sets), edges) == partition(
        len(shingle_sets), expected_edges
    )
    assert len(partition(len(shingle_sets), expected_edges)) == groups


@pytest.mark.parametrize(
    "name, expected", [("apart", set()), ("with_outsiders", {120, 121})]
)
def test_separate_clusters_skip_cross_tile_comparison(runs, name, expected):
    _, cross_tile_nodes = getattr(runs, name)
    assert cross_tile_nodes == expected
