"""Test near-duplicate groups against an all-pairs comparison, and the statistical properties of min-max hashing."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from axlecast.llm.near_dedup.components import connected_components
from axlecast.llm.near_dedup.groups import drop_near_duplicates, find_near_duplicates
from axlecast.llm.near_dedup.signatures import MinMaxHasher, compute_shingle_sets
from axlecast.scratch import workspace
from axlecast.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    random_text,
    run_named_jobs,
    tokenize_words,
)


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"n{i}" for i in range(start, stop))


BASE = random_text(0, 150)
LONG = random_text(1, 60_000)
ROWS = [
    # Variants of one document. Some match the base, some match only their own variant, and some match nothing.
    (500, BASE),
    *(
        (doc_id, apply_random_edits(BASE, doc_id, 1 + doc_id % 5))
        for doc_id in range(100, 160)
    ),
    *(
        (
            doc_id + 100,
            apply_random_edits(
                apply_random_edits(BASE, doc_id, 1 + doc_id % 5), -doc_id, 1
            ),
        )
        for doc_id in range(100, 130)
    ),
    *((doc_id, BASE.upper().replace(" ", "\n")) for doc_id in range(300, 340)),
    # A transitive chain whose first and last documents share no shingles.
    *((460 - step, numbered_words(6 * step, 6 * step + 100)) for step in range(20)),
    # Jaccard threshold boundaries: 17 of 20 shingles is exactly 85%, and 16 of 20 is 80%.
    *[(1, numbered_words(1_000, 1_024)), (2, numbered_words(1_000, 1_021))],
    *[(3, numbered_words(2_000, 2_024)), (4, numbered_words(2_000, 2_020))],
    *[
        (5, LONG),
        (6, apply_random_edits(LONG, 6, 50)),
        (7, LONG[: len(LONG) // 2]),
        (8, "One id"),
        (9, None),
        (None, BASE),
    ],
    *EDGE_CASE_ROWS,
]


def shingles(text):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_duplicate_groups(threshold_percent):
    shingle_sets = [shingles(text) for _, text in ROWS]
    groups = [{index} for index in range(len(ROWS))]
    for left, right in combinations(range(len(ROWS)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            for index in merged:
                groups[index] = merged
    canonical_indices = [
        min(group, key=lambda index: (ROWS[index][0] is None, ROWS[index][0], index))
        for group in groups
    ]
    return list(zip(map(len, shingle_sets), canonical_indices, map(len, groups)))


@pytest.fixture(scope="module")
def runs(spark):
    docs_df = documents(spark, ROWS)

    def compute_path_graph_components():
        nodes = Random(0).sample(range(40), 40)
        with workspace(spark) as scratch:
            edges_df = create_small_dataframe(
                spark,
                [*zip(nodes, nodes[1:]), (50, 51), (51, 50), (60, 60)],
                "a long, b long",
            )
            return connected_components(edges_df, scratch).collect()

    return run_named_jobs(
        spark,
        given=docs_df.collect,
        whole_circles=lambda: find_near_duplicates(docs_df, 85).collect(),
        small_tiles=lambda: find_near_duplicates(docs_df, 85, tile_texts=8).collect(),
        kept=lambda: drop_near_duplicates(docs_df).collect(),
        empty=lambda: drop_near_duplicates(documents(spark, [])).collect(),
        path=compute_path_graph_components,
    )


@pytest.mark.parametrize("name", ["whole_circles", "small_tiles"])
def test_groups_match_all_pairs_comparison(runs, name):
    expected = bag(
        (
            doc_id,
            num_shingles,
            ROWS[canonical_index][0],
            doc_id == ROWS[canonical_index][0],
            group_size,
        )
        for (doc_id, _), (num_shingles, canonical_index, group_size) in zip(
            ROWS, reference_duplicate_groups(85)
        )
    )
    assert bag(row[:5] for row in getattr(runs, name)) == expected
    assert {
        (2, 17, 1, False, 2),
        (4, 16, 4, True, 1),
        (460, 96, 441, False, 20),
        (9, 0, 9, True, 1),
    } <= set(expected)


def test_deduplication_keeps_one_row_per_group(runs):
    assert bag(runs.kept) == bag(
        runs.given[index]
        for index in {index for _, index, _ in reference_duplicate_groups(80)}
    )
    assert runs.empty == []


def test_connected_components_handles_long_paths(runs):
    assert bag(runs.path) == bag(
        [*((node, 0) for node in range(40)), (50, 50), (51, 50)]
    )


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for seed in range(2_000):
        shingle_sets = compute_shingle_sets(
            pa.array([f"a{seed} b{seed} c{seed}", f"b{seed} c{seed} d{seed}"]), 1
        )
        left, right = MinMaxHasher(bands=4, rows=4, seed=seed).signatures(shingle_sets)
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    minhash_variance = 0.5 * 0.5 / 16
    assert np.var(estimates) < 0.8 * minhash_variance


def test_pairs_at_threshold_collide_in_an_lsh_band():
    texts = [
        numbered_words(100 * pair, 100 * pair + length)
        for pair in range(3_000)
        for length in (24, 20)
    ]
    buckets = MinMaxHasher().buckets(compute_shingle_sets(pa.array(texts), 5))
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(0.8**6, abs=0.01)
