"""Exact Jaccard comparison of full shingle sets within a *tile*, a bounded group of texts processed by one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from axlecast.llm.common.batches import to_list_array
from axlecast.llm.near_dedup.signatures import compute_shingle_sets

COMPARISON_SCHEMA = "hub long, node long, root long, novel array<long>"
SHINGLES_PER_PRODUCT = 4_096


def compare_tile(tile: pa.Table, width: int, threshold_percent: int) -> pa.Table:
    """Find the connected components of a tile's similarity graph and return each ``node`` with its component ``root``.

    The result has one row per text, and the hub is always the root of its component. For rows with ``wants_novel``
    set, ``novel`` contains the shingles that are not in the hub's set.
    """
    nodes = tile["node"].to_numpy()
    is_hub = nodes == tile["hub"].to_numpy()
    shingle_sets = compute_shingle_sets(tile["text"].combine_chunks(), width)
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _count_pairwise_intersections(shingle_sets, set_sizes)
    adjacency = 100 * intersections >= threshold_percent * (
        set_sizes[:, None] + set_sizes - intersections
    )

    hub_shingles = shingle_sets[is_hub.argmax()]
    novel_sets = [
        (
            np.setdiff1d(shingles, hub_shingles, assume_unique=True)
            if wants_novel
            else shingles[:0]
        )
        for shingles, wants_novel in zip(shingle_sets, tile["wants_novel"].to_pylist())
    ]
    return pa.table(
        {
            "hub": tile["hub"],
            "node": nodes,
            "root": nodes[
                _find_component_roots(adjacency, np.lexsort((nodes, ~is_hub)))
            ],
            "novel": to_list_array(
                np.concatenate(novel_sets).view(np.int64),
                [len(shingles) for shingles in novel_sets],
            ),
        }
    )


def _count_pairwise_intersections(
    shingle_sets: list[np.ndarray], set_sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using blockwise products of the incidence matrix."""
    shingle_ids = pd.factorize(np.concatenate(shingle_sets))[0]
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    set_indices = np.repeat(np.arange(len(shingle_sets)), set_sizes)[shared_mask]
    block_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]], SHINGLES_PER_PRODUCT
    )
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for block_id in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block_id
        incidence = np.zeros(
            (len(shingle_sets), columns[in_block].max() + 1), np.float32
        )
        incidence[set_indices[in_block], columns[in_block]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(
    adjacency: np.ndarray, priority_order: np.ndarray
) -> np.ndarray:
    """Return the root of each node's connected component, which is its first member in ``priority_order``."""
    roots = np.full(len(adjacency), -1)
    for root in priority_order:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
