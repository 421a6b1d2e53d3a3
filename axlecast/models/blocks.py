"""Executor-side kernels for a block of examples: tree traversal and aggregation by node, feature and bin.

``columns`` holds one feature per row. A tree is an array of ``NODE_DTYPE`` with the root first. A node's right child
is at index ``left + 1``. A leaf's ``left`` points to itself, and no value exceeds its split threshold.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

NODE_DTYPE = [
    *((name, "i8") for name in ("level", "left", "feature", "rows")),
    *((name, "f8") for name in ("threshold", "gain", "weight", "value", "step")),
    ("bin", "u1"),
]
_RANK_DTYPE = [("score", "f8"), ("above", "u4")]
# Small enough for a chunk to stay in the CPU cache while each feature is aggregated in turn.
_SCAN_CHUNK_ROWS = 16_384
_GC_FREEZE_THRESHOLD = 20_000


def freeze_worker_gc() -> None:
    """Exclude loaded libraries from the garbage collection after each task, which takes longer than a short task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def concat_block_parts(bins: Sequence[bytes], labels: Sequence[bytes]) -> dict:
    """Concatenate serialized parts into a single block with zero margins and no trees applied."""
    columns = np.hstack(
        [
            np.frombuffer(part_bins, np.uint8).reshape(-1, len(part_labels))
            for part_bins, part_labels in zip(bins, labels)
        ]
    )
    all_labels = np.frombuffer(b"".join(labels), np.uint8)
    return {
        "columns": columns,
        "labels": all_labels,
        "margin": np.zeros(len(all_labels)),
        "rounds": 0,
    }


def predict_leaves(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the leaf index of each example."""
    # Scanning a whole byte column per split is several times faster than gathering each example's feature value.
    node_ids = np.zeros(columns.shape[1], dtype=np.min_scalar_type(len(tree)))
    for node_id, (left_id, feature, split_bin) in enumerate(
        tree[["left", "feature", "bin"]].tolist()
    ):
        if left_id != node_id:
            goes_right = (columns[feature] > split_bin).view(np.uint8)
            node_ids += (node_ids == node_id).view(np.uint8) * (
                goes_right + node_ids.dtype.type(left_id - node_id)
            )
    return node_ids


def iter_staged_margins(
    trees: Sequence[np.ndarray], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the examples' cumulative margins after each tree."""
    margins = 0.0
    for tree in trees:
        margins = margins + tree["step"].take(predict_leaves(tree, columns))
        yield margins


def advanced(block: dict, trees: Sequence[np.ndarray]) -> dict:
    """Return a copy of ``block`` with the predictions of ``trees`` added to its margins."""
    margin_updates = (
        tree["step"].take(predict_leaves(tree, block["columns"])) for tree in trees
    )
    return {
        **block,
        "margin": sum(margin_updates, block["margin"]),
        "rounds": block["rounds"] + len(trees),
    }


def compute_residuals(block: dict) -> np.ndarray:
    """Return the next tree's targets: signed labels for the first tree, then the negative log-loss gradient."""
    signed_labels = 2.0 * block["labels"] - 1
    return (
        4 * signed_labels / (1 + np.exp(2 * signed_labels * block["margin"]))
        if block["rounds"]
        else signed_labels
    )


def histograms(
    block: dict,
    unseen: Sequence[np.ndarray],
    tree: np.ndarray,
    wanted: Sequence[int],
    draw: int,
    class_weights: np.ndarray,
    bins: Sequence[int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute class counts and weighted residual sums of the sampled examples, per ``wanted`` node and bin.

    The bins of all features are concatenated. The third array is each node's weighted sum of squared residuals.
    The ``unseen`` trees are not yet included in the block's margins and are applied only to the selected examples.
    """
    freeze_worker_gc()
    node_ids = predict_leaves(tree, block["columns"])
    is_sampled = (block["draws"] & (1 << draw)) > 0
    rows_by_node = [
        np.flatnonzero(is_sampled & (node_ids == node_id)) for node_id in wanted
    ]
    row_indices = np.concatenate(rows_by_node)
    slots = np.repeat(
        np.arange(len(wanted)), [len(node_rows) for node_rows in rows_by_node]
    )
    sample = {
        name: block[name].take(row_indices, axis=-1)
        for name in ("columns", "labels", "margin")
    }
    residuals = compute_residuals(
        advanced({**sample, "rounds": block["rounds"]}, unseen)
    )
    weighted_residuals = class_weights.take(sample["labels"]) * residuals
    squared_sums = np.bincount(slots, weighted_residuals * residuals, len(wanted))

    # Quantize to multiples of a power of two so sums are exact and summation order can't change a split.
    weighted_residuals = np.rint(weighted_residuals * 2.0**28) / 2.0**28
    # Store the count in the imaginary part to accumulate it in the same pass as the sum.
    increments = weighted_residuals + 1j
    cell_offsets = (2 * slots + sample["labels"]) * max(bins)
    feature_histograms = np.zeros((len(bins), len(wanted), 2, max(bins)), dtype=complex)
    for start in range(0, len(row_indices), _SCAN_CHUNK_ROWS):
        chunk = slice(start, start + _SCAN_CHUNK_ROWS)
        for histogram, column in zip(feature_histograms, sample["columns"]):
            np.add.at(
                histogram.reshape(-1),
                cell_offsets[chunk] + column[chunk],
                increments[chunk],
            )
    combined = np.concatenate(
        [
            histogram[:, :, :num_bins]
            for histogram, num_bins in zip(feature_histograms, bins)
        ],
        axis=2,
    )
    return combined.imag.astype(np.uint32), combined.real.sum(axis=1), squared_sums


def rank_scores_by_range(
    scores: np.ndarray, boundaries: Sequence[float]
) -> Iterator[bytes]:
    """For each range between ``boundaries``, yield its distinct scores and the count of all scores at or above each.

    Each range ends with an infinite sentinel score that holds the count of scores above the range.
    """
    unique_scores, counts = np.unique(scores, return_counts=True)
    counts_at_or_above = np.append(counts[::-1].cumsum()[::-1], 0)
    for start, end in pairwise(
        [0, *unique_scores.searchsorted(boundaries), len(unique_scores)]
    ):
        ranks = np.empty(end - start + 1, dtype=_RANK_DTYPE)
        ranks["score"], ranks["above"] = (
            np.append(unique_scores[start:end], np.inf),
            counts_at_or_above[start : end + 1],
        )
        yield ranks.tobytes()


def merge_ranks(
    positives: Sequence[bytes], negatives: Sequence[bytes]
) -> list[np.ndarray]:
    """Merge one range's partial ranks into score thresholds and their class counts.

    Return the thresholds, the positive and negative counts from each threshold up to the next, and the counts at or
    above each. Only the positives' scores and the lowest score are kept, which preserves every positive's precision.
    """
    ranks_by_class = [
        [np.frombuffer(part, _RANK_DTYPE) for part in parts]
        for parts in (positives, negatives)
    ]
    min_negative_score = min(part["score"][0] for part in ranks_by_class[1])
    scores = np.unique(
        np.concatenate(
            [[min_negative_score], *(part["score"] for part in ranks_by_class[0])]
        )
    )
    tp, fp = (
        sum(
            part["above"][part["score"].searchsorted(scores)].astype(np.int64)
            for part in parts
        )
        for parts in ranks_by_class
    )
    return [scores[:-1], -np.diff(tp), -np.diff(fp), tp[:-1], fp[:-1]]
