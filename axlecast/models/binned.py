"""Histogram-based gradient boosting that bins the examples once for all fits and supports warm starts.

MLlib re-bins its input on every fit and cannot resume training. Here each tree level is a single aggregation over
cached blocks that store one byte per value. Only histograms, bounded in size by the tree depth, reach the driver.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from math import ceil, inf, log
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_repeat, length, lit, transform, unwrap_udt

from axlecast.models import blocks, mllib

if TYPE_CHECKING:
    from axlecast.models.boosting import BoostingParams

# Pickle the kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(blocks)

# Number of trees grown per load of the blocks. The subsample mask uses one bit per example and tree.
ROUNDS_PER_BATCH = 32
# Without a minimum, floating-point noise counts as gain and pure nodes keep splitting.
MIN_GAIN = 1e-9

_TASK_ROWS = 250_000
# Up to this many pending trees, applying them at every level is cheaper than re-caching the blocks.
_MAX_UNSEEN_TREES = 5
_AGGREGATION_BATCH_SIZE = 16
_PURE_NODE_VARIANCE = 1e-8

_Node = namedtuple("_Node", [name for name, _ in blocks.NODE_DTYPE])


def is_binned(training_df: DataFrame) -> bool:
    return "bins" in training_df.columns


def get_feature_count(training_df: DataFrame) -> int:
    return len(_get_bin_metadata(training_df)["edges"])


def _get_bin_metadata(training_df: DataFrame) -> dict:
    return training_df.schema["bins"].metadata


def row_count(blocks_df: DataFrame) -> int:
    return _get_bin_metadata(blocks_df)["rows"]


def _get_task_count(layout: dict) -> int:
    return max(ceil(layout["rows"] / _TASK_ROWS), 1)


def coalesce_blocks(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.coalesce(_get_task_count(_get_bin_metadata(blocks_df)))


def to_blocks(
    vectors: DataFrame, rows: int, class_weights: Sequence[float], bins: int, seed: int
) -> DataFrame:
    """Bin each partition's examples and pack them, in order, into blocks with binary ``bins`` and ``labels``."""
    edges = mllib.compute_bin_edges(vectors, bins, seed)
    layout = {
        "edges": [{"at": feature_edges} for feature_edges in edges],
        "rows": rows,
        "class_weights": list(class_weights),
    }
    # The vectors are dense, so their underlying values are the features and need no conversion.
    return _pack_into_blocks(
        vectors.select(unwrap_udt("vector")["values"].alias("features"), "label"),
        layout,
    )


def apply_training_bins(training_df: DataFrame, examples: DataFrame) -> DataFrame:
    """Pack ``examples`` using the training bin edges. Trees split only at those edges, so bins determine the leaves."""
    return _pack_into_blocks(
        examples,
        {"edges": _get_bin_metadata(training_df)["edges"], "rows": examples.count()},
    )


def _pack_into_blocks(examples: DataFrame, layout: dict) -> DataFrame:
    edges = [np.array(feature_edges["at"]) for feature_edges in layout["edges"]]
    target_block_rows = _TASK_ROWS

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        for first_batch in batches:
            bin_ids, labels = [], []
            for batch in chain([first_batch], batches):
                columns = (
                    batch["features"].flatten().to_numpy().reshape(-1, len(edges)).T
                )
                bin_ids.append(
                    np.array(
                        [np.searchsorted(*pair) for pair in zip(edges, columns)],
                        dtype=np.uint8,
                    )
                )
                labels.append(batch["label"].to_numpy().astype(np.uint8))
                if sum(map(len, labels)) >= target_block_rows:
                    break
            yield pa.record_batch(
                {
                    "bins": [np.hstack(bin_ids).tobytes()],
                    "labels": [np.hstack(labels).tobytes()],
                }
            )

    return examples.mapInArrow(
        pack_partition, "bins binary, labels binary"
    ).withMetadata("bins", layout)


def add_trees(
    training_df: DataFrame,
    settings: BoostingParams,
    trees: Sequence[np.ndarray],
    rounds: int,
) -> list[np.ndarray]:
    """Continue boosting from ``trees`` until there are ``rounds`` trees, and return the full ensemble."""
    trees = list(trees)
    layout = _get_bin_metadata(training_df)
    while len(trees) < rounds:
        tree_indices = range(len(trees), min(len(trees) + ROUNDS_PER_BATCH, rounds))
        blocks_rdd = previous_rdd = _build_subsampled_blocks(
            training_df, settings, tree_indices
        )
        num_applied = 0
        try:
            for mask_bit, tree_index in enumerate(tree_indices):
                if not mask_bit or tree_index - num_applied > _MAX_UNSEEN_TREES:
                    previous_rdd, blocks_rdd = blocks_rdd, blocks_rdd.map(
                        partial(blocks.advanced, trees=trees[num_applied:])
                    )
                    # Cache deserialized to avoid decompressing and copying the blocks at every level.
                    blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    num_applied = tree_index
                compute_histograms = partial(
                    _measure, blocks_rdd, layout, trees[num_applied:], mask_bit
                )
                trees.append(
                    _grow_tree(compute_histograms, layout, settings, tree_index)
                )
                if previous_rdd.is_cached:
                    previous_rdd.unpersist()
        finally:
            previous_rdd.unpersist()
            blocks_rdd.unpersist()
    return trees


def _build_subsampled_blocks(
    training_df: DataFrame, settings: BoostingParams, tree_indices: range
) -> RDD:
    """Build one block per task, with a ``draws`` bitmask marking the trees each example is sampled for."""
    mask_dtype = np.min_scalar_type(2 ** len(tree_indices) - 1)

    def merge_parts(parts: Iterable[Row]) -> Iterator[dict]:
        if parts := list(parts):
            bins, labels, masks = zip(*parts)
            yield {
                **blocks.concat_block_parts(bins, labels),
                "draws": np.hstack([np.array(mask, mask_dtype) for mask in masks]),
            }

    row_mask = mllib.row_subsample_mask(settings.seed, tree_indices, settings.row_share)
    block_masks = transform(array_repeat(lit(0), length("labels")), lambda _: row_mask)
    return (
        training_df.withColumn("draws", block_masks)
        .rdd.coalesce(_get_task_count(_get_bin_metadata(training_df)))
        .mapPartitions(merge_parts)
    )


def _get_bins_per_feature(layout: dict) -> list[int]:
    return [len(edges["at"]) + 1 for edges in layout["edges"]]


def _measure(
    state: RDD,
    layout: dict,
    unseen: Sequence[np.ndarray],
    draw: int,
    tree: np.ndarray,
    wanted: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return cumulative histograms and the weighted sum of squared residuals for each node in ``wanted``.

    The histograms hold negative counts, positive counts and weighted residuals, accumulated over each feature's bins.
    """

    def merge_histograms(
        acc: Sequence[np.ndarray], other: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        return [np.add(*pair, dtype=float) for pair in zip(acc, other)]

    histogram_kwargs = {
        "class_weights": np.array(layout["class_weights"]),
        "bins": _get_bins_per_feature(layout),
    }
    histograms_rdd = state.map(
        partial(
            blocks.histograms,
            unseen=unseen,
            tree=tree,
            wanted=wanted,
            draw=draw,
            **histogram_kwargs,
        )
    )
    reduce_depth = ceil(log(_get_task_count(layout), _AGGREGATION_BATCH_SIZE))
    counts, residual_sums, squared_sums = (
        histograms_rdd.treeReduce(merge_histograms, reduce_depth)
        if reduce_depth > 1
        else reduce(merge_histograms, histograms_rdd.collect())
    )
    histograms = np.concatenate([counts, residual_sums[:, None]], axis=1)
    for feature_histogram in np.split(
        histograms, np.cumsum(histogram_kwargs["bins"])[:-1], axis=2
    ):
        feature_histogram.cumsum(axis=2, out=feature_histogram)
    return histograms, squared_sums


def _grow_tree(
    measure: Callable, layout: dict, settings: BoostingParams, number: int
) -> np.ndarray:
    """Fit a regression tree to the residuals, using histogram subtraction to scan only the smaller of two siblings."""
    feature_subsets = mllib.iter_feature_subsets(
        settings.seed, number, len(layout["edges"]), settings.feature_share
    )
    bin_offsets = np.cumsum([0, *_get_bins_per_feature(layout)])
    negative_weight, positive_weight = layout["class_weights"]

    def compute_node_stats(negatives, positives, residual) -> tuple:
        return (
            negatives + positives,
            negative_weight * negatives + positive_weight * positives,
            residual,
        )

    def make_leaf(
        node_id: int,
        level: int,
        rows: float = 0,
        weight: float = 0.0,
        residual: float = 0.0,
    ) -> _Node:
        value = residual / weight if rows else 0.0
        step = value * (settings.learning_rate if number else 1.0)
        return _Node(level, node_id, 0, rows, inf, 0.0, weight, value, step, 255)

    nodes, frontier = [make_leaf(0, 0)], [0]
    histograms, squared_sums = measure(
        np.array(nodes, dtype=blocks.NODE_DTYPE), frontier
    )
    for depth in range(1, settings.depth + 1):
        left_stats = np.array(compute_node_stats(*histograms.swapaxes(0, 1)))
        if depth == 1:
            nodes[0] = make_leaf(0, 0, *left_stats[:, 0, -1])
        gains = _compute_split_gains(left_stats, settings.min_leaf_rows)
        best_gains = np.maximum.reduceat(gains, bin_offsets[:-1], axis=1).tolist()

        children = {}
        # Feature subsets are assigned in descending node ID order.
        for slot in np.argsort(frontier)[::-1]:
            node = nodes[node_id := frontier[slot]]
            if node_id and squared_sums[
                slot
            ] / node.weight - node.value**2 <= _PURE_NODE_VARIANCE * abs(node.value):
                continue
            feature = max(next(feature_subsets), key=best_gains[slot].__getitem__)
            if (gain := best_gains[slot][feature]) >= MIN_GAIN:
                split_bin = gains[
                    slot, bin_offsets[feature] : bin_offsets[feature + 1]
                ].argmax()
                left_id = len(nodes)
                threshold = layout["edges"][feature]["at"][split_bin]
                nodes[node_id] = node._replace(
                    left=left_id,
                    feature=feature,
                    threshold=threshold,
                    gain=gain,
                    bin=split_bin,
                )
                left_sums = histograms[slot, :, bin_offsets[feature] + split_bin]
                for child_sums in (left_sums, histograms[slot, :, -1] - left_sums):
                    nodes.append(
                        make_leaf(
                            len(nodes), depth, *compute_node_stats(*child_sums.tolist())
                        )
                    )
                children[slot] = sorted(
                    [left_id, left_id + 1], key=lambda child: nodes[child].rows
                )
        if not children or depth == settings.depth:
            break
        smaller_ids, larger_ids = map(list, zip(*children.values()))
        histograms, squared_sums = (
            np.concatenate([child_stats, parent_stats[list(children)] - child_stats])
            for child_stats, parent_stats in zip(
                measure(np.array(nodes, dtype=blocks.NODE_DTYPE), smaller_ids),
                (histograms, squared_sums),
            )
        )
        frontier = smaller_ids + larger_ids
    return np.array(nodes, dtype=blocks.NODE_DTYPE)


def _compute_split_gains(left: np.ndarray, min_rows: int) -> np.ndarray:
    """Compute the variance reduction per node and bin from cumulative row counts, weights and residuals."""
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / (left[1] + right[1])) ** 2
        )
    gains[np.minimum(left[0], right[0]) < max(min_rows, 1)] = -inf
    return gains
