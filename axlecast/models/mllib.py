"""MLlib compatibility for incrementally trained trees: bin edges, random sampling and the saved model format."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count
from math import ceil, nan

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from axlecast.scratch import workspace
from axlecast.session import create_small_dataframe

_SEED_BATCH_SIZE = 128
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def _get_scala_object(name: str):
    return getattr(getattr(SparkSession.active()._jvm, f"{name}$"), "MODULE$")


def compute_bin_edges(
    vectors_df: DataFrame, max_bins: int, seed: int
) -> list[list[float]]:
    """Return MLlib's candidate split thresholds for each feature. Only its JVM classes expose them."""
    java_classifier = GBTClassifier(featuresCol="vector", weightCol="weight")._to_java()
    instances = _get_scala_object(
        "org.apache.spark.ml.util.DatasetUtils"
    ).extractInstances(
        java_classifier, vectors_df._jdf, _get_scala_object("scala.Option").apply(2)
    )
    strategy = _get_scala_object(
        "org.apache.spark.mllib.tree.configuration.Strategy"
    ).defaultStrategy("Regression")
    strategy.setMaxBins(max_bins)
    metadata = _get_scala_object(
        "org.apache.spark.ml.tree.impl.DecisionTreeMetadata"
    ).buildMetadata(instances, strategy, 1, "all")
    splits = _get_scala_object("org.apache.spark.ml.tree.impl.RandomForest").findSplits(
        instances, metadata, seed
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def row_subsample_mask(seed: int, trees: Sequence[int], fraction: float) -> Column:
    """Return a bitmask with one bit per tree index, set if that tree samples the row. Depends on partition row order."""
    bit_exprs = (
        f"if(rand({seed + tree_index + 1}) < {float(fraction)!r}D, {1 << bit}L, 0L)"
        for bit, tree_index in enumerate(trees)
    )
    return expr(" + ".join(bit_exprs))


def iter_feature_subsets(
    seed: int, tree: int, width: int, fraction: float
) -> Iterator[list[int]]:
    """Yield the candidate feature subset for each successive split of the tree at index ``tree``.

    JVM calls are slow, so their results are cached for reuse across folds and trials.
    """
    jvm = SparkSession.active()._jvm
    subset_size = ceil(fraction * width)
    for batch_start in count(0, _SEED_BATCH_SIZE):
        for split_seed in _generate_split_seeds(jvm, seed + tree, batch_start):
            yield (
                _sample_features(jvm, split_seed, width, subset_size)
                if subset_size < width
                else list(range(width))
            )


@lru_cache(maxsize=2**11)
def _generate_split_seeds(jvm, seed: int, first: int) -> list[int]:
    java_util = jvm.java.util
    return json.loads(
        java_util.Arrays.toString(
            java_util.Random(seed).longs(first + _SEED_BATCH_SIZE).toArray()
        )
    )[first:]


@lru_cache(maxsize=2**18)
def _sample_features(jvm, seed: int, width: int, offered: int) -> list[int]:
    reservoir_sample, feature_indices, int_class_tag, array_to_string = (
        _get_reservoir_sampler(jvm, width)
    )
    return json.loads(
        array_to_string(
            reservoir_sample(
                feature_indices.iterator(), offered, seed, int_class_tag
            )._1()
        )
    )


@lru_cache(maxsize=1)
def _get_reservoir_sampler(jvm, width: int) -> tuple:
    return (
        _get_scala_object(
            "org.apache.spark.util.random.SamplingUtils"
        ).reservoirSampleAndCount,
        _get_scala_object("scala.collection.immutable.Range").apply(0, width),
        _get_scala_object("scala.reflect.ClassTag").Int(),
        jvm.java.util.Arrays.toString,
    )


def to_mllib_model(
    trees: Sequence[np.ndarray], learning_rate: float, width: int
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model by writing them in its saved model format and loading the result."""
    spark = SparkSession.active()

    def build_metadata_json(class_name: str, **extra_fields: int) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": "boosted",
            "timestamp": 0,
        }
        param_maps = {"paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps(
            {**base_fields, "sparkVersion": spark.version, **param_maps, **extra_fields}
        )

    model_metadata = build_metadata_json(
        "classification.GBTClassificationModel", numFeatures=width, numTrees=len(trees)
    )
    tree_metadata = build_metadata_json("regression.DecisionTreeRegressionModel")
    tree_rows = [
        (tree_id, tree_metadata, learning_rate if tree_id else 1.0)
        for tree_id in range(len(trees))
    ]
    node_rows = [
        (tree_id, _to_mllib_node(node_id, node))
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    with workspace(spark) as scratch:
        path = scratch.new_path()
        create_small_dataframe(spark, [(model_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        create_small_dataframe(
            spark, tree_rows, "_1 int, _2 string, _3 double"
        ).coalesce(1).write.parquet(f"{path}/treesMetadata")
        create_small_dataframe(spark, node_rows, _NODES_SCHEMA).write.parquet(
            f"{path}/data"
        )
        return GBTClassificationModel.load(path)


def _to_mllib_node(node_id: int, node: np.void) -> tuple:
    """Convert a node to MLlib's format. Variance is not stored, since neither scoring nor attribution uses it."""
    _, left_child, feature, row_count, threshold, gain, weight, value, *_ = node.item()
    split = (
        (-1.0, -1, -1, (-1, [], -1))
        if left_child == node_id
        else (gain, left_child, left_child + 1, (feature, [threshold], -1))
    )
    return node_id, value, nan, [weight, weight * value, nan], row_count, *split
