"""Repair classifier: MLlib gradient-boosted trees trained on class-weighted examples.

Examples have a unique ``seq``, a 0/1 ``label`` and a ``features`` array that may contain missing values.
Multi-partition training sets are binned once and boosted one tree at a time, so training can be resumed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from math import ceil
from threading import BoundedSemaphore

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    element_at,
    exp,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    transform,
    when,
)

from axlecast.domain import SEED
from axlecast.models import binned, mllib, stages
from axlecast.operators.ranking import to_label_counts, cumulative_counts_by_score
from axlecast.operators.sampling import compute_class_weights
from axlecast.scratch import checkpoint

# MLlib does not support missing values, so they are imputed with a sentinel above all real values. With a
# low sentinel, a wagon with no data would appear to have no remaining mileage and be flagged for repair.
MISSING_SENTINEL = 1e30

# Repairs occur in the few percent of wagons with the lowest mileage, which coarse bins cannot separate.
_MAX_BINS = 128
_MIN_PARTITION_ROWS = 20_000
_MAX_PARTITION_ROWS = 2_000_000
# Partitions stay small to maximize parallelism until there are this many; beyond that, their size grows.
_SMALL_PARTITIONS = 256
# Round scores so that differences caused only by floating-point summation order become ties.
_LOG_ODDS_RESOLUTION = 1e10
# Unbinned examples are over ten times larger, so limit concurrent folds. Two are enough to saturate the cores.
_prepare_semaphore = BoundedSemaphore(2)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``feature_share`` is sampled per split and ``row_share`` per tree."""

    depth: int = 6
    learning_rate: float = 0.1
    feature_share: float = 0.7
    row_share: float = 0.8
    min_leaf_rows: int = 20
    max_rounds: int = 500
    seed: int = SEED


def fill_missing_features(features: str = "features") -> Column:
    # least() ignores null and treats NaN as the largest value, so both become MISSING_SENTINEL.
    return transform(
        features,
        lambda value: greatest(
            least(value, lit(MISSING_SENTINEL)), lit(-MISSING_SENTINEL)
        ),
    )


def _margin_to_log_odds(margin: Column) -> Column:
    """Convert an MLlib margin, which is half the log-odds, to rounded log-odds."""
    return rint(2 * margin * _LOG_ODDS_RESOLUTION) / _LOG_ODDS_RESOLUTION


def prepare_training_set(examples: DataFrame) -> DataFrame:
    """Weight, partition and checkpoint the examples for reuse across fits.

    MLlib's sampling depends on partition and row position. Both are derived from the examples alone,
    independent of the session config, so the same examples and seed always produce the same model.
    A multi-partition training set is stored as binned blocks, with bin edges computed using ``SEED``.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    if not class_counts:
        raise ValueError("There are no examples to fit a model to")
    class_weights = [
        compute_class_weights(class_counts).get(label, 1.0) for label in (0, 1)
    ]
    weight = when(col("label") == 1, class_weights[1]).otherwise(class_weights[0])

    row_count = sum(class_counts.values())
    num_partitions = max(
        min(ceil(row_count / _MIN_PARTITION_ROWS), _SMALL_PARTITIONS),
        ceil(row_count / _MAX_PARTITION_ROWS),
    )
    partitioned_df = examples.repartition(num_partitions, "seq").sortWithinPartitions(
        "seq"
    )
    vector = array_to_vector(fill_missing_features())
    vectors_df = partitioned_df.select(
        vector.alias("vector"), "label", weight.alias("weight")
    )
    if num_partitions == 1:
        return checkpoint(vectors_df)
    # Persist both DataFrames: computing bin edges takes extra passes, and checkpointing evaluates its input twice.
    with _prepare_semaphore:
        with _persisted(vectors_df), _persisted(
            binned.to_blocks(vectors_df, row_count, class_weights, _MAX_BINS, SEED)
        ) as blocks_df:
            training_df = checkpoint(blocks_df)
            shuffled_rdd = vectors_df.rdd
            # Spark only cleans up shuffles in a lineage it has already resolved, and skips those behind a cache.
            shuffled_rdd.getNumPartitions()
        shuffled_rdd.cleanShuffleDependencies(blocking=True)
    return training_df


def prepare_evaluation_set(training_df: DataFrame, examples: DataFrame) -> DataFrame:
    """Prepare the examples used to evaluate every round of every fit on a ``prepare_training_set`` result."""
    if not binned.is_binned(training_df):
        return examples
    with _persisted(_bin_examples(training_df, examples)) as blocks_df:
        return checkpoint(blocks_df)


def _bin_examples(training_df: DataFrame, examples: DataFrame) -> DataFrame:
    return binned.apply_training_bins(
        training_df, examples.select(fill_missing_features().alias("features"), "label")
    )


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def fit(training_df: DataFrame, settings: BoostingParams, rounds: int) -> BoostedTrees:
    """Train exactly ``rounds`` trees on the output of ``prepare_training_set``."""
    if binned.is_binned(training_df):
        return IncrementalTrees(training_df, settings).continued(rounds)
    classifier = GBTClassifier(
        featuresCol="vector",
        weightCol="weight",
        maxIter=rounds,
        maxDepth=settings.depth,
        maxBins=_MAX_BINS,
        stepSize=settings.learning_rate,
        featureSubsetStrategy=str(float(settings.feature_share)),
        subsamplingRate=settings.row_share,
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=binned.MIN_GAIN,
        seed=settings.seed,
    )
    return BoostedTrees(classifier.fit(training_df))


class BoostedTrees:
    def __init__(self, model: GBTClassificationModel) -> None:
        self.model = model

    @property
    def rounds(self) -> int:
        return self.model.getNumTrees

    def score(self, examples: DataFrame, probability: str = "probability") -> DataFrame:
        """Add columns for the ``log_odds`` and the probability of label 1."""
        scored_df = self._apply(examples, "rawPredictionCol").withColumn(
            "log_odds", _margin_to_log_odds(col("_output")[1])
        )
        return scored_df.withColumn(probability, 1 / (1 + exp(-col("log_odds")))).drop(
            "_output"
        )

    def score_by_round(self, examples: DataFrame, first_round: int = 1) -> DataFrame:
        """Return staged ``log_odds``: one row per example and ``round_no``, starting at ``first_round``."""
        leaf_values = from_json(
            lit(json.dumps(self._leaf_values())), "array<array<double>>"
        )
        tree_outputs = transform(
            "_output",
            lambda leaf_index, tree_index: leaf_values[tree_index][
                leaf_index.cast("int")
            ],
        )
        first_margin = aggregate(
            F.slice("_steps", 1, first_round), lit(0.0), lambda acc, x: acc + x
        )
        margins = aggregate(
            F.slice("_steps", first_round + 1, self.rounds),
            array(first_margin),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )
        tree_outputs_df = self._apply(examples, "leafCol").withColumn(
            "_steps", tree_outputs
        )
        staged_df = tree_outputs_df.select(
            *examples.columns, posexplode(margins).alias("round_no", "log_odds")
        )
        round_no = col("round_no") + first_round
        return staged_df.withColumns(
            {"round_no": round_no, "log_odds": _margin_to_log_odds(col("log_odds"))}
        )

    def tallies_by_round(self, examples: DataFrame, first_round: int = 1) -> DataFrame:
        """Return the label counts needed for average precision, per ``round_no`` starting at ``first_round``."""
        return to_label_counts(self.score_by_round(examples, first_round), "log_odds")

    def steps_by_round(self, examples: DataFrame, first_round: int = 1) -> DataFrame:
        """Return per-round label counts with ``tp`` and ``fp``: the positives and negatives at or above each score."""
        return cumulative_counts_by_score(
            self.tallies_by_round(examples, first_round), ["round_no"]
        )

    def truncated(self, rounds: int) -> BoostedTrees:
        """Return the model truncated to ``rounds`` trees. Only the JVM class can be built from existing trees."""
        if rounds == self.rounds:
            return self
        java_model = self.model._java_obj
        truncated_java_model = SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[:rounds],
            java_model.treeWeights()[:rounds],
            java_model.numFeatures(),
        )
        return BoostedTrees(GBTClassificationModel(truncated_java_model))

    def _apply(self, examples: DataFrame, output_param: str) -> DataFrame:
        """Add one of the model's vector outputs as the array ``_output``. The dropped prediction is never computed."""
        column_params = dict.fromkeys(
            ("probabilityCol", "rawPredictionCol", "leafCol"), ""
        )
        column_params |= {
            "featuresCol": "_vector",
            "predictionCol": "_label",
            output_param: "_output",
        }
        transformed_df = self.model.transform(
            examples.withColumn("_vector", array_to_vector(fill_missing_features())),
            {
                self.model.getParam(name): column
                for name, column in column_params.items()
            },
        )
        return transformed_df.withColumn("_output", vector_to_array("_output")).drop(
            "_vector", "_label"
        )

    def _leaf_values(self) -> list[list[float]]:
        """Parse each tree's weighted leaf values from the debug string, which lists them in MLlib's leaf index order."""
        tree_dumps = re.split(
            r"^\s*Tree \d+ .*$", self.model.toDebugString, flags=re.MULTILINE
        )[1:]
        return [
            [
                weight * float(value)
                for value in re.findall(r"Predict: (\S+)", tree_dump)
            ]
            for tree_dump, weight in zip(
                tree_dumps, self.model.treeWeights, strict=True
            )
        ]


class IncrementalTrees(BoostedTrees):
    """An ensemble trained incrementally on a binned training set and lazily converted to an MLlib model."""

    def __init__(
        self,
        training_df: DataFrame,
        settings: BoostingParams,
        trained_trees: Sequence[np.ndarray] = (),
        rounds: int | None = None,
    ) -> None:
        """Use the first ``rounds`` trees as the model, and retain the rest in case training is resumed."""
        self.training = training_df
        self.settings = settings
        self.grown = trained_trees
        self.trees = trained_trees[:rounds]

    @cached_property
    def model(self) -> GBTClassificationModel:
        return mllib.to_mllib_model(
            self.trees,
            self.settings.learning_rate,
            binned.get_feature_count(self.training),
        )

    @property
    def rounds(self) -> int:
        return len(self.trees)

    def continued(self, rounds: int) -> IncrementalTrees:
        """Return the model with ``rounds`` trees, training only those that do not exist yet."""
        trained_trees = binned.add_trees(
            self.training, self.settings, self.grown, rounds
        )
        return IncrementalTrees(self.training, self.settings, trained_trees, rounds)

    def truncated(self, rounds: int) -> IncrementalTrees:
        return IncrementalTrees(
            self.training, self.settings, self.grown, min(rounds, self.rounds)
        )

    def tallies_by_round(self, examples: DataFrame, first_round: int = 1) -> DataFrame:
        binned_df = (
            examples
            if binned.is_binned(examples)
            else _bin_examples(self.training, examples)
        )
        return stages.tallies_by_round(
            self.trees, binned_df, first_round, _LOG_ODDS_RESOLUTION
        )

    def steps_by_round(self, examples: DataFrame, first_round: int = 1) -> DataFrame:
        return self.tallies_by_round(examples, first_round)
