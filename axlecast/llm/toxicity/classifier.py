"""A gradient-boosted tree classifier over dense text features, calibrated with isotonic regression."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from axlecast import files
from axlecast.llm.common.batches import (
    CHUNK_BYTES,
    byte_sizes,
    release_memory,
    matrix_to_list_array,
    spans,
)
from axlecast.llm.common.columns import sanitize_utf8, pack_columns, unpack_columns
from axlecast.llm.near_dedup.signatures import compute_shingle_sets
from axlecast.llm.toxicity.features import FEATURES, LEXICONS, feature_matrix
from axlecast.llm.toxicity.lexicon import NUM_FOLDS, learn_lexicon
from axlecast.scratch import Workspace, workspace

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 100_000
EXAMPLES_PER_PARTITION = 20_000
# If the calibration fold has fewer examples of either class, all folds are used for both training and calibration.
MIN_CALIBRATION_EXAMPLES = 30

_CALIBRATION_FOLD = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. ``lexicon`` holds the terms and their weights, and ``scorer`` maps ``features`` to ``score``."""

    lexicon: Broadcast
    scorer: PipelineModel

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add ``score``, the probability that the text is toxic, and ``predicted``, 1 if ``score >= threshold``.

        The score depends only on the full text, so duplicate rows get the same score. Null text is scored as an empty
        string, and empty input gives an empty result. All input columns are kept, except that existing ``score`` and
        ``predicted`` columns are overwritten.
        """
        return unpack_columns(self._judged(docs, threshold), ["score", "predicted"])

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all input columns."""
        return unpack_columns(
            self._judged(docs, threshold).where(col("predicted") == 0)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model atomically to a new directory."""
        terms, weights = self.lexicon.value
        lexicon = {
            "features": FEATURES,
            "terms": terms.to_pylist(),
            "weights": weights.tolist(),
        }
        with files.creating(spark, path) as staging_dir:
            self.scorer.save(f"{staging_dir}/scorer")
            files.write_text(spark, f"{staging_dir}/lexicon.json", json.dumps(lexicon))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model, which reproduces its original scores. Raise ``ValueError`` if its feature set differs."""
        lexicon_data = json.loads(files.read_text(spark, f"{path}/lexicon.json"))
        if tuple(lexicon_data["features"]) != FEATURES:
            raise ValueError(
                f"The model at {path} was fitted on other features; train it again"
            )
        weights = np.array(lexicon_data["weights"], float).reshape(
            -1, NUM_FOLDS + 1, len(LEXICONS)
        )
        lexicon = spark.sparkContext.broadcast(
            (pa.array(lexicon_data["terms"], pa.string()), weights)
        )
        return cls(lexicon, PipelineModel.load(f"{path}/scorer"))

    def _judged(self, docs: DataFrame, threshold: float) -> DataFrame:
        scored = self.scorer.transform(
            pack_columns(
                docs, features=_build_feature_vector(self.lexicon, lit(NUM_FOLDS))
            )
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    known_words: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    trees: int = 20,
    depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a lexicon, boosted trees and a calibrator on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labeled documents are used; larger inputs are sampled by a hash of ``doc_id``.
    ``known_words`` are added to the learned lexicon. Labels with a null id, no matching document or an invalid value
    are ignored. A document with conflicting labels is treated as toxic, and rows that share an id are separate
    examples. Unless both classes are present, the model returns a constant score: the fraction of toxic examples,
    or 0 if there are no examples.
    """
    spark = docs.sparkSession
    with workspace(spark) as work:
        examples = _deduplicate_examples(
            docs, work.store(_sample_labels(labels, max_examples, seed)), work
        )
        counts = np.zeros((2, NUM_FOLDS), int)
        for label, fold, count in examples.groupBy("label", "fold").count().collect():
            counts[label, fold] = count
        toxic_rate = float(counts[1].sum() / max(counts.sum(), 1))
        lexicon = spark.sparkContext.broadcast(
            learn_lexicon(examples, toxic_rate, known_words)
        )
        if not 0 < toxic_rate < 1:
            constant_scorer = SQLTransformer(
                statement=f"SELECT *, {toxic_rate}D AS score FROM __THIS__"
            )
            return ToxicityModel(lexicon, PipelineModel([constant_scorer]))

        features_df = work.store(
            examples.select(
                "doc_id", "label", "fold", _build_feature_vector(lexicon, col("fold"))
            )
        )
        # The GBT trainer samples per partition, so partitioning and row order must depend only on the examples.
        num_partitions = int(counts.sum()) // EXAMPLES_PER_PARTITION + 1
        repartitioned = features_df.repartitionById(
            num_partitions, pmod(F.hash("doc_id"), lit(num_partitions))
        )
        features_df = repartitioned.sortWithinPartitions("doc_id", "features")
        train_df = calibration_df = features_df
        if (
            counts[:, _CALIBRATION_FOLD].min() >= MIN_CALIBRATION_EXAMPLES
            and counts[:, 1:].any(axis=1).all()
        ):
            is_calibration_fold = col("fold") == _CALIBRATION_FOLD
            train_df, calibration_df = features_df.where(
                ~is_calibration_fold
            ), features_df.where(is_calibration_fold)
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            stepSize=0.2,
            maxBins=128,
            minInstancesPerNode=3,
            seed=seed,
        )
        gbt_model = gbt.fit(train_df)
        calibrator = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        )
        return ToxicityModel(
            lexicon,
            PipelineModel(
                [gbt_model, calibrator.fit(gbt_model.transform(calibration_df))]
            ),
        )


def _sample_labels(labels: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id`` and ``label``."""
    valid_labels = labels.where(isnotnull("doc_id") & col("toxic").isin(0, 1))
    sample_hash = xxhash64(lit(seed), "doc_id")
    # Downsample first, so that at most about 4 * max_examples rows have to be sorted.
    stride = max(valid_labels.count() // (2 * max_examples), 1)
    downsampled = valid_labels.where(pmod(sample_hash, lit(stride)) == 0)
    return (
        downsampled.groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(sample_hash)
        .limit(max_examples)
    )


def _deduplicate_examples(
    docs: DataFrame, labels: DataFrame, work: Workspace
) -> DataFrame:
    """Join documents to a bounded label set, keep the lowest ``doc_id`` per fingerprint and label, and add ``fold``.

    Without deduplication, every rare word in a heavily duplicated toxic text would be learned as a toxic term.
    """
    fingerprint = arrow_udf(_min_shingle_hash, "long")("text")
    labeled_docs = docs.select("doc_id", sanitize_utf8("text").alias("text")).join(
        broadcast(labels), "doc_id"
    )
    examples = work.store(labeled_docs.withColumn("fingerprint", fingerprint))
    canonical_ids = work.store(
        examples.groupBy("fingerprint", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    fold = pmod(xxhash64("fingerprint"), lit(NUM_FOLDS))
    return examples.join(broadcast(canonical_ids), "doc_id", "left_semi").withColumn(
        "fold", fold
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return a MinHash fingerprint for each text. Near-duplicates are likely to have the same fingerprint."""
    shingle_sets = (
        shingles
        for span in spans(byte_sizes(texts), CHUNK_BYTES)
        for shingles in compute_shingle_sets(texts[span], 3)
    )
    return pa.array(
        [int(shingles[:1].sum()) >> 1 for shingles in shingle_sets], pa.int64()
    )


def _build_feature_vector(lexicon: Broadcast, weight_index: Column) -> Column:
    """Build the feature vector for ``text``, using the set of lexicon weights selected per row by ``weight_index``."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, weight_indices: pa.Array) -> pa.Array:
        terms, weights = lexicon.value
        matrix = np.empty((len(texts), len(FEATURES)))
        indices = weight_indices.to_numpy()
        for index in np.unique(indices):
            matrix[indices == index] = feature_matrix(
                texts.filter(indices == index), terms, weights[:, index]
            )
        release_memory()
        return matrix_to_list_array(matrix)

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it a second time for a filter on the score.
    return array_to_vector(
        extract_features.asNondeterministic()(sanitize_utf8("text"), weight_index)
    ).alias("features")
