"""Text scoring with a trained hidden Markov model."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
)

from axlecast import files
from axlecast.llm.common.batches import to_list_array, iter_chunks
from axlecast.llm.common.columns import string_or_empty
from axlecast.llm.language_model.trellis import Trellis
from axlecast.llm.language_model.vocabulary import (
    END_SYMBOL,
    NUM_SUFFIX_BUCKETS,
    EncodedTexts,
    Vocabulary,
    build_vocabulary,
)
from axlecast.operators.joins import join_dimension
from axlecast.scratch import materialize, workspace

_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_listed long, log_counts double, score double, unlisted array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained hidden Markov language model.

    ``listed`` is the broadcast vocabulary, ``table`` holds the parameters, and ``history`` holds the log10
    likelihood of the training texts before each iteration.
    """

    vocabulary: Vocabulary
    listed: Broadcast
    table: np.ndarray
    history: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``n_tokens`` counts the words plus one end-of-text token, and ``n_known`` counts the tokens seen in training.
        ``score`` is the text's exact log10 probability under the model. ``base_score`` is its log10 probability
        under a unigram baseline with add-one smoothing.

        A null or empty text consists of the end-of-text token only, and scaling prevents underflow on long texts.
        Duplicate rows and rows with null ids each produce an output row. Empty input gives an empty result, and
        other columns are ignored.
        """
        vocabulary = self.vocabulary
        broadcast_table = docs.sparkSession.sparkContext.broadcast(self.table)
        score_batches = partial(
            _score_with_broadcast_vocab,
            listed=self.listed,
            table=broadcast_table,
            family_totals=vocabulary.family_totals(),
        )
        texts = docs.select(
            col("doc_id").cast("long"), string_or_empty("text").alias("text")
        )
        with workspace(docs.sparkSession) as work:
            partial_scores = texts.mapInArrow(score_batches, _PARTIAL_SCORES_SCHEMA)
            indexed_scores = work.store(
                partial_scores.withColumn("row", monotonically_increasing_id())
            )
            # A word's probability within its suffix bucket is the same in every state, so it factors out of the recursion.
            rare_words = indexed_scores.select("row", explode("unlisted").alias("word"))
            rare_word_stats = (
                join_dimension(
                    rare_words,
                    vocabulary.counts.select("word", "count"),
                    ["word"],
                    "inner",
                )
                .groupBy("row")
                .agg(
                    count("*").alias("n_rare"),
                    F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
                )
            )
            log_counts = (
                col("log_counts")
                + col("rare_log_counts")
                + math.log10(vocabulary.texts + 1)
            )
            log_total = math.log10(vocabulary.tokens + vocabulary.distinct_tokens + 1)
            return materialize(
                indexed_scores.join(rare_word_stats, "row", "left")
                .fillna(0, ["n_rare", "rare_log_counts"])
                .select(
                    "doc_id",
                    "n_tokens",
                    (col("n_listed") + col("n_rare") + int(vocabulary.texts > 0)).alias(
                        "n_known"
                    ),
                    (log_counts - col("n_tokens") * log_total).alias("base_score"),
                    (col("score") + col("rare_log_counts")).alias("score"),
                )
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the parameters and all word counts to a new directory."""
        num_dedicated_symbols = len(self.vocabulary.symbol_counts) - END_SYMBOL - 1
        parameters = {
            "own_symbols": num_dedicated_symbols,
            "table": self.table.tolist(),
            "history": self.history,
        }
        with files.creating(spark, path) as staging_path:
            self.vocabulary.tallies().write.parquet(f"{staging_path}/words")
            files.write_text(
                spark, f"{staging_path}/parameters.json", json.dumps(parameters)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model, which reproduces the original's scores.

        Word counts are read lazily, so ``path`` must remain available while the model is in use.
        """
        parameters = json.loads(files.read_text(spark, f"{path}/parameters.json"))
        vocabulary = build_vocabulary(
            spark.read.parquet(f"{path}/words"), parameters["own_symbols"]
        )
        broadcast_vocab = spark.sparkContext.broadcast(vocabulary.listed)
        return cls(
            vocabulary,
            broadcast_vocab,
            np.array(parameters["table"]),
            tuple(parameters["history"]),
        )


def _score_with_broadcast_vocab(
    batches: Iterable[pa.RecordBatch],
    listed: Broadcast,
    table: Broadcast,
    family_totals: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores that treat words outside the broadcast vocabulary as unseen, along with those words."""
    for chunk in iter_chunks(batches, "text"):
        encoded = EncodedTexts(chunk["text"], listed.value)
        sum_per_text = partial(np.bincount, minlength=chunk.num_rows)
        log_counts = np.log10(encoded.counts + 1)
        is_bucketed = encoded.word_symbols < NUM_SUFFIX_BUCKETS
        in_bucket_log_probs = (
            log_counts[is_bucketed]
            - np.log10(family_totals)[encoded.word_symbols[is_bucketed]]
        )
        log_likelihoods = Trellis(encoded.symbols, encoded.lengths).log10_likelihoods(
            table.value
        )
        n_unlisted = sum_per_text(encoded.owners[encoded.counts == 0])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": encoded.lengths,
                "n_listed": encoded.lengths - 1 - n_unlisted,
                "log_counts": sum_per_text(encoded.owners, log_counts).astype(
                    np.float64
                ),
                "score": log_likelihoods
                + sum_per_text(encoded.owners[is_bucketed], in_bucket_log_probs),
                "unlisted": to_list_array(encoded.unlisted, n_unlisted),
            }
        )
