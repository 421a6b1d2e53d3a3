"""Baum-Welch training. Each iteration computes expected counts per partition and sums them in Spark."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from axlecast.llm.common.batches import byte_sizes, iter_chunks, lengths_to_offsets
from axlecast.llm.common.columns import string_or_empty
from axlecast.llm.language_model.model import LanguageModel
from axlecast.llm.language_model.trellis import Trellis, split_parameter_table
from axlecast.llm.language_model.vocabulary import (
    END_SYMBOL,
    EncodedTexts,
    Vocabulary,
    count_words,
)
from axlecast.scratch import workspace

# Pseudo-counts. The transition prior is added to every start and transition count. The emission prior is a total
# per state, distributed according to the corpus unigram distribution.
TRANSITION_PRIOR = 0.01
EMISSION_PRIOR = 500.0
TOPIC_SWITCH_PROBABILITY = 0.002
TRELLIS_BYTES = 2**20

_LIKELIHOOD_ROW = -1


def train_language_model(
    docs: DataFrame, num_topics: int = 6, iterations: int = 4, seed: int = 0
) -> LanguageModel:
    """Fit a hidden Markov model with ``2 * num_topics + 1`` states to the full corpus.

    Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. Null texts are treated as
    empty, long texts are not truncated, and duplicate rows are counted each time. With empty input, all symbols
    are equally likely. Only the ``text`` column is read.
    """
    spark = docs.sparkSession
    texts = docs.select(string_or_empty("text").alias("text"))
    vocabulary = count_words(texts)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary.listed)
    unigram = (vocabulary.symbol_counts + 1) / (vocabulary.symbol_counts + 1).sum()
    table = _initialize_parameters(vocabulary, unigram, num_topics, seed)
    history = []
    with workspace(spark) as work:
        encoded = texts.mapInArrow(
            partial(_encode_batches, listed=broadcast_vocab), "symbols binary"
        )
        # A trellis takes as many steps as its longest sequence, so sort to batch sequences of similar length.
        sequences = work.store(encoded.sortWithinPartitions(length("symbols")))
        for _ in range(iterations):
            counts, log_likelihood = _run_e_step(sequences, table)
            table = _run_m_step(counts, unigram)
            history.append(log_likelihood)
    return LanguageModel(vocabulary, broadcast_vocab, table, tuple(history))


def _initialize_parameters(
    vocabulary: Vocabulary, unigram: np.ndarray, num_topics: int, seed: int
) -> np.ndarray:
    """Initialize the parameters so that a few iterations learn both topics (or languages) and sentence structure.

    Each topic gets random word weights and two states that rarely switch topic: one within sentences and one at
    sentence ends. The last state emits the end-of-text token. No probability is zero, so training can repurpose
    the states.
    """
    symbol_roles = vocabulary.ends_sentence().astype(int)
    symbol_roles[END_SYMBOL] = 2
    state_topics, state_roles = np.divmod(np.arange(2 * num_topics + 1), 2)
    state_roles[-1] = 2
    topic_weights = np.random.default_rng(seed).lognormal(
        size=(len(unigram), num_topics + 1)
    )
    emission = (
        unigram[:, None]
        * topic_weights[:, state_topics]
        * np.where(symbol_roles[:, None] == state_roles, 1, 1e-9)
    )
    start = np.bincount(symbol_roles, unigram)[state_roles]
    transition = start * np.where(
        (state_topics[:, None] == state_topics) | (state_roles == 2),
        1,
        TOPIC_SWITCH_PROBABILITY / num_topics,
    )
    return _normalize_parameters(np.vstack([start, transition]), emission)


def _run_e_step(sequences: DataFrame, table: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the expected counts and log10 likelihood of all sequences.

    The result collected to the driver is only the size of the model.
    """
    broadcast_table = sequences.sparkSession.sparkContext.broadcast(
        table.astype(np.float32)
    )
    states = [f"state_{i}" for i in range(table.shape[1])]
    schema = ", ".join(["row long", *(f"{state} float" for state in states)])
    partition_counts = sequences.mapInArrow(
        partial(_compute_expected_counts, table=broadcast_table, states=states), schema
    )
    row_indices, *state_sums = (
        column.to_numpy()
        for column in partition_counts.groupBy("row").sum(*states).toArrow().columns
    )
    broadcast_table.unpersist()
    counts = np.zeros((len(table) + 1, len(states)))
    counts[row_indices] = np.column_stack(state_sums)
    return counts[:_LIKELIHOOD_ROW], float(counts[_LIKELIHOOD_ROW, 0])


def _run_m_step(counts: np.ndarray, unigram: np.ndarray) -> np.ndarray:
    starts, transitions, emissions = split_parameter_table(counts)
    return _normalize_parameters(
        np.vstack([starts, transitions]) + TRANSITION_PRIOR,
        emissions + EMISSION_PRIOR * unigram[:, None],
    )


def _normalize_parameters(transitions: np.ndarray, emissions: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        ]
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], listed: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        encoded = EncodedTexts(chunk["text"], listed.value)
        sequences = np.split(encoded.symbols, lengths_to_offsets(encoded.lengths)[1:-1])
        yield pa.record_batch(
            {"symbols": [sequence.tobytes() for sequence in sequences]}
        )


def _compute_expected_counts(
    batches: Iterable[pa.RecordBatch], table: Broadcast, states: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(table.value) + 1, len(states)))
    for chunk in iter_chunks(batches, "symbols", TRELLIS_BYTES):
        symbols = np.frombuffer(b"".join(chunk["symbols"].to_pylist()), np.uint16)
        trellis = Trellis(symbols, byte_sizes(chunk["symbols"]) // symbols.itemsize)
        counts[_LIKELIHOOD_ROW, 0] += trellis.add_expected_counts(
            table.value, counts[:_LIKELIHOOD_ROW]
        )
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch(
        [nonzero_rows, *np.ascontiguousarray(counts[nonzero_rows].T, np.float32)],
        names=["row", *states],
    )
