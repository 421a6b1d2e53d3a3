"""Exact word counts for a training corpus, and the mapping from words to model symbols.

The most frequent words each have a dedicated symbol. Every other word, seen or unseen, is hashed to a *suffix
bucket* (the ``family`` column) and gets an add-one smoothed share of that bucket's probability. Tying emissions
this way bounds the model size while still giving each word its own probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, octet_length

from axlecast.llm.common.batches import (
    CHUNK_BYTES,
    iter_chunks,
    distinct_words,
    hash_words,
    lengths_to_offsets,
    split_words,
)
from axlecast.scratch import materialize
from axlecast.session import create_small_dataframe

# Symbol id layout: suffix buckets, then the end-of-text symbol, then dedicated word symbols.
NUM_SUFFIX_BUCKETS = 2**11
END_SYMBOL = NUM_SUFFIX_BUCKETS
OWN_SYMBOLS = 2**14
# Maximum number of frequent words to broadcast. Counts for all other words are looked up with a join.
LISTED_WORDS = 2**18
MAX_BROADCAST_WORD_BYTES = 64
# Minimum relative frequency of a broadcast word, which bounds the number of words that have to be ranked.
MIN_BROADCAST_WORD_FREQUENCY = 1e-7
MIN_COUNT_FOR_OWN_SYMBOL = 10

_WORD_COUNTS_SCHEMA = "word string, family int, count long"
_SENTENCE_END_BYTES = np.frombuffer(b".!?", np.uint8)


@dataclass(frozen=True)
class Vocabulary:
    """Word and symbol statistics for a training corpus.

    ``counts`` holds every ``word`` with its suffix bucket (``family``) and ``count``. ``listed`` is the broadcast
    vocabulary: the most frequent words, indexed by hash.
    """

    counts: DataFrame
    listed: pd.DataFrame
    texts: int
    distinct_words: int
    symbol_counts: np.ndarray
    family_words: np.ndarray

    @property
    def tokens(self) -> int:
        """Total number of tokens, including end-of-text tokens."""
        return int(self.symbol_counts.sum())

    @property
    def distinct_tokens(self) -> int:
        return self.distinct_words + (self.texts > 0)

    def tallies(self) -> DataFrame:
        """Return ``counts`` plus a row with a null ``word`` that holds the end-of-text count."""
        return self.counts.unionByName(
            create_small_dataframe(
                self.counts.sparkSession,
                [(None, END_SYMBOL, self.texts)],
                _WORD_COUNTS_SCHEMA,
            )
        )

    def family_totals(self) -> np.ndarray:
        """Return each suffix bucket's add-one smoothing denominator, reserving one count for unseen words."""
        return self.symbol_counts[:NUM_SUFFIX_BUCKETS] + self.family_words + 1

    def ends_sentence(self) -> np.ndarray:
        """Return a boolean mask of the symbols whose words end in sentence-final punctuation."""
        dedicated_word_buckets = self.listed["family"][
            self.listed["symbol"] > END_SYMBOL
        ]
        return (
            np.concatenate([np.arange(NUM_SUFFIX_BUCKETS), [0], dedicated_word_buckets])
            % 2
            == 1
        )


def count_words(texts: DataFrame) -> Vocabulary:
    """Build a vocabulary by counting all words in the ``text`` column, which must be non-null."""
    partial_counts = texts.mapInArrow(_count_words_in_batches, _WORD_COUNTS_SCHEMA)
    return build_vocabulary(
        materialize(
            partial_counts.groupBy("word", "family").agg(F.sum("count").alias("count"))
        ),
        OWN_SYMBOLS,
    )


def build_vocabulary(counts: DataFrame, own_symbols: int) -> Vocabulary:
    """Build a vocabulary with at most ``own_symbols`` dedicated word symbols.

    ``counts`` must be in the format returned by ``Vocabulary.tallies``.
    """
    totals = np.zeros((2, NUM_SUFFIX_BUCKETS + 1), np.int64)
    for bucket, token_counts, distinct_counts in (
        counts.groupBy("family").agg(F.sum("count"), count("word")).collect()
    ):
        totals[:, bucket] = token_counts, distinct_counts
    token_counts, distinct_counts = totals
    num_distinct_words = int(distinct_counts.sum())

    is_broadcastable = (
        col("count") >= MIN_BROADCAST_WORD_FREQUENCY * int(token_counts.sum())
    ) & (octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    top_words = (
        counts.where(is_broadcastable)
        .orderBy(desc("count"), "word")
        .limit(LISTED_WORDS)
        .toArrow()
    )
    top_buckets = top_words["family"].to_numpy()
    top_counts = top_words["count"].to_numpy()
    num_dedicated = min(
        own_symbols, int((top_counts >= MIN_COUNT_FOR_OWN_SYMBOL).sum())
    )
    np.subtract.at(
        token_counts, top_buckets[:num_dedicated], top_counts[:num_dedicated]
    )
    np.subtract.at(distinct_counts, top_buckets[:num_dedicated], 1)
    symbols = np.concatenate(
        [END_SYMBOL + 1 + np.arange(num_dedicated), top_buckets[num_dedicated:]]
    ).astype(np.uint16)
    hashes = hash_words(top_words["word"].combine_chunks())
    return Vocabulary(
        counts=counts.where(isnotnull("word")),
        listed=pd.DataFrame(
            {"family": top_buckets, "count": top_counts, "symbol": symbols}, hashes
        ),
        texts=int(token_counts[END_SYMBOL]),
        distinct_words=num_distinct_words,
        symbol_counts=np.concatenate([token_counts, top_counts[:num_dedicated]]),
        family_words=distinct_counts[:NUM_SUFFIX_BUCKETS],
    )


class EncodedTexts:
    """A batch of texts encoded as symbol sequences.

    ``symbols`` concatenates each text's word symbols and end-of-text symbol, and ``lengths`` holds the sequence
    lengths. For each word, ``owners`` holds the index of its text and ``counts`` holds its corpus count, or 0 if
    it is not in the broadcast vocabulary.
    """

    def __init__(self, texts: pa.Array, listed: pd.DataFrame) -> None:
        words, self.owners = split_words(pc.ascii_lower(texts))
        vocab_indices = listed.index.get_indexer(hash_words(words))
        self.counts = np.append(listed["count"].to_numpy(), 0)[vocab_indices]
        self.unlisted = words.filter(vocab_indices < 0)
        self.word_symbols = np.append(listed["symbol"].to_numpy(), np.uint16(0))[
            vocab_indices
        ]
        self.word_symbols[vocab_indices < 0] = _compute_suffix_buckets(self.unlisted)
        word_counts = np.bincount(self.owners, minlength=len(texts))
        self.symbols = np.insert(
            self.word_symbols, lengths_to_offsets(word_counts)[1:], END_SYMBOL
        )
        self.lengths = word_counts + 1


def _compute_suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word's last three bytes to a bucket id, which is odd if the word ends a sentence."""
    suffixes = pc.binary_slice(words.cast(pa.binary()), -3)
    offsets = lengths_to_offsets(pc.binary_length(suffixes).to_numpy())
    suffix_bytes = np.frombuffer(suffixes.buffers()[2] or b"", np.uint8)
    last, second_last, third_last = (
        suffix_bytes[np.maximum(offsets[1:] - i, offsets[:-1])].astype(np.uint32)
        for i in (1, 2, 3)
    )
    hashes = (last | second_last << 8 | third_last << 16) * np.uint32(0x9E3779B1) >> 16
    return (
        hashes % (NUM_SUFFIX_BUCKETS // 2) * 2 + np.isin(last, _SENTENCE_END_BYTES)
    ).astype(np.int32)


def _count_words_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"word": pa.string(), "family": pa.int32(), "count": pa.int64()})
    for chunk in iter_chunks(batches, "text", 3 * CHUNK_BYTES):
        words, codes = distinct_words(split_words(pc.ascii_lower(chunk["text"]))[0])
        yield pa.record_batch(
            [words, _compute_suffix_buckets(words), np.bincount(codes)], schema=schema
        )
        yield pa.record_batch([[None], [END_SYMBOL], [chunk.num_rows]], schema=schema)
