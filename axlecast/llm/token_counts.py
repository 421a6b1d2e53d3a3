"""Compute corpus token counts from an exact histogram of document token lengths.

The corpus is tokenized once. Totals, quantiles and truncation losses for any context limit are then derived from
suffix sums over the histogram, without rescanning the corpus. A corpus of T tokens has at most sqrt(2T) + 1
distinct document lengths.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from axlecast.llm.common.batches import iter_chunks
from axlecast.llm.common.columns import sanitize_utf8
from axlecast.llm.common.ranges import add_running_totals
from axlecast.scratch import materialize, workspace
from axlecast.session import create_small_dataframe

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Whitespace is matched 1,024 characters at a time, which
# finds the same runs as \s+(?!\S) but doesn't overflow the regex engine's stack on very long ones.
BYTE_BPE_PATTERN = r"(?>'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:(?>\s{1,1024}(?!\S)))+|\s"

Encoder = Callable[[str], Sequence]


def compute_length_histogram(
    docs: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Return one row per distinct token length ``n_tokens``, with its ``documents`` count and cumulative totals.

    ``documents_at_least`` and ``tokens_at_least`` sum over documents of this length or longer, so the row for the
    shortest length holds the corpus totals. ``truncated_tokens`` is the number of tokens left if every document is
    truncated to this length.

    ``vocabulary`` is the path to a ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` or a SentencePiece ``.model``.
    It defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. No special tokens are added, and any that
    appear in the input are encoded as ordinary text. Null or empty text has length 0, and long text is encoded in
    full. Duplicate rows are counted separately, empty input gives an empty result, and only ``text`` is read.
    """
    spark = docs.sparkSession
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    load = _LOADERS_BY_EXTENSION.get(os.path.splitext(path)[1])
    if load is None:
        raise ValueError(
            f"A vocabulary's name must end in one of {', '.join(_LOADERS_BY_EXTENSION)}"
        )
    with open(path, "rb") as file:
        vocabulary_broadcast = spark.sparkContext.broadcast(file.read())
    count_lengths = partial(
        _count_token_lengths, load=load, vocabulary=vocabulary_broadcast
    )
    partial_histograms = docs.select(sanitize_utf8("text").alias("text")).mapInArrow(
        count_lengths, "n_tokens long, documents long"
    )
    return merge_histograms(partial_histograms)


def merge_histograms(histograms: DataFrame) -> DataFrame:
    """Merge a union of length histograms into a single histogram without tokenizing again."""
    with workspace(histograms.sparkSession) as work:
        length_counts = work.store(
            histograms.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
        )
        tokens = col("n_tokens") * col("documents")
        total_tokens = length_counts.select(F.sum(tokens)).first()[0] or 0
        suffix_sums = {
            "documents_at_least": col("documents"),
            "tokens_at_least": tokens,
        }
        cumulative = add_running_totals(
            length_counts.withColumn("descending", -col("n_tokens")),
            ["descending"],
            suffix_sums,
        )
        truncated_tokens = (
            total_tokens
            - col("tokens_at_least")
            + col("n_tokens") * col("documents_at_least")
        )
        return materialize(
            cumulative.select(
                *length_counts.columns,
                *suffix_sums,
                truncated_tokens.alias("truncated_tokens"),
            )
        )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` after truncating to each ``context_limit``."""
    suffix_sums = struct("documents_at_least", "tokens_at_least")
    over_limit_aggs = (
        F.max(when(col("n_tokens") > limit, suffix_sums)) for limit in limits
    )
    total_tokens, *over_limit_totals = histogram.select(
        coalesce(F.max("tokens_at_least"), lit(0)), *over_limit_aggs
    ).first()
    rows = []
    for limit, over_limit in zip(limits, over_limit_totals, strict=True):
        num_docs, num_tokens = over_limit or (0, 0)
        tokens_lost = num_tokens - limit * num_docs
        rows.append((limit, num_docs, total_tokens - tokens_lost, tokens_lost))
    schema = (
        "context_limit long, documents_cut long, tokens_kept long, tokens_lost long"
    )
    return create_small_dataframe(histogram.sparkSession, rows, schema)


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return, for each quantile ``share``, the smallest length ``n_tokens`` that covers that fraction of documents.

    ``n_tokens`` is null if there are no documents.
    """
    total_docs = histogram.select(F.max("documents_at_least")).first()[0] or 1
    cdf = (total_docs - col("documents_at_least") + col("documents")) / total_docs
    lengths = histogram.select(
        *(F.min(when(cdf >= quantile, col("n_tokens"))) for quantile in quantiles)
    ).first()
    return create_small_dataframe(
        histogram.sparkSession,
        zip(quantiles, lengths, strict=True),
        "share double, n_tokens long",
    )


def _count_token_lengths(
    batches: Iterable[pa.RecordBatch],
    load: Callable[[bytes], Encoder],
    vocabulary: Broadcast,
) -> Iterator[pa.RecordBatch]:
    encode = load(vocabulary.value)
    for chunk in iter_chunks(batches, "text"):
        lengths, doc_counts = np.unique(
            [len(encode(text)) for text in chunk["text"].to_pylist()],
            return_counts=True,
        )
        yield pa.record_batch({"n_tokens": lengths, "documents": doc_counts})


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    import tiktoken

    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def _load_huggingface_encoder(content: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(tokenizer.encode, add_special_tokens=False)


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content).encode


# Each loader imports its library lazily, so only the one in use has to be installed.
_LOADERS_BY_EXTENSION = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}
