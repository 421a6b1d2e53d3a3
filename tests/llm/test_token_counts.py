"""Test the token-length histogram and its derived statistics against tokenizing each text individually."""

import os
from base64 import b64decode
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

from axlecast.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    merge_histograms,
    compute_truncation_totals,
)
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents, random_text

GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
ROWS = [
    *((doc_id, random_text(doc_id, doc_id % 40)) for doc_id in range(200)),
    (200, "it's <|endoftext|> <s> 12345"),
    (201, "\n" * 2_049 + "after" + "\n" * 1_025),
    (202, random_text(0, 50_000)),
    *EDGE_CASE_ROWS,
]
TEXTS = [text or "" for _, text in ROWS]


def vocabulary(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def lengths():
    lines = Path(vocabulary("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "plain", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return np.array([len(encoding.encode_ordinary(text)) for text in TEXTS])


@pytest.fixture(scope="module")
def histogram(spark):
    return compute_length_histogram(documents(spark, ROWS))


def test_histogram_counts_and_suffix_sums(histogram, lengths):
    assert bag(histogram.collect()) == bag(
        (
            n,
            (lengths == n).sum(),
            (lengths >= n).sum(),
            lengths[lengths >= n].sum(),
            np.minimum(lengths, n).sum(),
        )
        for n in set(lengths)
    )


def test_truncation_totals_per_context_limit(histogram, lengths):
    limits = [0, 1, 17, 2_048, 10**9]
    assert bag(compute_truncation_totals(histogram, limits).collect()) == bag(
        (
            limit,
            (lengths > limit).sum(),
            np.minimum(lengths, limit).sum(),
            np.maximum(lengths - limit, 0).sum(),
        )
        for limit in limits
    )


def test_quantiles(histogram, lengths):
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert bag(compute_length_quantiles(histogram, probabilities).collect()) == bag(
        zip(probabilities, expected)
    )


def test_merge_histograms_sums_counts(histogram):
    merged = merge_histograms(histogram.union(histogram)).collect()
    assert bag(merged) == bag(
        (row.n_tokens, *(2 * value for value in row[1:])) for row in histogram.collect()
    )


def test_other_tokenizer_formats(spark):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    encodings_by_file = {
        "word_bpe_49k.json": [
            tokenizer.encode(text, add_special_tokens=False) for text in TEXTS
        ],
        "piece_bpe_32k.model": sentencepiece.SentencePieceProcessor(
            vocabulary("piece_bpe_32k.model")
        ).encode(TEXTS),
    }
    for filename, encodings in encodings_by_file.items():
        actual = compute_length_histogram(
            documents(spark, ROWS), vocabulary(filename)
        ).collect()
        assert {(row.n_tokens,): row.documents for row in actual} == bag(
            [len(tokens)] for tokens in encodings
        )
    with pytest.raises(ValueError, match="must end in"):
        compute_length_histogram(documents(spark, ROWS), "vocabulary.txt")


def test_empty_input(spark):
    empty_df = compute_length_histogram(documents(spark, []))
    assert empty_df.collect() == []
    assert compute_truncation_totals(empty_df, [8]).collect() == [(8, 0, 0, 0)]
    assert compute_length_quantiles(empty_df, [0.5]).collect() == [(0.5, None)]
