"""Tests for the utilities shared by the corpus operators."""

import re
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from axlecast.llm.common.batches import distinct_words, hash_words, spans, split_words
from axlecast.llm.common.columns import collapse_whitespace
from axlecast.llm.common.ranges import add_running_totals
from axlecast.session import create_small_dataframe


@given(st.lists(st.text("ab é\t\n\x0b\x1c\xa0", max_size=20)))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words, text_indices = split_words(pa.array(texts, pa.string()))
    expected = [
        (word, index)
        for index, text in enumerate(texts)
        for word in re.findall(r"[^\x20\x09-\x0D]+", text)
    ]
    assert list(zip(words.to_pylist(), text_indices)) == expected


def test_word_hash_uses_every_byte_and_ignores_adjacent_words():
    words = [
        f"{'a' * prefix_length}{suffix}"
        for prefix_length in range(70)
        for suffix in ("", "b", "\x00", "é", "bb" * 5)
    ]
    hashes = hash_words(pa.array(words))
    assert len(set(hashes)) == len(words)
    assert list(hash_words(pa.array(["skipped", *reversed(words)])[1:])) == list(
        hashes[::-1]
    )
    vocabulary, codes = distinct_words(pa.array(words * 2))
    assert (
        len(vocabulary) == len(words)
        and vocabulary.take(codes).to_pylist() == words * 2
    )


@given(st.lists(st.integers(0, 30)))
def test_spans_cover_all_items_within_size_limit(sizes):
    chunks = [sizes[span] for span in spans(np.array(sizes, int), 10)]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) < 10 for chunk in chunks)


def test_collapses_consecutive_whitespace_to_single_space(spark):
    rng = Random(0)
    texts = [("".join(rng.choices("a  \t\n\xa0", k=8)),) for _ in range(300)]
    for text, collapsed in (
        create_small_dataframe(spark, texts, "text string")
        .select("text", collapse_whitespace(col("text")))
        .collect()
    ):
        assert collapsed == re.sub(r"[\x20\x09-\x0D]+", " ", text)


def test_running_totals_split_skewed_key_across_partitions_in_order(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 7 + [None, "a", "z"]), position, rng.randrange(9))
        for position in range(15_000)
    ]
    df = create_small_dataframe(spark, rows, "key string, place int, size int")
    totals_df = add_running_totals(df, ["place"], {"total": col("size")}, by=["key"])
    result = totals_df.withColumn("task", spark_partition_id()).collect()

    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    groups = groupby(sorted_rows, lambda row: row[0])
    expected_totals = [
        total for _, group in groups for total in accumulate(row[2] for row in group)
    ]
    assert [tuple(row[:4]) for row in result] == [
        (*row, total) for row, total in zip(sorted_rows, expected_totals)
    ]
    assert np.bincount([row.task for row in result]).max() < len(rows) / 4
