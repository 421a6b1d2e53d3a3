"""Tests for phrase search against a brute-force scan, and for contamination detection on injected passages."""

from random import Random

import pytest

from axlecast.llm.decontamination import drop_contaminated, measure_contamination
from axlecast.llm.phrase_index import PositionalIndex
from axlecast.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    random_text,
    run_named_jobs,
    with_conflicting_columns,
)

BENCHMARK_ITEM = " ".join(f"w{number}" for number in range(20))
MATCHING_NGRAM = " ".join(BENCHMARK_ITEM.split()[3:16])
BENCHMARK = [
    (2, BENCHMARK_ITEM),
    (2, BENCHMARK_ITEM),
    (10, MATCHING_NGRAM),
    (3, "Two texts?"),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
]
CONTAMINATED_ROWS = [
    (1, BENCHMARK_ITEM.upper().replace(" ", ",\n")),
    (2, f"{random_text(2, 247)} {MATCHING_NGRAM}"),
    (3, f"{MATCHING_NGRAM} {random_text(3, 248)}"),
    (4, MATCHING_NGRAM.replace("w9", "other")),
    (5, f"{MATCHING_NGRAM} gap {MATCHING_NGRAM} {MATCHING_NGRAM}"),
    (6, f"{random_text(6, 100_000)} {BENCHMARK_ITEM}"),
    (None, "a nameless item"),
]


@pytest.fixture(scope="module")
def runs(spark):
    def create_benchmark_df(rows):
        return with_conflicting_columns(
            create_small_dataframe(spark, rows, "item_id long, text string")
        )

    docs = documents(spark, CONTAMINATED_ROWS + EDGE_CASE_ROWS)
    return run_named_jobs(
        spark,
        given=docs.collect,
        report=lambda: measure_contamination(
            docs, create_benchmark_df(BENCHMARK)
        ).collect(),
        unsorted=lambda: measure_contamination(
            docs, create_benchmark_df(BENCHMARK), sort_postings=False
        ).collect(),
        kept=lambda: drop_contaminated(docs, create_benchmark_df(BENCHMARK)).collect(),
        no_items=lambda: drop_contaminated(docs, create_benchmark_df([])).collect(),
        no_documents=lambda: measure_contamination(
            documents(spark, []), create_benchmark_df(BENCHMARK)
        ).collect(),
    )


def test_counts_words_covered_by_matching_ngrams(runs):
    matched_rows = [row for row in runs.report if row.n_hit]
    assert {
        row.doc_id: (row.n_words, row.n_hit, row.spans, row.item_ids, row.contaminated)
        for row in matched_rows
    } == {
        1: (20, 20, [(0, 20)], [2, 10], True),
        2: (260, 13, [(247, 260)], [2, 10], True),
        3: (261, 13, [(0, 13)], [2, 10], False),
        5: (40, 39, [(0, 13), (14, 40)], [2, 10], True),
        6: (100_020, 20, [(100_000, 100_020)], [2, 10], False),
        None: (3, 2, [(1, 3)], [], True),
        9006: (3, 2, [(1, 3)], [3], True),
    }
    assert bag([row.doc_id] for row in runs.report) == bag(
        [row.doc_id] for row in runs.given
    )
    blank_rows = [row for row in runs.report if row.doc_id in (9001, 9002, 9003)]
    assert [(row.n_words, row.contaminated) for row in blank_rows] == [(0, False)] * 3


def test_report_is_independent_of_postings_order(runs):
    assert sorted(map(repr, runs.unsorted)) == sorted(map(repr, runs.report))


def test_drops_rows_by_text_rather_than_doc_id(runs):
    dropped_texts = {CONTAMINATED_ROWS[index][1] for index in (0, 1, 4, 6)} | {
        "but two texts"
    }
    assert bag(runs.kept) == bag(
        row for row in runs.given if row.text not in dropped_texts
    )


def test_handles_empty_inputs(runs):
    assert bag(runs.no_items) == bag(runs.given)
    assert runs.no_documents == []


def test_phrase_and_proximity_search_match_brute_force_scan(spark, tmp_path):
    rng = Random(0)
    texts = [rng.choices("aaaabbcde", k=rng.randrange(40)) for _ in range(40)]
    phrases = [rng.choices("aabcde", k=rng.randint(1, 5)) for _ in range(30)] + [
        [],
        ["a", "absent"],
    ]
    index = PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), f"{tmp_path}/index"
    )
    queries_df = create_small_dataframe(
        spark, enumerate(phrases), "phrase int, terms array<string>"
    )

    def matches_at(phrase, text, start, slop):
        shifts = [
            [
                shift
                for shift in range(slop + 1)
                if 0 <= (position := start + offset + shift) < len(text)
                and text[position] == term
            ]
            for offset, term in enumerate(phrase)
        ]
        return all(shifts) and any(0 in term_shifts for term_shifts in shifts)

    for slop in (0, 2):
        matches = (
            index.search(queries_df, slop)
            .join(index.documents(), "doc")
            .select("phrase", "doc_id", "start")
            .collect()
        )
        assert len(matches) > 100
        assert bag(matches) == bag(
            (phrase_id, doc_id, start)
            for phrase_id, phrase in enumerate(phrases)
            for doc_id, text in enumerate(texts)
            for start in range(-slop, len(text))
            if matches_at(phrase, text, start, slop)
        )
