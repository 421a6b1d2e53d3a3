"""Test forward-backward against brute force, token counts against a Counter, and the model on held-out documents."""

from collections import Counter
from itertools import pairwise, product
from math import log10
from random import Random

import numpy as np
import pytest

from axlecast.llm.language_model import vocabulary
from axlecast.llm.language_model.model import LanguageModel
from axlecast.llm.language_model.training import train_language_model
from axlecast.llm.language_model.trellis import Trellis, split_parameter_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    run_named_jobs,
    tokenize_words,
)

LANGUAGE_ALPHABETS = ("abc", "klm")
TRAINING_ROWS = [
    (doc_id, random_text(doc_id, 60, LANGUAGE_ALPHABETS[doc_id % 2]) + ".")
    for doc_id in range(300)
] + EDGE_CASE_ROWS
HOLDOUT_ROWS = [
    (doc_id, random_text(doc_id, 60, LANGUAGE_ALPHABETS[doc_id % 2]) + ".")
    for doc_id in range(1_000, 1_020)
]
SHUFFLED_DOC = (
    2_000,
    " ".join(
        Random(0).sample(f"{HOLDOUT_ROWS[0][1]} {HOLDOUT_ROWS[1][1]}".split(), 120)
    ),
)
ORDERED_DOC = (2_001, f"{HOLDOUT_ROWS[0][1]} {HOLDOUT_ROWS[1][1]}")
ROWS_TO_SCORE = [
    *TRAINING_ROWS,
    *HOLDOUT_ROWS,
    SHUFFLED_DOC,
    ORDERED_DOC,
    (2_002, random_text(5, 50_000, "abc")),
    (2_003, "unseen"),
]


@pytest.fixture(scope="module")
def runs(spark):
    def train_and_score(training_rows):
        model = train_language_model(documents(spark, training_rows))
        return model, model.score(documents(spark, ROWS_TO_SCORE)).collect()

    # Shrink the word list so that most words are looked up through the join.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vocabulary, "LISTED_WORDS", 100)
        patch.setattr(vocabulary, "OWN_SYMBOLS", 30)
        return run_named_jobs(
            spark,
            trained=lambda: train_and_score(TRAINING_ROWS),
            untrained=lambda: train_and_score([]),
        )


def test_trellis_matches_brute_force_path_sums():
    rng = np.random.default_rng(0)
    table = np.vstack([rng.dirichlet(np.ones(3), 4), rng.dirichlet(np.ones(4), 3).T])
    sequences = [[2], [0, 1, 3, 3, 0], [1, 2], [3, 0, 0, 1, 2], [1, 1, 1]]
    log_likelihoods = []
    expected_counts = np.zeros_like(table)
    for sequence in sequences:
        weighted_counts = np.zeros_like(table)
        likelihood = 0.0
        for path in product(range(3), repeat=len(sequence)):
            indices = (
                [
                    0,
                    *(1 + state for state in path[:-1]),
                    *(4 + symbol for symbol in sequence),
                ],
                [*path, *path],
            )
            np.add.at(weighted_counts, indices, table[indices].prod())
            likelihood += table[indices].prod()
        log_likelihoods.append(log10(likelihood))
        expected_counts += weighted_counts / likelihood

    trellis = Trellis(np.concatenate(sequences), np.array(list(map(len, sequences))))
    counts = np.zeros_like(table)
    np.testing.assert_allclose(trellis.log10_likelihoods(table), log_likelihoods)
    assert trellis.add_expected_counts(table, counts) == pytest.approx(
        sum(log_likelihoods)
    )
    np.testing.assert_allclose(counts, expected_counts)


@pytest.mark.parametrize(
    "name, training", [("trained", TRAINING_ROWS), ("untrained", [])]
)
def test_counts_and_base_scores_are_exact(runs, name, training):
    model, rows = getattr(runs, name)
    counts = Counter(
        token for _, text in training for token in [*tokenize_words(text), " end"]
    )
    assert (model.vocabulary.tokens, model.vocabulary.distinct_tokens) == (
        counts.total(),
        len(counts),
    )
    denominator = counts.total() + len(counts) + 1

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*tokenize_words(text), " end"]]
        return (
            doc_id or 0,
            len(token_counts),
            np.count_nonzero(token_counts),
            sum(log10((count + 1) / denominator) for count in token_counts),
        )

    actual = sorted(
        (row.doc_id or 0, row.n_tokens, row.n_known, row.base_score) for row in rows
    )
    np.testing.assert_allclose(
        actual,
        sorted(compute_expected_row(*row) for row in ROWS_TO_SCORE),
        rtol=1e-10,
        atol=1e-10,
    )
    assert all(-np.inf < row.score < 0 for row in rows)


def test_scores_match_forward_algorithm_with_per_word_emissions(runs):
    model, rows = runs.trained
    start, transition, emission = split_parameter_table(model.table)
    words = model.vocabulary.counts.orderBy(
        ["count", "word"], ascending=[False, True]
    ).collect()
    bucket_totals = model.vocabulary.family_totals()
    word_emissions = {
        word: (
            emission[vocabulary.END_SYMBOL + 1 + rank]
            if rank < 30
            else emission[bucket] * (count + 1) / bucket_totals[bucket]
        )
        for rank, (word, bucket, count) in enumerate(words)
    } | {" end": emission[vocabulary.END_SYMBOL]}
    oov_mass = (emission[: vocabulary.NUM_SUFFIX_BUCKETS] / bucket_totals[:, None]).sum(
        axis=0
    )
    np.testing.assert_allclose(sum(word_emissions.values()) + oov_mass, 1)

    scores = {row.doc_id: row.score for row in rows}
    for doc_id, text in [*TRAINING_ROWS[:20], *EDGE_CASE_ROWS[:4]]:
        forward = start
        for token in [*tokenize_words(text), " end"]:
            forward = (forward * word_emissions[token]) @ transition
        assert scores[doc_id] == pytest.approx(log10(forward.sum()))


def test_trained_model_beats_unigram_baseline_and_captures_word_order(runs):
    model, rows = runs.trained
    rows_by_id = {row.doc_id: row for row in rows}
    assert all(previous < current for previous, current in pairwise(model.history))
    assert all(
        rows_by_id[doc_id].score > rows_by_id[doc_id].base_score
        for doc_id, _ in HOLDOUT_ROWS
    )
    assert rows_by_id[ORDERED_DOC[0]].base_score == pytest.approx(
        rows_by_id[SHUFFLED_DOC[0]].base_score
    )
    assert rows_by_id[ORDERED_DOC[0]].score > rows_by_id[SHUFFLED_DOC[0]].score + 10


@pytest.mark.parametrize("name", ["trained", "untrained"])
def test_save_and_load_preserves_scores(spark, runs, tmp_path, name):
    (model, expected), path = getattr(runs, name), str(tmp_path / "model")
    model.save(spark, path)
    loaded = LanguageModel.load(spark, path)
    actual = loaded.score(documents(spark, ROWS_TO_SCORE)).collect()
    assert loaded.history == model.history
    np.testing.assert_allclose(
        *(
            sorted((row.doc_id or 0, *row[1:]) for row in rows)
            for rows in (actual, expected)
        )
    )


def test_empty_input_returns_no_scores(spark, runs):
    assert runs.trained[0].score(documents(spark, [])).collect() == []
