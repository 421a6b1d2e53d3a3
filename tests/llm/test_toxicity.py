"""Test features against hand-computed values, and the classifier on held-out documents. The insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from axlecast.llm.toxicity.classifier import ToxicityModel, train_toxicity_model
from axlecast.llm.toxicity.features import FEATURES, feature_matrix
from axlecast.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    random_text,
    run_named_jobs,
    with_conflicting_columns,
)


def make_example(doc_id, insults):
    words = random_text(doc_id, 40).split()
    rng = Random(doc_id)
    if doc_id % 3 == 0:
        words.insert(rng.randrange(40), rng.choice(insults))
    return doc_id, " ".join(words)


TRAINING_ROWS = [
    make_example(doc_id, ["zonk", "blurgh", "grubface", "grubhead", "grubby"])
    for doc_id in range(900)
]
HOLDOUT_ROWS = [
    make_example(doc_id, ["Z0NK!", "bluuuurgh", "z.o.n.k", "grubnose"])
    for doc_id in range(900, 1_050)
]
LONG_DOC = (3_000, random_text(0, 100_000) + " zonk")
LABELS = [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in TRAINING_ROWS] + [
    (0, 1),
    (1, None),
    (2, 7),
    (None, 1),
    (-1, 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [*TRAINING_ROWS, *HOLDOUT_ROWS, LONG_DOC, *EDGE_CASE_ROWS])


@pytest.fixture(scope="module")
def models(spark, docs):
    def make_training_job(docs_df, labels, **options):
        labels_df = with_conflicting_columns(
            create_small_dataframe(spark, labels, "doc_id long, toxic int")
        )
        return lambda: train_toxicity_model(docs_df, labels_df, trees=5, **options)

    return run_named_jobs(
        spark,
        full=make_training_job(docs, [*LABELS, (9001, 0), (9005, 0)]),
        sampled=make_training_job(docs, LABELS, max_examples=150),
        no_labels=make_training_job(docs, []),
        no_documents=make_training_job(documents(spark, []), LABELS),
        only_toxic=make_training_job(docs, [(0, 1), (3, 1)]),
    )


def test_features():
    texts = pa.array(["YOU big 1d10t!", "", "you", "idiot a b c d e f du"])
    matrix = feature_matrix(
        texts, pa.array(["idiot", "big 3"]), np.array([[1.0, 1.0], [0.5, 0.0]])
    )
    targeted, empty, pronoun_only, distant_pronoun = (
        dict(zip(FEATURES, row)) for row in matrix
    )
    expected = {
        "associated_word_density": 1 / 3,
        "decisive_word_strong_hits": 1,
        "associated_stem_peak": 0.5,
        "decisive_stem_peak": 0,
        "second_person_proximity": 1 / 2,
        "aimed_hit_density": 1 / 3,
        "capital_rate": 3 / 12,
        "shouted_word_rate": 1 / 3,
        "punctuation_rate": 1 / 12,
        "obfuscation_rate": 1 / 3,
        "obfuscated_hit_density": 1 / 3,
    }
    assert {name: targeted[name] for name in expected} == pytest.approx(expected)
    assert not any(empty.values())
    assert (
        pronoun_only["second_person_density"],
        pronoun_only["second_person_proximity"],
    ) == (1, 0)
    assert (
        distant_pronoun["second_person_proximity"],
        distant_pronoun["aimed_hit_density"],
    ) == (pytest.approx(1 / 7), 0)


@pytest.mark.parametrize("name", ["full", "sampled"])
def test_detects_obfuscated_insults_in_held_out_documents(models, docs, name):
    scored = getattr(models, name).score(docs).collect()
    assert len(scored) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert all(row.features == row["odd.name"] == "theirs" for row in scored)
    flagged_ids = {row.doc_id for row in scored if row.predicted}
    assert flagged_ids == {
        doc_id
        for doc_id, _ in [*TRAINING_ROWS, *HOLDOUT_ROWS, LONG_DOC]
        if doc_id % 3 == 0
    }


def test_drops_only_toxic_rows(spark, models, docs):
    clean_df = docs.where("doc_id IS NULL OR doc_id > 9000 OR doc_id % 3 != 0")
    assert bag(models.full.drop_toxic(docs).collect()) == bag(clean_df.collect())
    assert models.full.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["full", "no_labels"])
def test_save_and_load_preserves_scores_and_rejects_overwrite(
    spark, models, docs, tmp_path, name
):
    model = getattr(models, name)
    path = str(tmp_path / "model")
    model.save(spark, path)
    assert bag(ToxicityModel.load(spark, path).score(docs).collect()) == bag(
        model.score(docs).collect()
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)


@pytest.mark.parametrize(
    "name, score", [("no_labels", 0.0), ("no_documents", 0.0), ("only_toxic", 1.0)]
)
def test_scores_are_constant_when_training_data_lacks_a_class(
    models, docs, name, score
):
    assert {row.score for row in getattr(models, name).score(docs).collect()} == {score}
