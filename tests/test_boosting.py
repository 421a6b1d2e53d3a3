"""Tests for fitting, early stopping and backtesting, using shallow trees and a label driven by a single feature."""

from datetime import date
from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from axlecast.domain import FEATURES
from axlecast.models import boosting, early_stopping
from axlecast.models.boosting import BoostingParams, fit, prepare_training_set
from axlecast.models.early_stopping import (
    CrossValidationFold,
    find_best_round,
    fit_with_early_stopping,
    find_stopping_round,
)
from axlecast.models.evaluation import backtest
from axlecast.session import create_small_dataframe
from axlecast.sources.tables import Table
from tests.by_hand import reference_average_precision
from tests.comparison import assert_same_rows

NULL_AND_NON_FINITE_VALUES = [None, nan, inf, -inf]
SHALLOW_SETTINGS = BoostingParams(depth=2, min_leaf_rows=5, max_rounds=8)


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(2)

    def make_example(seq):
        features = [
            (
                rng.choice(NULL_AND_NON_FINITE_VALUES)
                if rng.random() < 0.05
                else rng.random()
            )
            for _ in FEATURES
        ]
        features[3] = rng.random()
        label = int(features[3] + rng.gauss(0, 0.1) < 0.15)
        return seq, seq, date(2023, 1 + seq % 3, 1), seq % 5, label, features

    schema = "seq bigint, wagnum bigint, label_month date, fold int, label int, features array<double>"
    return create_small_dataframe(spark, map(make_example, range(600)), schema)


@pytest.fixture(scope="module")
def trees(examples):
    return fit(prepare_training_set(examples), SHALLOW_SETTINGS, rounds=4)


def predict_probabilities(trees, examples):
    return dict(trees.score(examples).select("seq", "probability").collect())


@pytest.mark.parametrize(
    "curve, stop",
    [
        ([0.0] * 9, 6),
        ([0.1, 0.3, 0.3, 0.2, 0.2, 0.2, 0.3, 0.9], 7),
        ([0.1, 0.1, 0.1, 0.1, 0.1, 0.2, 0.1], None),
    ],
)
def test_stops_five_rounds_after_earliest_best_round(curve, stop):
    assert find_stopping_round(curve) == stop


def test_model_is_independent_of_input_order_and_partitioning(examples, trees):
    refitted_model = fit(
        prepare_training_set(examples.orderBy(desc("seq")).repartition(3)),
        SHALLOW_SETTINGS,
        rounds=4,
    )
    assert predict_probabilities(refitted_model, examples) == predict_probabilities(
        trees, examples
    )


def test_model_is_independent_of_shuffle_partitions(spark, examples, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_PARTITION_ROWS", 150)

    def fit_and_predict(shuffle_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
        training_df = prepare_training_set(session.createDataFrame(examples.toArrow()))
        assert training_df.rdd.getNumPartitions() == 4
        return predict_probabilities(
            fit(training_df, SHALLOW_SETTINGS, rounds=4), examples
        )

    assert fit_and_predict(1) == fit_and_predict(8)


def test_staged_scores_match_truncated_model_and_shorter_fit(examples, trees):
    staged_df = trees.score_by_round(examples)
    for num_rounds in (1, 3, 4):
        round_df = staged_df.where(col("round_no") == num_rounds).select(
            "seq", "log_odds"
        )
        assert_same_rows(
            round_df,
            trees.truncated(num_rounds).score(examples).select("seq", "log_odds"),
        )
    shorter_model = fit(prepare_training_set(examples), SHALLOW_SETTINGS, rounds=2)
    assert predict_probabilities(shorter_model, examples) == predict_probabilities(
        trees.truncated(2), examples
    )


def test_early_stopping_keeps_best_model_regardless_of_round_budget(
    examples, monkeypatch
):
    fold = CrossValidationFold.of(examples, 0)
    result = fit_with_early_stopping(fold, SHALLOW_SETTINGS)
    assert result.trees.rounds == find_best_round(result.curve)
    scored_rows = (
        result.trees.score(fold.held_out).select("probability", "label").collect()
    )
    assert reference_average_precision(*zip(*scored_rows)) == pytest.approx(
        result.best_ap
    )

    monkeypatch.setattr(early_stopping, "_BUDGETS", (2, 4))
    assert fit_with_early_stopping(fold, SHALLOW_SETTINGS).curve == result.curve


def test_backtest_uses_only_earlier_labels_and_handles_single_class(examples):
    def run_backtest(march_label):
        month = F.month("label_month")
        label = (
            when(month == 1, 0).when(month == 3, march_label).otherwise(col("label"))
        )
        return (
            backtest(examples.withColumn("label", label), SHALLOW_SETTINGS)
            .drop("label")
            .toArrow()
        )

    predictions = run_backtest(col("label"))
    assert_same_rows(run_backtest(1 - col("label")), predictions)
    assert set(predictions["train_rows"].to_pylist()) == {200, 400}
    assert all(
        0 < probability < 1 for probability in predictions["probability"].to_pylist()
    )


def test_empty_training_set_raises(examples):
    with pytest.raises(ValueError, match="no examples"):
        prepare_training_set(examples.where("seq < 0"))
