"""Tests for multi-partition boosting: trees match MLlib's, but each is grown only once, from compact binned blocks."""

import gc
from dataclasses import replace
from itertools import islice
from math import inf, nan
from pathlib import Path
from random import Random

import numpy as np
import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, udf

from axlecast.domain import FEATURES
from axlecast.models import binned, blocks, boosting, early_stopping, mllib, stages
from axlecast.models.boosting import BoostingParams, fit, prepare_training_set
from axlecast.models.early_stopping import (
    CrossValidationFold,
    continue_training,
    precision_by_round,
)
from axlecast.scratch import checkpoint
from axlecast.session import create_small_dataframe
from tests.by_hand import reference_average_precision

NUM_ROWS = 3_000
SETTINGS = BoostingParams(depth=3, min_leaf_rows=60)


@pytest.fixture(scope="module", autouse=True)
def small_partitions():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "_MIN_PARTITION_ROWS", 500)
        patch.setattr(binned, "_TASK_ROWS", 1_000)
        patch.setattr(stages, "_RANGE_ROWS", 700)
        yield


@pytest.fixture(scope="module")
def examples(spark):
    """Synthetic examples with noisy labels, null and non-finite values, a constant and a low-cardinality feature."""
    rng = Random(5)

    def make_example(seq):
        values = [rng.random() for _ in FEATURES]
        label = int(rng.random() < 0.1 + 0.3 * values[3] + 0.3 * values[7] * values[9])
        features = [
            rng.choice([None, nan, inf, -inf]) if rng.random() < 0.05 else value
            for value in values
        ]
        return seq, seq % 5, label, [1.0, float(seq % 3), *features[2:]]

    return create_small_dataframe(
        spark,
        map(make_example, range(NUM_ROWS)),
        "seq bigint, fold int, label int, features array<double>",
    )


@pytest.fixture(scope="module")
def training(examples):
    return prepare_training_set(examples)


@pytest.fixture(scope="module")
def trees(training):
    return fit(training, SETTINGS, rounds=4)


def log_odds(trees, examples):
    return [
        row.log_odds
        for row in trees.score(examples).orderBy("seq").select("log_odds").collect()
    ]


@pytest.mark.parametrize(
    "settings", [SETTINGS, replace(SETTINGS, feature_share=1.0, row_share=1.0)]
)
def test_trees_match_mllib(examples, training, settings, monkeypatch):
    monkeypatch.setattr(binned, "to_blocks", lambda vectors, *args: vectors)
    expected = log_odds(
        fit(prepare_training_set(examples), settings, rounds=4), examples
    )
    np.testing.assert_allclose(
        log_odds(fit(training, settings, rounds=4), examples), expected, atol=1e-7
    )


def test_continued_training_grows_only_missing_trees(
    examples, training, trees, monkeypatch
):
    fold = CrossValidationFold(training, examples, examples)
    tree_indices = []
    grow_tree = binned._grow_tree
    monkeypatch.setattr(
        binned,
        "_grow_tree",
        lambda *args: tree_indices.append(args[3]) or grow_tree(*args),
    )
    initial_fit = continue_training(fold, SETTINGS, 2)
    monkeypatch.delattr(early_stopping, "fit")
    continued_fit = continue_training(fold, SETTINGS, 4, initial_fit)
    assert tree_indices == [0, 1, 2, 3]
    assert log_odds(continued_fit.trees, examples) == log_odds(trees, examples)


def test_validation_curve_is_exact_with_about_one_count_row_per_positive(
    examples, trees
):
    staged_pdf = (
        trees.score_by_round(examples, 2)
        .select("round_no", "log_odds", "label")
        .toArrow()
        .to_pandas()
    )
    expected = [
        reference_average_precision(group.log_odds, group.label)
        for _, group in staged_pdf.groupby("round_no")
    ]
    assert precision_by_round(trees, examples, 2) == pytest.approx(expected, abs=1e-11)
    assert trees.tallies_by_round(examples, 4).where("positives = 0").count() <= 5
    assert precision_by_round(trees, examples.where("seq < 0"), 4) == [0.0]


def test_single_class_gives_constant_score(examples):
    assert (
        len(
            set(
                log_odds(
                    fit(
                        prepare_training_set(examples.where("label = 0")),
                        SETTINGS,
                        rounds=2,
                    ),
                    examples,
                )
            )
        )
        == 1
    )


def test_training_set_uses_one_byte_per_value(training):
    total_bytes = training.select(
        F.sum(sum(length(name) for name in training.columns))
    ).first()[0]
    assert total_bytes == NUM_ROWS * (len(FEATURES) + 1)


def test_examples_are_binned_once_for_all_fits(spark, examples, monkeypatch):
    binned_row_count = spark.sparkContext.accumulator(0)
    to_blocks = binned.to_blocks
    count_rows_udf = udf(
        lambda labels: binned_row_count.add(len(labels)) is None, "boolean"
    )
    monkeypatch.setattr(
        binned,
        "to_blocks",
        lambda *args: to_blocks(*args).where(count_rows_udf("labels")),
    )
    training = prepare_training_set(examples)
    for depth in (1, 2):
        fit(training, replace(SETTINGS, depth=depth), rounds=1)
    assert binned_row_count.value == NUM_ROWS


def test_blocks_are_not_recached_for_every_tree(training, monkeypatch):
    states, measure = [], binned._measure
    monkeypatch.setattr(
        binned,
        "_measure",
        lambda state, *args: states.append(state) or measure(state, *args),
    )
    stump_params = replace(SETTINGS, depth=1)
    baseline_model = fit(training, stump_params, rounds=8)
    assert len(set(states)) == 2
    monkeypatch.setattr(binned, "_MAX_UNSEEN_TREES", 0)
    assert all(
        map(
            np.array_equal,
            fit(training, stump_params, rounds=8).trees,
            baseline_model.trees,
        )
    )


def test_feature_subsets_are_fetched_from_jvm_once_for_all_folds(spark, monkeypatch):
    subsets = list(islice(mllib.iter_feature_subsets(1, 2, 28, 0.5), 200))
    assert len(set(map(tuple, subsets))) == 200
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: commands.append(command) or send(command, **kwargs),
    )
    assert list(islice(mllib.iter_feature_subsets(1, 2, 28, 0.5), 200)) == subsets
    assert not any("nextLong" in command for command in commands)


def test_task_leaves_few_gc_tracked_objects_on_worker(training, trees):
    part = training.first()
    bins = binned._get_bins_per_feature(binned._get_bin_metadata(training))
    block = {
        **blocks.concat_block_parts([part.bins], [part.labels]),
        "draws": np.ones(len(part.labels), np.uint8),
    }
    try:
        blocks.histograms(
            block, [], trees.trees[0], [len(trees.trees[0]) - 1], 0, np.ones(2), bins
        )
        assert len(gc.get_objects()) < 1_000
    finally:
        gc.unfreeze()


def test_validation_set_is_binned_once_and_gives_exact_curve(examples):
    fold = CrossValidationFold.of(examples, 0)
    assert binned.is_binned(fold.held_out_to_rank)
    result = continue_training(fold._replace(held_out=None), SETTINGS, 2)
    scored_rows = (
        result.trees.score(fold.held_out).select("log_odds", "label").collect()
    )
    assert result.best_ap == pytest.approx(
        reference_average_precision(*zip(*scored_rows)), abs=1e-11
    )


def test_validation_curve_is_independent_of_partitioning_and_handles_single_class(
    examples, trees
):
    assert precision_by_round(trees, examples.coalesce(1)) == precision_by_round(
        trees, examples.repartition(7)
    )
    for label in (0, 1):
        assert precision_by_round(trees, examples.where(col("label") == label), 4) == [
            label
        ]


def test_truncated_trees_are_reused_when_training_continues(trees, monkeypatch):
    monkeypatch.delattr(binned, "_grow_tree")
    restored_model = trees.truncated(1).continued(3)
    assert restored_model.rounds == 3
    assert all(map(np.array_equal, restored_model.trees, trees.trees))


@pytest.mark.parametrize(
    "best, limit, stop, trees_grown",
    [(3, 500, 8, 12), (33, 500, 38, 38), (90, 40, 40, 40)],
)
def test_few_trees_are_grown_past_stopping_round(
    examples, training, best, limit, stop, trees_grown, monkeypatch
):
    """Use a stubbed validation curve that rises until the best round and then plateaus."""

    def fake_precision_by_round(trees, examples, first_round):
        return [
            min(round_no, best) for round_no in range(first_round, trees.rounds + 1)
        ]

    tree_counts = []
    monkeypatch.setattr(
        binned,
        "add_trees",
        lambda *args: tree_counts.append(args[3]) or [None] * args[3],
    )
    monkeypatch.setattr(early_stopping, "precision_by_round", fake_precision_by_round)
    fold = CrossValidationFold(training, examples, examples)
    result = early_stopping.fit_with_early_stopping(
        fold, replace(SETTINGS, max_rounds=limit)
    )
    assert (result.trees.rounds, len(result.curve), max(tree_counts)) == (
        min(best, limit),
        stop,
        trees_grown,
    )


def test_blocks_are_cached_deserialized_and_can_spill_to_disk(training, monkeypatch):
    levels, measure = [], binned._measure
    monkeypatch.setattr(
        binned,
        "_measure",
        lambda *args: levels.append(args[0].getStorageLevel()) or measure(*args),
    )
    fit(training, SETTINGS, rounds=1)
    assert {(level.deserialized, level.useDisk) for level in levels} == {(True, True)}


def test_vectors_are_binned_without_per_row_udf(examples):
    vector_col = array_to_vector(boosting.fill_missing_features()).alias("vector")
    vectors_df = checkpoint(
        examples.select(vector_col, "label", lit(1.0).alias("weight"))
    )
    blocks_df = binned.to_blocks(vectors_df, NUM_ROWS, [1.0, 1.0], 8, 0)
    assert "UDF(" not in blocks_df._jdf.queryExecution().executedPlan().toString()


def test_split_seeds_are_fetched_in_one_batch(spark, monkeypatch):
    next_long = spark._jvm.java.util.Random(-77).nextLong
    expected = [next_long() for _ in range(256)][128:]
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: commands.append(command) or send(command, **kwargs),
    )
    assert mllib._generate_split_seeds(spark._jvm, -77, 128) == expected
    assert sum(command.startswith(CALL_COMMAND_NAME) for command in commands) <= 3
