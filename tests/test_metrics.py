"""Tests for ranking and classification metrics, on cases small enough to verify by hand."""

from math import nextafter
from random import Random

import pytest
from pyspark.sql.functions import col

from axlecast.functions.decisions import count_thresholds_below
from axlecast.operators import ranking
from axlecast.operators.thresholds import best_thresholds, threshold_sweep
from axlecast.session import create_small_dataframe
from tests.by_hand import THRESHOLD_GRID, reference_average_precision

SIX_EXAMPLES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]


def tallies(spark, examples):
    df = create_small_dataframe(
        spark,
        [("all", *example) for example in examples],
        "group string, p double, label int",
    )
    return ranking.to_label_counts(df, "p")


def test_tied_scores_share_one_threshold(spark):
    (row,) = ranking.compute_ranking_metrics(
        tallies(spark, SIX_EXAMPLES), ["group"]
    ).collect()
    assert row.average_precision == pytest.approx((1 + 2 / 3 + 3 / 5) / 3)
    assert (row.examples, row.positives, row.best_f1, row.best_score) == (
        6,
        3,
        0.75,
        0.3,
    )


@pytest.mark.parametrize(
    "measure", [ranking.average_precision, ranking.approx_average_precision]
)
def test_average_precision_is_zero_without_positives(spark, measure):
    assert measure(tallies(spark, [(0.2, 0), (0.7, 0)]), ["group"]).collect() == [
        ("all", 2, 0, 0.0)
    ]


def test_scores_at_threshold_boundaries_are_binned_correctly(spark):
    scores = [
        score
        for threshold in THRESHOLD_GRID
        for score in (nextafter(threshold, 0), threshold, nextafter(threshold, 1))
    ]
    df = create_small_dataframe(spark, [(score,) for score in scores], "score double")
    binned_rows = df.select("score", count_thresholds_below(col("score"))).collect()
    assert all(
        num_below == sum(threshold < score for threshold in THRESHOLD_GRID)
        for score, num_below in binned_rows
    )


def test_threshold_sweep_matches_brute_force(spark):
    examples = [*SIX_EXAMPLES, (0.0, 1), (1.0, 0), (THRESHOLD_GRID[500], 1)]
    sweep = (
        threshold_sweep(tallies(spark, examples), ["group"])
        .orderBy("grid_index")
        .collect()
    )
    assert [row.threshold for row in sweep] == THRESHOLD_GRID
    for row in sweep:
        flagged_labels = [label for score, label in examples if score > row.threshold]
        assert (row.tp, row.fp, row.fn) == (
            sum(flagged_labels),
            flagged_labels.count(0),
            5 - sum(flagged_labels),
        )
    assert (sweep[-1].precision, sweep[-1].recall, sweep[-1].f1_score) == (0, 0, 0)


def test_best_thresholds_keeps_ties_and_chooses_lowest(spark):
    best_rows = best_thresholds(
        threshold_sweep(tallies(spark, SIX_EXAMPLES), ["group"]), ["group"]
    ).collect()
    assert sorted(row.grid_index for row in best_rows) == list(range(100, 300))
    assert [(row.grid_index, row.f1_score) for row in best_rows if row.chosen] == [
        (100, 0.75)
    ]


def test_objective_uses_population_stddev(spark):
    folds_df = create_small_dataframe(
        spark, [("a", 0.2), ("a", 0.6)], "trial string, average_precision double"
    )
    (summary,) = ranking.summarize_folds(folds_df, ["trial"]).collect()
    assert summary[1:] == pytest.approx((2, 0.4, 0.2, 0.2))


def test_approx_average_precision_is_accurate_for_clustered_and_duplicate_scores(spark):
    rng = Random(5)
    transforms = {
        "even": float,
        "tiny": lambda u: u * 1e-200,
        "narrow": lambda u: 0.5 + u * 1e-9,
        "copies": float,
    }
    rows = []
    for shape, transform in transforms.items():
        for _ in range(40_000):
            sample = rng.random()
            num_copies = 5_000 if shape == "copies" and rng.random() < 0.001 else 1
            is_positive = rng.random() < sample**2
            rows.append(
                (
                    shape,
                    transform(sample),
                    num_copies * is_positive,
                    num_copies * (not is_positive),
                )
            )

    df = create_small_dataframe(
        spark, rows, "shape string, score double, positives bigint, negatives bigint"
    )
    for estimate in ranking.approx_average_precision(df, ["shape"]).collect():
        group_rows = [row for row in rows if row[0] == estimate.shape]
        examples = [
            (score, label)
            for _, score, *counts in group_rows
            for label, n in zip((1, 0), counts)
            for _ in range(n)
        ]
        assert estimate.examples == len(examples)
        assert estimate.average_precision == pytest.approx(
            reference_average_precision(*zip(*examples)), abs=0.002
        )
