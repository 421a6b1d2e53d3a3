"""Out-of-sample model evaluation."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64

from axlecast.functions.ratios import classification_metrics
from axlecast.models.boosting import (
    BoostedTrees,
    BoostingParams,
    fit,
    prepare_training_set,
)
from axlecast.models.early_stopping import CrossValidationFold, fit_with_early_stopping
from axlecast.operators.confusion import confusion_counts
from axlecast.operators.joins import union_all
from axlecast.operators.ranking import to_label_counts, average_precision
from axlecast.operators.sampling import NUM_FOLDS
from axlecast.operators.thresholds import best_thresholds, threshold_sweep
from axlecast.scratch import checkpoint
from axlecast.session import run_concurrently, create_small_dataframe

_BACKTEST_SCHEMA = "seq bigint, wagnum bigint, label_month date, label int, train_rows bigint, probability double"


def score_held_out(trees: BoostedTrees, examples: DataFrame) -> DataFrame:
    """Return predicted probabilities for the validation and test examples, with a hash of their input features."""
    scored_df = trees.score(examples.where(col("subset") != "train"))
    features_hash = xxhash64("features").alias("features_hash")
    return checkpoint(
        scored_df.select(
            "horizon", "seq", "label", "subset", "probability", features_hash
        )
    )


def filter_subset(examples: DataFrame, subset: str) -> DataFrame:
    return examples.where(col("subset") == subset)


def threshold_curve(scores_df: DataFrame) -> DataFrame:
    return threshold_sweep(to_label_counts(scores_df, "probability"), ["horizon"])


def choose_threshold(scores_df: DataFrame) -> float:
    """Return the lowest grid threshold that maximizes F1 on one horizon's scored examples, or 0 if there are none."""
    best_rows = (
        best_thresholds(threshold_curve(scores_df), ["horizon"])
        .where("chosen")
        .select("threshold")
        .collect()
    )
    return best_rows[0].threshold if best_rows else 0.0


def compute_metrics_by_subset(scores_df: DataFrame, threshold: float) -> DataFrame:
    """Compute average precision, and classification metrics at ``threshold``, per horizon and subset."""
    keys = ["horizon", "subset"]
    label_counts_df = to_label_counts(scores_df, "probability")
    classification_df = confusion_counts(
        label_counts_df, keys, col("score") > threshold
    ).withColumns(classification_metrics())
    ranking_df = average_precision(label_counts_df, keys).withColumnRenamed(
        "examples", "row_count"
    )
    return ranking_df.join(classification_df, keys).withColumn(
        "threshold", lit(threshold)
    )


def compute_cross_validation_scores(
    examples: DataFrame, settings: BoostingParams
) -> DataFrame:
    """Score every training example with each fold's model, identified by ``held_out_fold``."""

    def fit_and_score(fold: int) -> DataFrame:
        trees = fit_with_early_stopping(
            CrossValidationFold.of(examples, fold), settings
        ).trees
        scored_df = trees.score(examples.where(col("subset") == "train"))
        return scored_df.select(
            "horizon",
            "seq",
            "label",
            "fold",
            "probability",
            lit(fold).alias("held_out_fold"),
        )

    return checkpoint(
        union_all(
            run_concurrently(examples.sparkSession, fit_and_score, range(NUM_FOLDS))
        )
    )


def backtest(examples: DataFrame, settings: BoostingParams) -> DataFrame:
    """Score each label month after the first with a model trained on all ``train_rows`` from earlier months.

    The number of trees is chosen by early stopping on a fifth of those rows. The model is then refit on all of them.
    """
    spark = examples.sparkSession
    examples = examples.withColumn(
        "fold", pmod(xxhash64(lit(settings.seed), "seq"), lit(NUM_FOLDS))
    )
    monthly_counts = sorted(
        examples.groupBy("label_month")
        .agg(count("*"), count_if(col("fold") != 0))
        .collect()
    )
    months = [month for month, _, _ in monthly_counts[1:]]
    history_counts, fit_counts = (
        dict(zip(months, accumulate(row[index] for row in monthly_counts)))
        for index in (1, 2)
    )

    def fit_and_score(month: date) -> DataFrame:
        history_df = examples.where(col("label_month") < month)
        rounds = (
            fit_with_early_stopping(
                CrossValidationFold.of(history_df, 0), settings
            ).trees.rounds
            if fit_counts[month]
            else 1
        )
        trees = fit(prepare_training_set(history_df), settings, rounds)
        train_rows = lit(history_counts[month]).cast("bigint").alias("train_rows")
        scored_df = trees.score(examples.where(col("label_month") == month))
        return scored_df.select(
            "seq", "wagnum", "label_month", "label", train_rows, "probability"
        )

    return union_all(
        run_concurrently(spark, fit_and_score, history_counts)
        or [create_small_dataframe(spark, [], _BACKTEST_SCHEMA)]
    )
