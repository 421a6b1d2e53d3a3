"""Evaluate scores logged by external forecasters against the labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    min_by,
    struct,
)

from axlecast.domain import HORIZONS, Horizon
from axlecast.functions.decisions import apply_threshold
from axlecast.functions.ratios import classification_metrics
from axlecast.operators.confusion import confusion_counts
from axlecast.operators.joins import estimate_salt_count, salted_join
from axlecast.operators.ranking import average_precision, summarize_folds
from axlecast.plans import cleaning
from axlecast.plans.cleaning import WAGON_MONTH_KEYS
from axlecast.plans.examples import explode_horizons
from axlecast.scratch import checkpoint

FORECASTER_KEYS = ["model", "horizon"]

# Objectives equal to this many decimals are ties: they differ only by floating-point summation order.
_OBJECTIVE_DECIMALS = 12


def _drop_null_keys(df: DataFrame) -> DataFrame:
    return cleaning.drop_null_wagons(df).where(col("month").isNotNull())


def _count_labels(labels: DataFrame) -> DataFrame:
    """Count ``<horizon>_positives`` and ``<horizon>_negatives`` per wagon and month."""
    count_exprs = [
        count_if(col(horizon.target) == label).alias(f"{horizon.name}_{suffix}")
        for horizon in HORIZONS
        for label, suffix in ((1, "positives"), (0, "negatives"))
    ]
    return _drop_null_keys(labels).groupBy(*WAGON_MONTH_KEYS).agg(*count_exprs)


def _join_label_counts(scores: DataFrame, label_counts: DataFrame) -> DataFrame:
    def build_horizon_columns(horizon: Horizon) -> dict[str, Column]:
        return {
            "score": col(horizon.score),
            "fixed_threshold": lit(horizon.threshold),
            "positives": col("copies") * col(f"{horizon.name}_positives"),
            "negatives": col("copies") * col(f"{horizon.name}_negatives"),
        }

    keyed_scores = _drop_null_keys(scores)
    salt_count = estimate_salt_count(keyed_scores, WAGON_MONTH_KEYS)
    if salt_count is None:
        weighted_scores = keyed_scores.withColumn("copies", lit(1))
    else:
        # Pre-aggregate: a hot key may consist of exact duplicates, which salting alone would leave in one partition.
        weighted_scores = keyed_scores.groupBy(*scores.columns).agg(
            count("*").alias("copies")
        )
    return (
        salted_join(
            weighted_scores, label_counts, WAGON_MONTH_KEYS, "inner", salt_count
        )
        .select("*", explode_horizons(build_horizon_columns))
        .where(col("score").between(0, 1) & (col("positives") + col("negatives") > 0))
    )


def count_labels_by_score(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the positive and negative labels matching each valid score, by ``model``, ``horizon`` and ``month``.

    Duplicate join keys on either side multiply the counts; the score-label pairs are never materialized.
    """
    return _join_label_counts(scores, _count_labels(labels))


def confusion_counts_at_fixed_thresholds(
    label_counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute confusion counts from the output of ``count_labels_by_score`` at each horizon's fixed threshold."""
    return confusion_counts(label_counts, keys, col("score") > col("fixed_threshold"))


def metrics_by_wagon_type(
    scores: DataFrame, labels: DataFrame, params: DataFrame
) -> DataFrame:
    """Compute precision, recall and F1 per forecaster, horizon and wagon type; unknown types form one null group."""
    wagon_types = cleaning.latest_params(params).select("wagnum", "rod_id")
    label_counts = _join_label_counts(
        scores, _count_labels(labels).join(wagon_types, "wagnum", "left")
    )
    return confusion_counts_at_fixed_thresholds(
        label_counts, [*FORECASTER_KEYS, "rod_id"]
    ).withColumns(classification_metrics())


def score_stability(label_counts: DataFrame) -> DataFrame:
    """Score forecasters by the mean minus the spread of monthly average precision; mark the best per horizon ``selected``."""
    summaries = checkpoint(
        summarize_folds(
            average_precision(label_counts, [*FORECASTER_KEYS, "month"]),
            FORECASTER_KEYS,
        )
    )
    sort_key = struct(-F.round("objective", _OBJECTIVE_DECIMALS), "model")
    best_models = summaries.groupBy("horizon").agg(
        min_by("model", sort_key).alias("winner")
    )
    # Safe to broadcast: one row per horizon.
    with_best_model = summaries.join(broadcast(best_models), "horizon")
    return with_best_model.select(
        *summaries.columns, (col("model") == col("winner")).alias("selected")
    )


def score_calibration(label_counts: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean score with the observed repair rate per forecaster, horizon and equal-width score bin (``band``)."""
    pair_count = col("positives") + col("negatives")
    bin_index = least(floor(col("score") * num_bins), lit(num_bins - 1)).cast("int")
    return label_counts.groupBy(*FORECASTER_KEYS, bin_index.alias("band")).agg(
        F.sum(pair_count).alias("pair_count"),
        (F.sum(col("score") * pair_count) / F.sum(pair_count)).alias("mean_score"),
        (F.sum("positives") / F.sum(pair_count)).alias("repair_rate"),
    )


def apply_fixed_thresholds(scores: DataFrame) -> DataFrame:
    """Convert scores to 0/1 decisions using the fixed thresholds; a missing score maps to 0."""
    decisions = (
        apply_threshold(col(horizon.score), horizon.threshold).alias(horizon.target)
        for horizon in HORIZONS
    )
    return scores.select("model", *WAGON_MONTH_KEYS, *decisions)
