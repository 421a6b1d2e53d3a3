"""Ranking metrics for binary classifier scores.

The operators here and in ``thresholds`` and ``confusion`` take label counts (``tallies``): rows with a
``score`` and the numbers of ``positives`` and ``negatives`` with that score. Duplicate examples are thus
counted, never exploded, and any other columns can serve as grouping ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    desc,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sort_array,
    stddev_pop,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from axlecast.functions.ratios import f1_from_counts, ratio_or_zero
from axlecast.operators.joins import SizedDimension, join_small_dimension
from axlecast.operators.ordered import scan
from axlecast.scratch import Workspace, checkpoint

SUMMARY_BINS = 8_192
_UNIFORM_STEPS = 2**53


def to_label_counts(
    df: DataFrame, score_col: str, label_col: str = "label"
) -> DataFrame:
    """Convert examples with a 0/1 label to label counts, one row per example."""
    positive = col(label_col).cast("bigint")
    return df.withColumns(
        {"score": col(score_col), "positives": positive, "negatives": 1 - positive}
    )


def merge_label_counts(
    tallies: DataFrame, group_by: Sequence[str | Column]
) -> DataFrame:
    return tallies.groupBy(*group_by).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )


def cumulative_counts_by_score(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct score, with ``tp`` and ``fp``: the positives and negatives at or above it."""
    counts_by_score = checkpoint(
        merge_label_counts(tallies, [*keys, "score"])
    ).withColumn("_descent", -col("score"))
    cumulative = scan(
        counts_by_score,
        keys,
        ["_descent"],
        totals={"tp": col("positives"), "fp": col("negatives")},
    )
    return cumulative.drop("_descent")


def _ranking_aggregates() -> list[Column]:
    precision = col("tp") / (col("tp") + col("fp"))
    return [
        F.sum(col("positives") + col("negatives")).alias("examples"),
        F.sum("positives").alias("positives"),
        ratio_or_zero(F.sum(col("positives") * precision), F.sum("positives")).alias(
            "average_precision"
        ),
    ]


def average_precision(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``examples``, ``positives`` and the exact ``average_precision`` per group.

    Average precision is the mean of the precision at each positive, in descending score order. Tied scores
    share one threshold and there is no interpolation. It is 0 for a group without positives.
    """
    return average_precision_from_cumulative(
        cumulative_counts_by_score(tallies, keys), keys
    )


def average_precision_from_cumulative(
    cumulative: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``average_precision`` from label counts that already have cumulative ``tp`` and ``fp``."""
    return cumulative.groupBy(*keys).agg(*_ranking_aggregates())


def compute_ranking_metrics(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``average_precision``, the ``best_f1`` of any threshold and the highest ``best_score`` that reaches it."""
    cumulative = checkpoint(cumulative_counts_by_score(tallies, keys))
    totals = cumulative.groupBy(*keys).agg(F.max("tp").alias("_all_positives"))
    f1_score = f1_from_counts(col("tp"), col("fp"), col("_all_positives") - col("tp"))
    return (
        join_small_dimension(cumulative, totals, keys, "inner", null_safe=True)
        .groupBy(*keys)
        .agg(
            *_ranking_aggregates(),
            F.max(f1_score).alias("best_f1"),
            max_by("score", struct(f1_score, "score")).alias("best_score"),
        )
    )


def approx_average_precision(
    tallies: DataFrame,
    keys: Sequence[str],
    bins: int = SUMMARY_BINS,
    *,
    positives: DataFrame | None = None,
) -> DataFrame:
    """Approximate ``average_precision`` from about ``bins`` histogram bins per group, without sorting or shuffling scores.

    Bin edges are the scores of randomly sampled positives, so for any score distribution a bin holds
    about 1 / ``bins`` of the positives. Only their order within a bin is lost, and the error is of the
    order of log(``bins``) / ``bins``. Sampling hashes whole rows, so input rows should be distinct.
    Only the edges are materialized. Pass ``positives`` if it is a cheaper source of the rows that have positives.
    """
    sample_source = tallies if positives is None else positives
    edges = _sample_bin_edges(
        sample_source.withColumn("_draw", xxhash64(*sample_source.columns)), keys, bins
    )
    binned = SizedDimension.store(
        edges, Workspace.lasting(tallies.sparkSession)
    ).join_to(tallies, keys, null_safe=True)
    # Unroll the binary search into projections so it stays in codegen, which doesn't copy the edges per row.
    binned = binned.withColumn("_bin", lit(0))
    for bit in reversed(range(bins.bit_length())):
        candidate_bin = col("_bin") + (1 << bit)
        reaches_edge = try_element_at("_edges", candidate_bin) <= col("score")
        binned = binned.withColumn(
            "_bin", when(reaches_edge, candidate_bin).otherwise(col("_bin"))
        )

    desc_window = Window.partitionBy(*keys).orderBy(desc("_bin"))
    histogram = merge_label_counts(binned, [*keys, "_bin"])
    cumulative = histogram.withColumns(
        {
            "tp": F.sum("positives").over(desc_window),
            "fp": F.sum("negatives").over(desc_window),
        }
    )
    return cumulative.groupBy(*keys).agg(*_ranking_aggregates())


def _sample_bin_edges(tallies: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Hash the rows into ``bins`` buckets and sample one score from each, weighted by the row's positives."""
    uniform = (pmod("_draw", lit(_UNIFORM_STEPS)) + 1) / _UNIFORM_STEPS
    return (
        tallies.where(col("positives") > 0)
        .groupBy(*keys, pmod(F.hash("_draw"), lit(bins)))
        .agg(min_by("score", -log(uniform) / col("positives")).alias("_edge"))
        .groupBy(*keys)
        .agg(sort_array(collect_set("_edge")).alias("_edges"))
    )


def summarize_folds(
    fold_scores: DataFrame, keys: Sequence[str], score_col: str = "average_precision"
) -> DataFrame:
    """Compute the number of ``folds``, the score's mean and stddev, and the tuning ``objective``: mean minus stddev."""
    return (
        fold_scores.groupBy(*keys)
        .agg(
            count("*").alias("folds"),
            avg(score_col).alias("mean_ap"),
            stddev_pop(score_col).alias("std_ap"),
        )
        .withColumn("objective", col("mean_ap") - col("std_ap"))
    )
