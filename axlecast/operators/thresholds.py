"""Decision threshold selection on a uniform grid, in one pass over label counts with scores from 0 to 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lead,
    max_by,
    sequence,
    struct,
    when,
)

from axlecast.functions.decisions import (
    GRID_SIZE,
    grid_threshold,
    count_thresholds_below,
)
from axlecast.functions.ratios import classification_metrics, f1_from_counts
from axlecast.operators.ranking import merge_label_counts


def threshold_sweep(label_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute classification metrics per group and grid threshold, predicting 1 for scores strictly above it.

    Scores are aggregated into the bins between thresholds before the shuffle, so from there on a group
    is at most as large as the grid.
    """
    histogram = merge_label_counts(
        label_counts, [*keys, count_thresholds_below(col("score")).alias("_bin")]
    )
    group_window = Window.partitionBy(*keys)
    desc_window = group_window.orderBy(desc("_bin"))
    # Each bin covers the thresholds from its upper edge to the next non-empty bin; the lowest also covers all below.
    bin_ranges = histogram.withColumns(
        {
            "_tp": F.sum("positives").over(desc_window),
            "_fp": F.sum("negatives").over(desc_window),
            "_all_positives": F.sum("positives").over(group_window),
            "_first": when(lead("_bin").over(desc_window).isNull(), 0).otherwise(
                col("_bin")
            ),
            "_end": lag("_bin", default=GRID_SIZE).over(desc_window),
        }
    )
    grid_index = col("grid_index")
    is_above_threshold = grid_index < col("_bin")
    tp = when(is_above_threshold, col("_tp")).otherwise(col("_tp") - col("positives"))
    fp = when(is_above_threshold, col("_fp")).otherwise(col("_fp") - col("negatives"))
    return (
        bin_ranges.withColumn(
            "grid_index", explode(sequence("_first", col("_end") - 1))
        )
        .select(
            *keys,
            grid_index,
            grid_threshold(grid_index).alias("threshold"),
            tp.alias("tp"),
            fp.alias("fp"),
            (col("_all_positives") - tp).alias("fn"),
        )
        .withColumns(classification_metrics())
    )


def best_thresholds(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sweep rows with their group's highest F1, flagging the lowest such threshold as ``chosen``."""
    group_window = Window.partitionBy(*keys)
    return (
        sweep.withColumn("_best", F.max("f1_score").over(group_window))
        .where(col("f1_score") == col("_best"))
        .select(
            *sweep.columns,
            (col("grid_index") == F.min("grid_index").over(group_window)).alias(
                "chosen"
            ),
        )
    )


def backtest_thresholds(
    label_counts: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """For each period after a group's first, select the ``threshold`` with the best F1 over all earlier periods.

    ``f1_score`` is that threshold's F1 in the current period, and ``best_f1`` is the best of any threshold in it.
    """
    history_window = (
        Window.partitionBy(*keys, "grid_index")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_counts = {
        f"_past_{name}": F.sum(name).over(history_window) for name in ("tp", "fp", "fn")
    }
    ranking_key = struct(f1_from_counts(*map(col, past_counts)), -col("grid_index"))
    return (
        threshold_sweep(label_counts, [*keys, period_col])
        .withColumns(past_counts)
        .where(col("_past_tp").isNotNull())
        .groupBy(*keys, period_col)
        .agg(
            max_by("threshold", ranking_key).alias("threshold"),
            max_by("f1_score", ranking_key).alias("f1_score"),
            F.max("f1_score").alias("best_f1"),
        )
    )
