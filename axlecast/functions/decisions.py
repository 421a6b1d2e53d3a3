"""Expressions for thresholding scores into binary decisions, and the grid of candidate thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnan, rint, when

GRID_SIZE = 1_000
_GRID_STEP = 1 / (GRID_SIZE - 1)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def apply_threshold(score: Column, threshold: Column | float) -> Column:
    """Return 1 if the score is strictly above the threshold. NaN returns 0, though Spark orders it above all numbers."""
    return to_flag(~isnan(score) & (score > threshold))


def grid_threshold(index: Column) -> Column:
    return index * _GRID_STEP


def count_thresholds_below(score: Column) -> Column:
    """Count the grid thresholds strictly below a score in [0, 1].

    The score is compared with the exact double value of the nearest threshold, so rounding cannot misclassify it.
    """
    nearest_index = rint(score * (GRID_SIZE - 1)).cast("int")
    return nearest_index + to_flag(grid_threshold(nearest_index) < score)
