"""Binary classification metrics computed from confusion matrix count columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute F1 with a single division of integer counts, so equal fractions yield identical doubles and tie."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def classification_metrics() -> dict[str, Column]:
    """Return ``precision``, ``recall`` and ``f1_score`` expressions over the ``tp``, ``fp`` and ``fn`` columns."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": f1_from_counts(tp, fp, fn),
    }


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum a count column over the rows that match a condition, returning 0 if none match."""
    return F.sum(when(condition, col(count_col)).otherwise(0))
