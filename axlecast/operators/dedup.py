"""Deduplication using partial aggregation, which reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the full row with the highest ``order_col`` per key, including nulls, plus any ``extra_aggs``.

    ``order_col`` must be non-null and unique within a key.
    """
    latest_values = [
        max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values, *extra_aggs)
