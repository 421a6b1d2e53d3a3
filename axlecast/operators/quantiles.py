"""Exact medians and quantile buckets, without processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from axlecast.operators.joins import join_small_dimension
from axlecast.operators.ordered import with_row_number, scan
from axlecast.scratch import checkpoint


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of a non-null column per group, averaging the middle two values for an even count."""
    value_counts = checkpoint(
        df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    cumulative = scan(
        value_counts, keys, [value_col], totals={"_reached": col("_copies")}
    )

    def min_value_where(condition: Column) -> Column:
        return F.min(when(condition, col(value_col)))

    doubled_rank = 2 * col("_reached")
    group_size = col("_size")
    median = (
        min_value_where(doubled_rank >= group_size)
        + min_value_where(doubled_rank > group_size)
    ) / 2
    return (
        join_small_dimension(cumulative, group_sizes, keys, "inner", null_safe=True)
        .groupBy(*keys)
        .agg(median.alias("median"))
    )


def with_quantile_bucket(
    df: DataFrame, order: Sequence[str], num_buckets: int, output_col: str
) -> DataFrame:
    """Sort all n rows and assign the k-th (0-based) to bucket 1 + floor(``num_buckets`` * k / n)."""
    single_group = checkpoint(df.withColumn("_group", lit(0)))
    bucket = expr(
        f"1 + ({num_buckets} * (_place - 1)) div {max(single_group.count(), 1)}L"
    ).cast("int")
    return with_row_number(single_group, ["_group"], order, "_place").select(
        *df.columns, bucket.alias(output_col)
    )
