"""Deterministic range partitioning, and running totals computed over the resulting partitions.

Spark's built-in range partitioner draws a new sample each time a plan runs. This module samples by hash,
so every rerun and every branch of a plan gets the same partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    from_json,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from axlecast.functions.arrays import count_sorted_at_most
from axlecast.operators.joins import join_null_safe
from axlecast.session import get_shuffle_partitions

SAMPLES_PER_RANGE = 32
MIN_RANGE_ROWS = 10_000

_RANGE_COLUMN = "_range"


def search_range_bounds(bounds: Sequence[str], columns: StructType) -> Column:
    """Count the ``bounds`` that are less than or equal to a row's sort key.

    ``bounds`` are JSON objects with the schema ``columns``, in ascending order.
    """
    parsed_bounds = from_json(lit(f"[{','.join(bounds)}]"), ArrayType(columns))
    return count_sorted_at_most(parsed_bounds, struct(*columns.names), len(bounds))


def range_partition_id(
    keys: DataFrame,
    order: Sequence[str],
    num_ranges: int,
    total: int,
    size: Column | int = 1,
) -> Column:
    """Return a row's zero-based partition id, splitting the sorted ``keys`` into about equal shares of ``total`` size."""
    stride = max(total // (num_ranges * SAMPLES_PER_RANGE), 1)
    sampled_df = keys.where(pmod(xxhash64(*order), lit(stride)) < size)
    sorted_keys = sort_array(collect_set(struct(*order)))
    sample = sampled_df.select(
        transform(sorted_keys, lambda key: to_json(key))
    ).first()[0]
    bounds = (
        [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
        if sample
        else []
    )
    return search_range_bounds(bounds, keys.select(*order).schema)


def add_running_totals(
    rows: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, Column],
    *,
    by: Sequence[str] = (),
    keys: DataFrame | None = None,
    size: Column | int = 1,
) -> DataFrame:
    """Add an inclusive running sum for each of ``totals``, ordered by ``by`` and ``order`` with nulls first.

    Sums reset for each ``by`` group. Groups of any size are spread over range partitions, which are balanced
    by row ``size`` and summed in parallel. ``rows`` is shuffled once and scanned several times, unless ``keys``
    provides the same rows projected to the columns needed for sorting and summing.
    """
    keys = rows if keys is None else keys
    row_count, total_size = keys.select(count("*"), F.sum(lit(size))).first()
    num_ranges = min(
        get_shuffle_partitions(rows.sparkSession), row_count // MIN_RANGE_ROWS + 1
    )
    range_id = range_partition_id(
        keys, [*by, *order], num_ranges, total_size or 0, size
    )

    subtotals_df = keys.groupBy(range_id.alias(_RANGE_COLUMN), *by).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only groups that span a partition boundary need an offset, so there are fewer offset rows than partitions.
    offsets_df = subtotals_df.select(
        _RANGE_COLUMN,
        *by,
        *(
            F.sum(name).over(preceding_ranges).alias(f"_carried_{name}")
            for name in totals
        ),
    ).dropna(how="all", subset=[f"_carried_{name}" for name in totals])

    running_window = (
        Window.partitionBy(_RANGE_COLUMN, *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals_df = (
        rows.withColumn(_RANGE_COLUMN, range_id)
        .repartitionById(num_ranges, _RANGE_COLUMN)
        .withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )
    )
    return join_null_safe(
        local_totals_df, broadcast(offsets_df), [_RANGE_COLUMN, *by], "left"
    ).select(
        *rows.columns,
        *(
            (col(name) + coalesce(f"_carried_{name}", lit(0))).alias(name)
            for name in totals
        ),
    )
