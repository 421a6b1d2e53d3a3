"""Skew detection: finding hot keys that have too many rows for one task.

The estimates come from a sample and only affect partitioning, never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    min_by,
    rand,
    struct,
    to_json,
    xxhash64,
)

from axlecast.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.axlecast.minSliceRows"
MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 8
# With fewer slices than this, processing all rows in one task is faster than splitting them.
MIN_SLICES = 10
# Above this limit, the slice count grows only as fast as the shuffle partition count.
MANY_SLICES = 8_192
SAMPLES_PER_SLICE = 32
# Target rows per task. Spark sizes partitions by compressed size alone, but rows are many times larger in memory.
TASK_ROWS = 500_000


class SplitPoint(NamedTuple):
    """A boundary at which a hot key's rows can be split."""

    key_hash: int
    position: str


class KeyDistribution(NamedTuple):
    """The estimated row count and the split points of hot keys."""

    rows: int
    cuts: list[SplitPoint]


def key_hash(keys: Sequence[str | Column]) -> Column:
    return xxhash64(*keys)


def find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> list[SplitPoint]:
    """Return split points that divide each hot key into ranges of at most about two slices' worth of rows.

    A slice is a fraction of the average shuffle partition. Keys smaller than a slice are not split,
    so evenly distributed data gives an empty list. Split points are sorted by keys and order,
    hold those columns as JSON in ``position``, and are fewer than the slices.
    """
    return estimate_key_distribution(rows, keys, order).cuts


def estimate_key_distribution(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> KeyDistribution:
    """Estimate the row count and the split points (see ``find_split_points``) from a single sample."""
    spark = rows.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    max_slices = max(
        min(SLICES_PER_PARTITION * num_partitions, MANY_SLICES), num_partitions
    )
    fraction = min(SAMPLES_PER_SLICE / min_slice_rows, 1.0)

    # One scan gives both a bounded sample (one row per random bucket) and a row count estimate.
    num_buckets = max_slices * SAMPLES_PER_SLICE
    sample = (
        rows.select(*keys, *order)
        .sample(fraction, seed=0)
        .select(
            struct(*keys, *order).alias("row"), (rand(1) * num_buckets).alias("draw")
        )
        .groupBy(floor("draw"))
        .agg(min_by("row", "draw").alias("row"), count("*").alias("sampled"))
        # The limit drops no rows. It lets Spark sort the buckets without another pass over the input.
        .orderBy("row")
        .limit(num_buckets)
        .select(key_hash([col("row")[key] for key in keys]), to_json("row"), "sampled")
        .collect()
    )
    row_count = int(sum(bucket.sampled for bucket in sample) / fraction)
    full_slices = row_count // min_slice_rows
    if full_slices < MIN_SLICES:
        return KeyDistribution(row_count, [])

    stride = max(len(sample) // min(full_slices, max_slices), 1)
    candidates = [
        SplitPoint(hashed_key, position) for hashed_key, position, _ in sample[::stride]
    ]
    return KeyDistribution(
        row_count,
        [
            point
            for previous, point in pairwise(candidates)
            if point.key_hash == previous.key_hash
        ],
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by ``keys``. Once every core has ``TASK_ROWS`` rows, add partitions instead of growing them."""
    spark = rows.sparkSession
    num_tasks = ceil(estimated_rows / TASK_ROWS)
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return rows.repartition(*keys)
    return rows.repartition(max(num_tasks, get_shuffle_partitions(spark)), *keys)


def repartition_if_unskewed(
    rows: DataFrame, keys: Sequence[str], *, small_tasks: bool = True
) -> DataFrame:
    """Repartition by ``keys`` if none is hot, so that later steps on these or finer keys need no further shuffle.

    With a hot key the input is returned unchanged, and map-side aggregation shrinks it before each later shuffle.
    With ``small_tasks=False`` the session's partition count is used, so the result is co-partitioned with other tables.
    """
    distribution = estimate_key_distribution(rows, keys)
    return (
        rows
        if distribution.cuts
        else repartition_by_keys(rows, keys, distribution.rows if small_tasks else 0)
    )
