"""Fact-to-dimension joins that handle key skew in the fact table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from axlecast.operators.sieve import bloom_prefilter
from axlecast.operators.skew import find_split_points, key_hash
from axlecast.scratch import Workspace

MAX_BROADCAST_BYTES = 32 * 1024**2

_SALT_COLUMN = "_salt"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    right_key_names = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), conditions, how).drop(
        *right_key_names.values()
    )


def estimate_salt_count(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key of ``rows``, or None if no key needs salting."""
    splits_per_key = Counter(
        split_point.key_hash for split_point in find_split_points(rows, keys)
    )
    if not splits_per_key:
        return None
    typed_keys = [col(key).cast(rows.schema[key].dataType) for key in keys]
    hot_key_splits = map_from_arrays(
        lit(list(splits_per_key)).cast("array<bigint>"),
        lit(list(splits_per_key.values())),
    )
    return when(
        key_hash(typed_keys).isin(list(splits_per_key)),
        hot_key_splits[key_hash(typed_keys)] + 1,
    ).otherwise(1)


def salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    how: str,
    salt_count: Column | None,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join with each hot key's fact rows spread over ``salt_count`` buckets and its dimension rows replicated to each.

    ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    join_fn = join_null_safe if null_safe else DataFrame.join
    if salt_count is None:
        return join_fn(fact_df, dimension_df, list(on), how)
    # The salt depends on row content and partition ID but not row position, so it is deterministic across task
    # retries, and only exact duplicates from the same input partition are forced into the same bucket.
    salted_df = fact_df.withColumn(
        _SALT_COLUMN,
        pmod(xxhash64(spark_partition_id(), *fact_df.columns), salt_count).cast("int"),
    )
    replicated_df = dimension_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))
    )
    return join_fn(salted_df, replicated_df, [*on, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join facts to a dimension of any size with few rows per key, sampling the facts to detect and salt hot keys."""
    return salted_join(
        fact_df,
        dimension_df,
        on,
        how,
        estimate_salt_count(fact_df, on),
        null_safe=null_safe,
    )


class SizedDimension(NamedTuple):
    """A typically small dimension table and its measured size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def measure(cls, rows: DataFrame) -> SizedDimension:
        """Measure the size in a separate pass. Use this when ``rows`` is cheap to recompute."""
        return cls(rows, rows.select(_total_size_bytes()).first()[0])

    @classmethod
    def store(cls, rows: DataFrame, workspace: Workspace) -> SizedDimension:
        """Materialize ``rows`` once, measuring the size during the write."""
        observation = Observation()
        stored_df = workspace.store(rows.observe(observation, _total_size_bytes()))
        return cls(stored_df, observation.get["size"])

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= MAX_BROADCAST_BYTES

    def join_to(
        self,
        fact_df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        *,
        null_safe: bool = False,
    ) -> DataFrame:
        """Broadcast if the dimension fits, else use ``join_dimension``, prefiltering inner and semi joins to cut shuffle."""
        if self.fits_broadcast:
            return salted_join(
                fact_df, broadcast(self.rows), on, how, None, null_safe=null_safe
            )
        if how in ("inner", "left_semi"):
            fact_df = bloom_prefilter(fact_df, self.rows, on)
        return join_dimension(fact_df, self.rows, on, how, null_safe=null_safe)


def join_small_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Like ``join_dimension``, but measure the typically small dimension first and broadcast it if it fits."""
    return SizedDimension.measure(dimension_df).join_to(
        fact_df, on, how, null_safe=null_safe
    )


def _total_size_bytes() -> Column:
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0)).alias("size")
