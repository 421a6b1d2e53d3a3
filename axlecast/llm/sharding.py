"""Shard a corpus along a Hilbert curve over its metadata columns.

Rows that are adjacent on the curve are close in every dimension, so each shard covers a narrow range of each one.
A filter on any dimension can then skip most files using their Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    from_json,
    grouping,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from axlecast.llm.common.columns import (
    PACKED_COLUMN,
    string_or_empty,
    pack_columns,
    unpack_columns,
)
from axlecast.llm.common.ranges import search_range_bounds, add_running_totals
from axlecast.llm.hilbert import hilbert_index
from axlecast.scratch import materialize, workspace

ID_BYTES = 8
# Approximate per-row overhead in a sort, excluding the text.
ROW_BYTES = 200


def stored_size_bytes() -> Column:
    """Return the size in bytes of a document's text and id."""
    return octet_length(string_or_empty("text")).cast("long") + ID_BYTES


def text_checksum() -> Column:
    return crc32(string_or_empty("text").cast("binary"))


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    *,
    bits: int = 8,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``docs`` in Hilbert curve order with ``curve_index``, ``shard`` and ``slot`` columns.

    ``shard`` and ``slot`` are consecutive from 0. Each dimension can be any sortable type and is quantized to
    ``bits`` bits using exact quantiles. When balanced by ``rows``, shard row counts differ by at most one. When
    balanced by ``bytes``, each shard is within one document of an equal share. In both modes a shard is empty only
    if there are too few documents. A skewed cell is split across shards, and a large shard across tasks.

    Nulls sort first in each dimension, and null text counts as zero bytes. Ties within a cell are broken by text
    checksum and then by ``doc_id``, so identical texts in a cell are adjacent. Duplicate rows each get their own
    slot, and empty input gives an empty result. ``keep`` lists the input columns to retain (default: all). The added
    columns overwrite input columns with the same names.
    """
    axes = {f"axis_{i}": col(name) for i, name in enumerate(dimensions)}
    weight = {"rows": lit(1), "bytes": stored_size_bytes()}[balance]
    packed = pack_columns(
        docs,
        keep,
        doc_id=col("doc_id"),
        checksum=text_checksum(),
        size=stored_size_bytes(),
        weight=weight,
        **axes,
    )
    keys = materialize(packed.drop(PACKED_COLUMN))
    row_count, total_weight = keys.select(
        count("*"), coalesce(F.sum("weight"), lit(1))
    ).first()
    quantized_axes = _quantize_by_rank(keys, list(axes), row_count, bits)

    def add_curve_index(df: DataFrame) -> DataFrame:
        return df.withColumns(quantized_axes).withColumn(
            "curve_index", hilbert_index([col(axis) for axis in axes], bits)
        )

    def add_shard_id(df: DataFrame) -> DataFrame:
        running_totals = {"place": lit(1), "weight_so_far": col("weight")}
        sort_cols = ["curve_index", "checksum", "doc_id"]
        ordered = add_running_totals(
            add_curve_index(df),
            sort_cols,
            running_totals,
            keys=add_curve_index(keys),
            size=col("size") + ROW_BYTES,
        )
        shard_id = expr(
            f"cast(weight_so_far - weight AS decimal(20)) * {num_shards} DIV {total_weight}"
        )
        return ordered.withColumn("shard", shard_id.cast("int"))

    if balance == "rows":
        sharded = add_shard_id(packed).withColumn(
            "first_place",
            expr(f"(shard * {row_count}L + {num_shards - 1}) DIV {num_shards} + 1"),
        )
    else:
        shard_starts = (
            add_shard_id(keys).groupBy("shard").agg(F.min("place").alias("first_place"))
        )
        sharded = add_shard_id(packed).join(broadcast(shard_starts), "shard")
    return unpack_columns(
        sharded.withColumn("slot", col("place") - col("first_place")),
        ["curve_index", "shard", "slot"],
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` partitioned by shard. Each file holds a contiguous range of the curve."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``documents`` count and the ``min`` and ``max`` of each dimension, for data skipping."""
    bounds = (
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(count("*").alias("documents"), *bounds)


def _quantize_by_rank(
    keys: DataFrame, axes: Sequence[str], row_count: int, bits: int
) -> dict[str, Column]:
    """Return an expression per axis that maps a value to its cell: its mid-rank quantile, scaled to ``bits`` bits."""
    with workspace(keys.sparkSession) as work:
        value_counts = work.store(
            keys.groupingSets([[axis] for axis in axes], *axes).agg(
                coalesce(*(when(grouping(axis) == 0, axis) for axis in axes)).alias(
                    "axis"
                ),
                count("*").alias("rows"),
            )
        )
        ranked = add_running_totals(
            value_counts, axes, {"rows_so_far": col("rows")}, by=["axis"]
        )
        cell = floor(
            (col("rows_so_far") - col("rows") / 2) / max(row_count, 1) * 2**bits
        )
        lower_bound = to_json(F.min(struct(*axes))).alias("lowest")
        bounds = sorted(
            ranked.groupBy("axis", cell.alias("cell")).agg(lower_bound).collect()
        )

    def quantize_axis(axis: str) -> Column:
        axis_bounds = [bound for bound in bounds if bound.axis == axis]
        cell_ids = from_json(
            lit(str([0, *(bound.cell for bound in axis_bounds)])), "array<long>"
        )
        return cell_ids[
            search_range_bounds(
                [bound.lowest for bound in axis_bounds], keys.select(axis).schema
            )
        ]

    return {axis: quantize_axis(axis) for axis in axes}
