"""Table size reduction: numeric range profiling, type downcasting and dictionary encoding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnan, lit, struct, when
from pyspark.sql.types import IntegralType, StringType

from axlecast.functions.checks import first_matching_condition
from axlecast.operators.joins import join_small_dimension
from axlecast.operators.ordered import with_row_number
from axlecast.scratch import checkpoint

_INTEGER_LIMITS = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
}
_INTEGER_TYPES = (*_INTEGER_LIMITS, "bigint")
_FLOAT_TYPES = ("float", "double")


def compute_numeric_ranges(df: DataFrame) -> DataFrame:
    """Profile integer and floating-point columns in a single pass, one row per column. NaN counts as missing."""

    def profile_column(name: str, dtype: str) -> Column:
        value = when(~isnan(name), col(name)) if dtype in _FLOAT_TYPES else col(name)
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("column_type"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("missing_count"),
            F.min(value).cast("double").alias("min_value"),
            F.max(value).cast("double").alias("max_value"),
        )

    profiles = [
        profile_column(name, dtype)
        for name, dtype in df.dtypes
        if dtype in _INTEGER_TYPES + _FLOAT_TYPES
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def infer_narrowest_types(df: DataFrame) -> DataFrame:
    """Return each numeric column's range and the narrowest type in its family whose limits strictly contain it."""

    def is_within_limits(limits: np.iinfo | np.finfo) -> Column:
        return (col("min_value") > float(limits.min)) & (
            col("max_value") < float(limits.max)
        )

    old_type = col("column_type")
    new_type = (
        when(col("min_value").isNull(), old_type)
        .when(
            old_type.isin(*_FLOAT_TYPES),
            first_matching_condition(
                {"float": is_within_limits(np.finfo(np.float32))}, "double"
            ),
        )
        .otherwise(
            first_matching_condition(
                {
                    dtype: is_within_limits(limits)
                    for dtype, limits in _INTEGER_LIMITS.items()
                },
                "bigint",
            )
        )
    )
    return compute_numeric_ranges(df).select(
        "column_name",
        old_type.alias("old_type"),
        new_type.alias("new_type"),
        "min_value",
        "max_value",
    )


def narrow(df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Downcast columns to the types returned by ``infer_narrowest_types``."""
    return df.withColumns(
        {
            row.column_name: col(row.column_name).cast(row.new_type)
            for row in types_df.collect()
        }
    )


def build_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to the distinct non-null values of integer and string columns, in ascending order.

    The result has ``column_name``, ``code`` and ``value`` (cast to string).
    """

    def build_entry(name: str) -> Column:
        dtype = df.schema[name].dataType
        if not isinstance(dtype, IntegralType | StringType):
            raise TypeError(
                f"{name} is {dtype.simpleString()}; only integers and text can be encoded"
            )
        numeric_sort_key = col(name) if isinstance(dtype, IntegralType) else lit(None)
        return struct(
            lit(name).alias("column_name"),
            numeric_sort_key.cast("bigint").alias("_number"),
            col(name).cast("string").alias("value"),
        )

    values_df = (
        df.select(inline(array(*map(build_entry, columns))))
        .where(col("value").isNotNull())
        .distinct()
    )
    numbered_df = with_row_number(
        checkpoint(values_df), ["column_name"], ["_number", "value"], "_place"
    )
    return numbered_df.select(
        "column_name", (col("_place") - 1).cast("int").alias("code"), "value"
    )


def encode(
    df: DataFrame, dictionary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each column with its dictionary-encoded ``<name>_code`` column, preserving nulls."""
    for name in columns:
        codes_df = dictionary_df.where(col("column_name") == name).select(
            col("value").try_cast(df.schema[name].dataType).alias(name),
            col("code").alias(f"{name}_code"),
        )
        df = join_small_dimension(df, codes_df, [name]).drop(name)
    return df
