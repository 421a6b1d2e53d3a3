"""Array expressions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element in a higher-order function."""
    return transform(array(value), body)[0]


def count_sorted_at_most(
    sorted_array: Column, value: Column, max_length: int
) -> Column:
    """Count the elements of an ascending array that are less than or equal to ``value``, using binary search."""
    steps = lit([1 << bit for bit in range(max_length.bit_length(), -1, -1)])

    def binary_search(args: Column) -> Column:
        def advance(position: Column, step: Column) -> Column:
            can_advance = (
                try_element_at(args["ascending"], position + step) <= args["value"]
            )
            return when(can_advance, position + step).otherwise(position)

        return aggregate(steps, lit(0), advance)

    return let(
        struct(sorted_array.alias("ascending"), value.alias("value")), binary_search
    )
