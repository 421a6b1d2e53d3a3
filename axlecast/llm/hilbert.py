"""Multidimensional Hilbert curve index as a column expression.

Follows Hamilton, "Compact Hilbert Indices" (2006). From the most to the least significant bit, the point's
bits select a subcube of the current cube, and the cube's orientation determines the subcube's visit order
and orientation. Both are read from a state transition table that is precomputed when the plan is built.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    getbit,
    lit,
    sequence,
    struct,
)

from axlecast.functions.arrays import let

MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the zero-based Hilbert index of a point whose integer coordinates have ``bits`` bits each."""
    dimensions = len(coordinates)
    if not 1 <= dimensions <= MAX_DIMENSIONS or not 1 <= dimensions * bits <= 62:
        raise ValueError(
            f"A curve needs 1 to {MAX_DIMENSIONS} dimensions and 1 to 62 bits in all"
        )
    num_corners = 1 << dimensions
    transitions = from_json(
        lit(json.dumps(list(_generate_state_transitions(dimensions)))),
        "array<struct<visit: int, orientation: int>>",
    )

    def compute_index(bindings: Column) -> Column:
        point = bindings["point"]

        def advance_state(state: Column, level: Column) -> Column:
            corner = sum(
                getbit(point[axis], level).cast("int") * (1 << axis)
                for axis in range(dimensions)
            )
            transition = bindings["moves"][state["orientation"] * num_corners + corner]
            return _curve_state(
                state["index"] * num_corners + transition["visit"],
                transition["orientation"],
            )

        levels = sequence(lit(bits - 1), lit(0))
        return aggregate(
            levels, _curve_state(lit(0).cast("long"), lit(0)), advance_state
        )["index"]

    return let(
        struct(array(*coordinates).alias("point"), transitions.alias("moves")),
        compute_index,
    )


def _curve_state(index: Column, orientation: Column) -> Column:
    return struct(index.alias("index"), orientation.alias("orientation"))


def _generate_state_transitions(dimensions: int) -> Iterator[dict[str, int]]:
    """Yield one transition per (orientation, corner) pair. An orientation is an entry corner and an exit axis."""
    corners = range(1 << dimensions)
    gray_codes = [visit_order ^ (visit_order >> 1) for visit_order in corners]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= dimensions
        return (corner << shift | corner >> (dimensions - shift)) % len(corners)

    for entry, axis, corner in product(corners, range(dimensions), corners):
        visit_order = gray_codes.index(rotate_left(corner ^ entry, -(axis + 1)))
        subcube_entry = gray_codes[(visit_order - 1) & ~1] if visit_order else 0
        last_odd = (visit_order - 1) | 1
        subcube_axis = (
            (last_odd ^ (last_odd + 1)).bit_length() - 1 if visit_order else 0
        )
        next_entry = entry ^ rotate_left(subcube_entry, axis + 1)
        next_axis = (axis + subcube_axis + 1) % dimensions
        yield {"visit": visit_order, "orientation": next_entry * dimensions + next_axis}
