"""Running totals and lag/lead values within groups of any size.

A plain window sends each group to one task. Here a skewed group is split into consecutive
slices that are windowed in parallel, and the values carried between slices (the running total,
the last preceding value, the first following value) are computed from one summary row per slice.
Without skewed groups this is a plain window and costs one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    from_json,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from axlecast.functions.arrays import count_sorted_at_most
from axlecast.operators.joins import join_null_safe
from axlecast.operators.lanes import KeyPartitioning, partition_local_keys
from axlecast.operators.skew import (
    SplitPoint,
    key_hash,
    estimate_key_distribution,
    repartition_by_keys,
)

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, nulls first.

    If ``lanes`` is set, the output keeps that partitioning. It only suits groups without split points (``cuts``).
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[SplitPoint, ...]
    estimated_rows: int = 0
    lanes: KeyPartitioning | None = None

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect skewed groups in ``rows``, which may be a cheaper proxy for the DataFrame to scan."""
        distribution = estimate_key_distribution(rows, keys, order)
        return cls(
            tuple(keys), tuple(order), tuple(distribution.cuts), distribution.rows
        )

    def scan(
        self,
        rows: DataFrame,
        *,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        earliest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add one window column per entry of the mappings.

        ``totals``: the running sum of a non-null expression, including the current row.
        ``previous`` and ``following``: the nearest non-null value strictly before or after the row.
        ``earliest``: the first non-null value in the group, if it is strictly before the row.
        """
        outputs = _ScanOutputs(
            totals or {}, previous or {}, following or {}, earliest or {}
        )
        if not self.cuts:
            return self._window(rows, self.keys, outputs)

        sliced = rows.withColumn(_SLICE_COLUMN, self._slice_number(rows))
        slice_keys = (*self.keys, _SLICE_COLUMN)
        # Safe to broadcast: at most two rows per split point, regardless of data size.
        carry_values = broadcast(self._carried_into_slices(sliced, outputs))
        return (
            join_null_safe(
                self._window(sliced, slice_keys, outputs),
                carry_values,
                slice_keys,
                "left",
            )
            .withColumns(outputs.with_carried())
            .select(*rows.columns, *outputs.inputs)
        )

    def _window(
        self, rows: DataFrame, partition_keys: Sequence[str], outputs: _ScanOutputs
    ) -> DataFrame:
        # Repartition first so that the derived input columns are not shuffled.
        shuffled = (
            self.lanes.deal(rows)
            if self.lanes
            else repartition_by_keys(rows, partition_keys, self.estimated_rows)
        )
        window = Window.partitionBy(
            *partition_local_keys(shuffled, partition_keys)
        ).orderBy(*self.order)
        return shuffled.withColumns(outputs.inputs).withColumns(outputs.over(window))

    def _is_oversized(self) -> Column:
        return key_hash(self.keys).isin(
            sorted({split_point.key_hash for split_point in self.cuts})
        )

    def _slice_number(self, rows: DataFrame) -> Column:
        """Return the number of split points at or before the row, or 0 in groups that aren't split."""
        columns = (*self.keys, *self.order)
        positions_json = (
            "[" + ",".join(split_point.position for split_point in self.cuts) + "]"
        )
        boundaries = from_json(
            lit(positions_json), ArrayType(rows.select(*columns).schema)
        )
        return when(
            self._is_oversized(),
            count_sorted_at_most(boundaries, struct(*columns), len(self.cuts)),
        ).otherwise(0)

    def _carried_into_slices(
        self, sliced: DataFrame, outputs: _ScanOutputs
    ) -> DataFrame:
        summaries = (
            sliced.where(self._is_oversized())
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*outputs.summaries(struct(*self.order)))
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_exprs = outputs.over(cross_slice_window, last_summed=-1)
        return summaries.select(
            *self.keys,
            _SLICE_COLUMN,
            *(
                value.alias(_carry_column_name(name))
                for name, value in carry_exprs.items()
            ),
        )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **outputs: Mapping[str, Column],
) -> DataFrame:
    """Detect skew and run ``OrderedGroups.scan``. The input should be cheap to read more than once."""
    return OrderedGroups.measure(rows, keys, order).scan(rows, **outputs)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return scan(rows, keys, order, totals={output_col: lit(1)})


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


@dataclass(frozen=True)
class _ScanOutputs:
    totals: Mapping[str, Column]
    previous: Mapping[str, Column]
    following: Mapping[str, Column]
    earliest: Mapping[str, Column]

    @property
    def inputs(self) -> dict[str, Column]:
        return {**self.totals, **self.previous, **self.following, **self.earliest}

    def over(
        self, window: WindowSpec, last_summed: int = Window.currentRow
    ) -> dict[str, Column]:
        """Build the window expressions, each reading its input from the column with the output's name.

        ``lag`` and ``lead`` share a single sort and run in linear time; a frame that extends to
        the end of the partition would be rescanned for every row.
        """
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, last_summed)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{name: F.sum(name).over(cumulative_window) for name in self.totals},
            **{
                name: expr(f"lag({name}) IGNORE NULLS").over(window)
                for name in self.previous
            },
            **{
                name: expr(f"lead({name}) IGNORE NULLS").over(window)
                for name in self.following
            },
            **{
                name: first(name, ignorenulls=True).over(preceding_window)
                for name in self.earliest
            },
        }

    def summaries(self, sort_key: Column) -> list[Column]:
        """Build the per-slice aggregates: sums, last non-null values and first non-null values."""

        def sort_key_if_not_null(value: Column) -> Column:
            return when(value.isNotNull(), sort_key)

        first_value_inputs = {**self.following, **self.earliest}
        return [
            *(F.sum(value).alias(name) for name, value in self.totals.items()),
            *(
                max_by(value, sort_key_if_not_null(value)).alias(name)
                for name, value in self.previous.items()
            ),
            *(
                min_by(value, sort_key_if_not_null(value)).alias(name)
                for name, value in first_value_inputs.items()
            ),
        ]

    def with_carried(self) -> dict[str, Column]:
        return {
            **{
                name: col(name) + coalesce(_carry_column_name(name), lit(0))
                for name in self.totals
            },
            **{
                name: coalesce(name, _carry_column_name(name))
                for name in (*self.previous, *self.following)
            },
            **{
                name: coalesce(_carry_column_name(name), name) for name in self.earliest
            },
        }
