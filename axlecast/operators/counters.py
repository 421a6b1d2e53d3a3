"""Gap filling that turns sparse readings of a decreasing counter into a complete daily series.

Readings, facts and one opening row per entity are unioned into a timeline that is sorted once.
Missing days are generated after that shuffle, so there are no joins at daily grain.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from axlecast.domain import Period
from axlecast.functions.checks import first_matching_condition, truncate_to_month
from axlecast.functions.mileage import counter_decrease
from axlecast.operators.joins import union_all
from axlecast.operators.lanes import partition_local_keys
from axlecast.operators.ordered import OrderedGroups


class DailySeries(NamedTuple):
    entries: DataFrame
    timelines: OrderedGroups

    def scan(self, **outputs: dict[str, Column]) -> DataFrame:
        """Return the entries with running columns added by ``OrderedGroups.scan``."""
        return self.timelines.scan(self.entries, **outputs)


@dataclass(frozen=True)
class DecreasingCounter:
    """Column names for a counter's readings and its derived ``usage``.

    ``order`` must be non-null and sorts readings within a day. If ``sees_later_months`` is false, gaps are filled
    only from data available by the end of their month.
    """

    entity: str
    day: str
    order: str
    value: str
    usage: str
    sees_later_months: bool = True

    def timelines(self, readings: DataFrame) -> OrderedGroups:
        """Group readings by entity in time order. Reusable for any data that adds at most a few rows per day."""
        return OrderedGroups.measure(readings, [self.entity], [self.day, self.order])

    def fill_days(
        self,
        readings: DataFrame,
        entities: DataFrame,
        period: Period,
        day_facts: DataFrame | None = None,
        timelines: OrderedGroups | None = None,
    ) -> DailySeries:
        """Return one entry per reading, plus one for each day of the period on which an entity has no reading.

        ``readings`` must fall within the period. ``entities`` has one row per entity in ``readings`` and
        per additional entity to report on. In addition to the four reading columns, each entry has:

        - ``origin``: the source of its value. In order of precedence: the entry's own ``reading``,
          the ``next`` known value (backfill), the ``previous`` known value (forward fill) or ``none``.
        - the usage column: the decrease in value since the previous entry, or 0 if it did not decrease.
        - ``closes_day``: whether it is the last entry of the day.
        - the remaining columns of ``entities`` and of ``day_facts``, which has at most one row per
          entity and day of the period.

        ``timelines`` is computed from the readings if not provided.
        """
        timelines = timelines or self.timelines(readings)
        timeline_df = self._timeline(timelines, readings, entities, period, day_facts)
        day = col(self.day)
        value = col(self.value)
        offset = col("_offset")

        can_backfill = (
            lit(True)
            if self.sees_later_months
            else date_add(day, offset) >= col("_next_month")
        )
        value_sources = {
            "reading": when(offset == 0, value),
            "next": when(can_backfill, col("_next_known")),
            "previous": coalesce(value, "_last_known"),
        }
        filled_value = coalesce(*value_sources.values())
        # A backfilled entry already holds the next entry's value, so a decrease can only follow a known reading.
        follows_known_reading = (offset == 0) & (day <= col("_fresh_until"))
        previous_reading = when(offset == 1, value).when(
            follows_known_reading, col("_last_known")
        )

        opening = coalesce("_opening", "_last_opening")
        facts = coalesce("_facts", "_last_facts")
        has_facts = (offset == 0) & (facts[self.day] == day)
        entries_df = self._spread_over_days(timeline_df, period).select(
            *partition_local_keys(timeline_df, [self.entity]),
            date_add(day, offset).alias(self.day),
            when(offset == 0, col(self.order)).alias(self.order),
            filled_value.alias(self.value),
            first_matching_condition(
                {name: source.isNotNull() for name, source in value_sources.items()},
                "none",
            ).alias("origin"),
            counter_decrease(previous_reading, filled_value).alias(self.usage),
            (col("_span") > 0).alias("closes_day"),
            *(opening[name].alias(name) for name in self._fact_names(entities)),
            *(
                when(has_facts, facts[name]).alias(name)
                for name in self._fact_names(day_facts)
            ),
        )
        return DailySeries(entries_df.where(day >= period.start), timelines)

    def _fact_names(self, df: DataFrame | None) -> list[str]:
        return (
            []
            if df is None
            else [name for name in df.columns if name not in (self.entity, self.day)]
        )

    def _timeline(
        self,
        timelines: OrderedGroups,
        readings: DataFrame,
        entities: DataFrame,
        period: Period,
        day_facts: DataFrame | None,
    ) -> DataFrame:
        """Union all rows and add previous and next values. Facts have a null ``order``, so they sort first in a day.

        Each entity's opening row is dated the day before the period and is treated as a reading with a null value.
        ``_fresh_until`` is the day after the last reading, or the day before the period if that reading is null.
        """
        day = col(self.day)
        value = col(self.value)
        opening_day = lit(period.eve).alias(self.day)
        input_dfs = [
            readings.select(self.entity, self.day, self.order, self.value),
            entities.select(
                self.entity,
                opening_day,
                struct(opening_day, *self._fact_names(entities)).alias("_opening"),
            ),
        ]
        fresh_until = when(value.isNotNull(), date_add(day, 1)).otherwise(
            lit(period.eve)
        )
        previous = {
            "_last_known": value,
            "_fresh_until": when(
                col(self.order).isNotNull() | (day == period.eve), fresh_until
            ),
            "_last_opening": col("_opening"),
        }
        if day_facts is not None:
            facts = struct(day, *self._fact_names(day_facts))
            input_dfs.append(
                day_facts.select(self.entity, self.day, facts.alias("_facts"))
            )
            previous["_last_facts"] = col("_facts")
        following = {"_next_known": value, "_next_day": day}
        if not self.sees_later_months:
            following["_next_month"] = when(
                value.isNotNull(), truncate_to_month(self.day)
            )
        return timelines.scan(
            union_all(input_dfs), previous=previous, following=following
        )

    def _spread_over_days(self, timeline_df: DataFrame, period: Period) -> DataFrame:
        """Explode each day's last row over the missing days before the next row, indexed by ``_offset``.

        Fact rows are kept only on days without readings, and only for entities that have an opening row.
        """
        day, span = col(self.day), col("_span")
        has_opening_row = (day == period.eve) | col("_fresh_until").isNotNull()
        return (
            timeline_df.withColumn(
                "_span", datediff(coalesce("_next_day", lit(period.morrow)), day)
            )
            .where(has_opening_row & (col(self.order).isNotNull() | (span > 0)))
            .withColumn(
                "_offset", explode(sequence(lit(0), greatest(span - 1, lit(0))))
            )
        )
