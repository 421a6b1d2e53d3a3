"""Domain definitions shared by all jobs: the observation period, forecast horizons and feature names."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, sequence

SEED = 4242


@dataclass(frozen=True)
class Period:
    """The inclusive date range over which the fleet is observed."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    @property
    def eve(self) -> date:
        """The day before the period starts."""
        return self.start - timedelta(days=1)

    @property
    def morrow(self) -> date:
        """The day after the period ends."""
        return self.end + timedelta(days=1)

    @property
    def next_month(self) -> date:
        """The first day of the month after the period, which is the latest month that can be forecast."""
        return (self.end.replace(day=1) + timedelta(days=31)).replace(day=1)

    def contains(self, date_col: str) -> Column:
        return col(date_col).between(self.start, self.end)

    def months(self) -> Column:
        """Return an array with the first day of every month that overlaps the period."""
        return sequence(
            lit(self.start.replace(day=1)), lit(self.end), expr("INTERVAL 1 MONTH")
        )


DEFAULT_PERIOD = Period(date(2022, 8, 1), date(2023, 2, 28))


@dataclass(frozen=True)
class Horizon:
    """A forecast horizon with its target column, score column and default decision threshold."""

    name: str
    target: str
    score: str
    threshold: float


MONTH_HORIZON = Horizon(
    "month", target="target_month", score="p_month", threshold=0.701702
)
TEN_DAY_HORIZON = Horizon("day", target="target_day", score="p_day", threshold=0.655656)
HORIZONS = (MONTH_HORIZON, TEN_DAY_HORIZON)
TARGETS = tuple(horizon.target for horizon in HORIZONS)

# Feature columns, in the order the model expects.
USAGE_FEATURES = (
    "days_zero_speed",
    "days_speed_non_zero",
    "speed_day_max",
    "speed_day_min",
    "speed_day_avg",
    "speed_day_std",
    "distance_sum",
    "distance_day_min",
    "distance_day_max",
    "distance_day_avg",
    "distance_day_std",
    "max_ost_prob",
)
EVENT_FEATURES = (
    "plan_repair_count_month",
    "days_payload",
    "uniq_payload",
    "curr_repair_count",
)
SPECIFICATION_FEATURES = (
    "rod_id",
    "gruz",
    "cnsi_volumek",
    "tara",
    "cnsi_probeg_dr",
    "cnsi_probeg_kr",
    "ownertype",
)
WEAR_FEATURES = ("is_probeg", "ost_percent", "last_age", "age", "over_age")
FEATURES = USAGE_FEATURES + EVENT_FEATURES + SPECIFICATION_FEATURES + WEAR_FEATURES
