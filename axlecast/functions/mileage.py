"""Column expressions for the mileage counter and wagon age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, when

UNLIMITED_MILEAGE = 1_000_000.0
HOURS_PER_DAY = 24
DAYS_PER_YEAR = 365


def counter_decrease(previous: Column, current: Column) -> Column:
    """Return the distance traveled between two counter readings, or 0 if the counter increased or either is null."""
    return when(previous > current, previous - current).otherwise(0.0)


def mean_daily_speed(daily_distance: Column) -> Column:
    """Return the mean speed over a full day, in km/h."""
    return daily_distance / HOURS_PER_DAY


def mileage_limit(allowance: Column) -> Column:
    """Return a wagon's full mileage allowance, treating an allowance of 0 as unlimited."""
    return when(allowance == 0, UNLIMITED_MILEAGE).otherwise(allowance)


def years_between(start_col: str, end_col: str) -> Column:
    return datediff(end_col, start_col) / DAYS_PER_YEAR
