"""Row-level validation checks and strict parsing of string columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, trim, trunc, when


def first_matching_condition(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``default`` if none is true."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()), lit(default)
    )


def is_binary(*columns: str) -> Column:
    """Check that every column is 0 or 1. The result is never null."""
    result = lit(True)
    for column in columns:
        result &= col(column).isNotNull() & col(column).isin(0, 1)
    return result


def is_month_start(date_col: str) -> Column:
    return dayofmonth(date_col) == 1


def truncate_to_month(date_col: str) -> Column:
    return trunc(date_col, "month")


def parse_month(column: str) -> Column:
    """Parse a yyyy-MM-01 string as a date, ignoring surrounding spaces. Return null for anything else."""
    trimmed = trim(column)
    return when(
        trimmed.rlike(r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-01\z"),
        trimmed.try_cast("date"),
    )


def parse_flag(column: str) -> Column:
    """Parse "0" or "1" as an integer, ignoring surrounding spaces. Return null for anything else."""
    trimmed = trim(column)
    return when(trimmed == "0", 0).when(trimmed == "1", 1)
