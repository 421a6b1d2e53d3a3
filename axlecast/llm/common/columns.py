"""Column expressions for text, and helpers for passing a caller's columns through an operator."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    struct,
    translate,
)

PACKED_COLUMN = "packed_row"


def string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def sanitize_utf8(column: str) -> Column:
    """Apply ``string_or_empty`` and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(string_or_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is consistent across languages and libraries."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces, the most common case."""
    return regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def nulls_last_key(column: str, *tie_breakers: str) -> Column:
    """Return a struct sort key that orders by ``column`` with nulls last, then by ``tie_breakers``."""
    return struct(isnull(column).alias("is_missing"), column, *tie_breakers)


def pack_columns(
    rows: DataFrame, columns: Sequence[str] | None = None, /, **inputs: Column
) -> DataFrame:
    """Pack ``columns`` (default: all) into a struct to avoid name collisions, and select it alongside ``inputs``."""
    packed = struct(*columns or ["*"]).alias(PACKED_COLUMN)
    return rows.select(packed, *(value.alias(name) for name, value in inputs.items()))


def unpack_columns(rows: DataFrame, output_cols: Sequence[str] = ()) -> DataFrame:
    """Select the packed columns followed by ``output_cols``, which replace packed columns of the same name."""
    replaced_cols = {name.lower() for name in output_cols}
    passthrough_cols = [
        name
        for name in rows.schema[PACKED_COLUMN].dataType.names
        if name.lower() not in replaced_cols
    ]
    return rows.select(
        *(col(PACKED_COLUMN)[name].alias(name) for name in passthrough_cols),
        *output_cols,
    )
