"""Read and write CSV files with a header, yyyy-MM-dd dates and nulls as empty fields."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lower,
    regexp_replace,
    sha2,
    substring,
    when,
)

from axlecast.sources.arrival import number_csv_lines
from axlecast.sources.schemas import Source
from axlecast.sources.versions import VersionedDirectory

CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, source: Source, *, lenient: bool = False
) -> DataFrame:
    """Read a CSV file or directory with one record per line, failing if the header does not match the schema.

    A field of the wrong type also fails the read, unless ``lenient`` is set, in which case it becomes null.
    """
    return source.conform(
        spark.read.csv(
            path,
            source.schema,
            mode="PERMISSIVE" if lenient else "FAILFAST",
            **CSV_OPTIONS,
        )
    )


def read_validated_csv(
    spark: SparkSession, path: str, source: Source, *, lenient: bool = False
) -> DataFrame:
    """Read labels or requests with ``read_csv``, failing fast if the header is missing a required column.

    If ``seq`` is absent, it is generated from line order. Files outside batch directories have no ``batch`` column.
    """
    header_row = spark.read.text(path).head()
    if header_row is None:
        return read_csv(spark, path, source)
    actual_columns = [*next(csv.reader([header_row.value])), *header_row.asDict()]
    source.check_columns(path, [*actual_columns, "seq"])
    file_source = replace(
        source,
        columns={
            name: dtype
            for name, dtype in source.columns.items()
            if name in actual_columns
        },
    )
    df = read_csv(spark, path, file_source, lenient=lenient)
    return df if "seq" in actual_columns else number_csv_lines(df)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files, backslash-escaping line breaks within fields so that the files stay splittable."""
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in partition_by
    ]
    escaped = {
        name: regexp_replace(regexp_replace(name, "\n", r"\\n"), "\r", r"\\r")
        for name in string_columns
    }
    df.withColumns(escaped).write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(
        path
    )


def publish_csv(
    df: DataFrame, path: str, tag: str = "", partition_by: Sequence[str] = ()
) -> str:
    """Replace the CSV output at ``path`` with a new version and return that version's directory."""
    with VersionedDirectory(df.sparkSession, path).new_version(tag) as version_dir:
        write_csv(df, version_dir, partition_by)
    return version_dir


def safe_dir_name(column: str) -> Column:
    """Convert a string column to a filesystem-safe name: the value itself if safe, otherwise a slug plus a hash."""
    slug = substring(regexp_replace(lower(column), "[^a-z0-9]+", "_"), 1, 40)
    is_safe = (slug == col(column)) & (slug != "")
    return when(is_safe, slug).otherwise(
        concat_ws("-", slug, substring(sha2(column, 256), 1, 24))
    )
