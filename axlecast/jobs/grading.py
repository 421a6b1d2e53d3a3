"""Job that grades submitted forecast files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from axlecast.plans.grading import grade
from axlecast.sources.arrival import file_path
from axlecast.sources.csv_files import read_validated_csv
from axlecast.sources.schemas import FORECAST, LABELS, SUBMISSIONS
from axlecast.sources.tables import Table

_FORECAST_SCHEMA = ", ".join(
    f"{name} {SUBMISSIONS.columns[name]}" for name in FORECAST.columns
)
_HEADER_PATTERN = (
    r"\A\x{FEFF}?" + ",".join(f' *"?{name}"? *' for name in FORECAST.columns) + r"\z"
)


def grade_submissions(
    spark: SparkSession, truth_path: str, forecast_paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Grade forecast files against the label files and write one row per forecast to ``<output_dir>/grades``.

    ``forecast_paths`` are CSV files, glob patterns or directories to search. Each file is one forecast, identified
    by its path; the ``part-`` files in a directory form a single forecast, identified by the directory. Each line is
    parsed as one record, so an unbalanced quote corrupts only that record. If a forecast lacks the expected header,
    all of its lines are rejected.
    """
    labels_df = read_validated_csv(spark, truth_path, LABELS, lenient=True)
    return Table(spark, f"{output_dir}/grades").replace(
        grade(_read_lines(spark, forecast_paths), labels_df)
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all lines in one splittable scan. Tasks read sequentially, so row IDs give the line order within a block."""
    line = col("value")
    fields = when(
        regexp_count(line, lit('"')) % 2 == 0,
        from_csv(line, _FORECAST_SCHEMA, {"escape": '"'}),
    )
    lines_df = spark.read.text(list(paths), recursiveFileLookup=True).where(line != "")
    return lines_df.select(
        regexp_replace(file_path(), "/part-[^/]*$", "").alias("file_name"),
        struct(
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        ).alias("seq"),
        line.rlike(_HEADER_PATTERN).alias("is_header"),
        fields.alias("fields"),
    ).select("file_name", "seq", "is_header", "fields.*")
