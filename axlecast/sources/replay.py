"""Write snapshot rows, unchanged, in their original input layouts to replay historical data through the jobs."""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from axlecast import files
from axlecast.scratch import create_scratch_dir
from axlecast.session import run_concurrently
from axlecast.sources.csv_files import safe_dir_name, write_csv
from axlecast.sources.deliveries import create_writer
from axlecast.sources.inbox import FileStreamSource
from axlecast.sources.schemas import EXPORTED_SOURCES, Source
from axlecast.sources.snapshot import read_export, read_table

# A partitioned write sorts all rows first. Up to this many batches, one filtered scan per batch is cheaper.
_MAX_CONCURRENT_BATCH_WRITES = 4


def replay_as_batches(
    spark: SparkSession, tables_dir: str, sources: Iterable[Source]
) -> str:
    """Write the sources to a raw directory readable by ``BatchStore`` and return its path."""
    raw_dir = create_scratch_dir(spark)

    def write_source(source: Source) -> None:
        df = read_table(spark, tables_dir, source)
        path = f"{raw_dir}/{source.name}"
        if "batch" in source.columns:
            _write_by_batch(source, df, path)
        else:
            create_writer(source, df).save(path)

    run_concurrently(spark, write_source, sources)
    return raw_dir


def _write_by_batch(source: Source, df: DataFrame, path: str) -> None:
    def write_batch(batch: int) -> None:
        create_writer(source, df.where(col("batch") == batch).drop("batch")).save(
            f"{path}/batch={batch}"
        )

    batches = [
        row.batch
        for row in df.select("batch").distinct().head(_MAX_CONCURRENT_BATCH_WRITES + 1)
    ]
    if 0 < len(batches) <= _MAX_CONCURRENT_BATCH_WRITES and None not in batches:
        run_concurrently(df.sparkSession, write_batch, batches)
    else:
        create_writer(source, df).partitionBy("batch").save(path)


def replay_as_file_stream(
    spark: SparkSession, tables_dir: str, source: Source, deliveries: int = 3
) -> FileStreamSource:
    """Split a source into files that a stream reads in approximately ``deliveries`` micro-batches."""
    df = read_table(spark, tables_dir, source)
    path = f"{create_scratch_dir(spark)}/{source.name}"
    create_writer(source, df).option(
        "maxRecordsPerFile", ceil(df.count() / deliveries)
    ).save(path)
    return FileStreamSource(
        path,
        files_per_batch=ceil(len(files.glob(spark, f"{path}/part-*")) / deliveries),
    )


def as_exports(spark: SparkSession, tables_dir: str) -> str:
    """Recreate the original export files and return their directory. ``place`` is preserved only as row order."""
    exports_dir = create_scratch_dir(spark)

    def write_export(source: Source) -> None:
        partition_columns = ["batch", "file_name"]
        path = f"{exports_dir}/{source.name}"
        df = (
            read_export(spark, tables_dir, source)
            .orderBy(*partition_columns, "place")
            .drop("place")
        )
        if source.is_csv:
            write_csv(df, path, partition_columns)
        else:
            df.write.parquet(path, partitionBy=partition_columns)

    run_concurrently(spark, write_export, EXPORTED_SOURCES)
    return exports_dir


def write_submission_files(submissions: DataFrame) -> str:
    """Write each submission's lines in order as CSV to ``<root>/name=<safe_dir_name>`` and return the root."""
    root = f"{create_scratch_dir(submissions.sparkSession)}/forecasts"
    sorted_df = submissions.withColumn("name", safe_dir_name("file_name")).orderBy(
        "name", "seq"
    )
    write_csv(sorted_df.drop("seq", "file_name"), root, ["name"])
    return root
