"""Read corpus tables from a directory that stores each one as ``<name>.parquet``, either a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlecast import files

# A table below this size has too few row groups to keep all cores busy, and is cheap to repartition.
SMALL_TABLE_BYTES = 64 * 1024**2
BYTES_PER_TASK = 1024**2


def get_table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = get_table_path(tables_dir, name)
    df = spark.read.parquet(path)
    file_count, size_bytes = files.get_file_count_and_size(spark, path)
    num_partitions = min(
        size_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if size_bytes < SMALL_TABLE_BYTES and file_count < num_partitions
        else df
    )
