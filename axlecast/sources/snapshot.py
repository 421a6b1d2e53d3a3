"""Read a snapshot, a directory that stores all batches of each source as ``<source>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from axlecast.sources import schemas
from axlecast.sources.schemas import FLEET_SOURCES, FleetData, Source

# Export tables shared by multiple sources. The "source" column identifies each row's source.
_SHARED_EXPORTS = {
    **dict.fromkeys(
        [schemas.PARAMS, schemas.PLANNED_REPAIRS, schemas.RUNNING_REPAIRS],
        "wagon_records",
    ),
    **dict.fromkeys([schemas.LABELS, schemas.REQUESTS], "wagon_months"),
}


def table_path(tables_dir: str, source: Source) -> str:
    return f"{tables_dir}/{source.name}.parquet"


def read_parquet(spark: SparkSession, path: str, source: Source) -> DataFrame:
    return source.conform(spark.read.schema(source.schema).parquet(path))


def read_table(spark: SparkSession, tables_dir: str, source: Source) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, source), source)


def read_tables(
    spark: SparkSession, tables_dir: str, *sources: Source
) -> list[DataFrame]:
    return [read_table(spark, tables_dir, source) for source in sources]


def read_fleet(spark: SparkSession, tables_dir: str) -> FleetData:
    return FleetData(*read_tables(spark, tables_dir, *FLEET_SOURCES))


def read_export(spark: SparkSession, tables_dir: str, source: Source) -> DataFrame:
    """Read a source's incremental export rows, uncast, with their ``batch``, ``file_name`` and ``place`` columns."""
    export_df = spark.read.parquet(
        f"{tables_dir}/export_{_SHARED_EXPORTS.get(source, source.name)}.parquet"
    )
    source_df = (
        export_df.where(col("source") == source.name)
        if source in _SHARED_EXPORTS
        else export_df
    )
    return source_df.select("batch", "file_name", "place", *source.data_columns)
