"""Read a source as a Structured Streaming file stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from axlecast.sources.csv_files import CSV_OPTIONS
from axlecast.sources.schemas import Source


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for a source's files. ``files_per_batch`` limits the number of files per micro-batch."""

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, source: Source) -> DataFrame:
        reader = spark.readStream.schema(source.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return source.conform(
            reader.csv(self.path, **CSV_OPTIONS)
            if source.is_csv
            else reader.parquet(self.path)
        )
