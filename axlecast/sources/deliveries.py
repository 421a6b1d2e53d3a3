"""Read and write the raw data directory, where each source is partitioned by batch.

<raw>/<source>/batch=<n>/*.parquet     the six fleet sources
<raw>/repair_labels/batch=<n>/*.csv
<raw>/forecast_requests/*.csv            optionally partitioned by batch
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from axlecast import files
from axlecast.session import run_concurrently, create_small_dataframe
from axlecast.sources.csv_files import CSV_OPTIONS, read_validated_csv
from axlecast.sources.schemas import FLEET_SOURCES, DeliveryError, FleetData, Source


def create_writer(source: Source, df: DataFrame) -> DataFrameWriter:
    """Create a writer for the source's file format (CSV or Parquet)."""
    return (
        df.write.format("csv").options(**CSV_OPTIONS)
        if source.is_csv
        else df.write.format("parquet")
    )


@dataclass(frozen=True)
class BatchStore:
    spark: SparkSession
    root: str

    def has(self, source: Source) -> bool:
        return files.exists(self.spark, f"{self.root}/{source.name}")

    def folder(self, source: Source) -> str:
        if not self.has(source):
            raise DeliveryError(f"The source {source.name} is missing from {self.root}")
        return f"{self.root}/{source.name}"

    def batches(self, source: Source) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2])
            for path in files.glob(self.spark, f"{self.folder(source)}/batch=*")
        )

    def read(
        self,
        source: Source,
        batches: Sequence[int] | None = None,
        required: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the given batches of a Parquet source, or all batches by default.

        Columns are resolved by name. A column missing from a batch is read as null, unless it is ``required``,
        which raises ``DeliveryError``. By default, the columns needed to build features are required.
        """
        source_dir = self.folder(source)
        batch_dirs = [
            f"{source_dir}/batch={batch}"
            for batch in (self.batches(source) if batches is None else batches)
        ]
        if not batch_dirs:
            return create_small_dataframe(self.spark, [], source.schema)
        for batch_dir in batch_dirs:
            source.check_columns(
                batch_dir, self.spark.read.parquet(batch_dir).columns, required
            )
        return source.conform(
            self.spark.read.schema(source.schema)
            .option("basePath", source_dir)
            .parquet(*batch_dirs)
        )

    def fleet(self) -> FleetData:
        return FleetData(*run_concurrently(self.spark, self.read, FLEET_SOURCES))

    def last_arrival(self, source: Source) -> tuple[int | None, int | None]:
        """Return the source's maximum batch number and maximum ``seq``, each ``None`` if there is none."""
        if not (batches := self.has(source) and self.batches(source)):
            return None, None
        source_dir = self.folder(source)
        seq_reader = self.spark.read.schema("seq long")
        df = (
            read_validated_csv(self.spark, source_dir, source)
            if source.is_csv
            else seq_reader.parquet(source_dir)
        )
        return batches[-1], df.select(F.max("seq")).first()[0]

    def add(self, source: Source, batch: int, df: DataFrame) -> None:
        """Write a new batch, failing if it already exists."""
        with files.creating(
            self.spark, f"{self.root}/{source.name}/batch={batch}"
        ) as staging_dir:
            create_writer(source, df.drop("batch")).save(staging_dir)
