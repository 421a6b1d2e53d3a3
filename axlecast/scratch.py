"""Storage for intermediate results, in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from axlecast import files
from axlecast.session import get_shuffle_partitions

MIN_FILE_BYTES = 2 * 1024**2

_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_scratch_dir_lock = Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _scratch_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = files.create_temp_dir(
                spark, f"file:{Path(tempfile.gettempdir()).as_posix()}"
            )
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty temporary directory that exists for the lifetime of the application."""
    return files.create_temp_dir(spark, _get_checkpoint_dir(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame so it can be reused without recomputation."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so downstream reads benefit from column pruning."""
    return Workspace.lasting(df.sparkSession).store(df)


def collect_and_release(df: DataFrame) -> list[Row]:
    """Collect a small DataFrame and clean up its shuffle files without waiting for garbage collection.

    The DataFrame must not depend on a shuffled RDD that another job is reading.
    """
    rdd = df.rdd
    try:
        return rdd.collect()
    finally:
        rdd.cleanShuffleDependencies(blocking=True)


@dataclass(frozen=True)
class Workspace:
    """A scratch directory for the intermediate tables of one computation."""

    spark: SparkSession
    folder: str

    @classmethod
    def lasting(cls, spark: SparkSession) -> Workspace:
        """Create an application-scoped workspace for tables that a lazily evaluated result still depends on."""
        return cls(spark, create_scratch_dir(spark))

    def new_path(self) -> str:
        return f"{self.folder}/{uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        path = self.new_path()
        _coalesce_small_output(df).write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace that is released on exit. No result may read from it after the ``with`` block."""
    with files.temporary_folder(spark, _get_checkpoint_dir(spark)) as temp_dir:
        yield Workspace(spark, temp_dir)


def _coalesce_small_output(df: DataFrame) -> DataFrame:
    """Avoid writing one small file per shuffle partition for a small table when AQE coalescing is disabled.

    Uses ``repartition`` so the upstream computation keeps its parallelism and only the write uses fewer partitions.
    """
    spark = df.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in _AQE_COALESCE_SETTINGS):
        return df
    execution = df._jdf.queryExecution()
    leaf_nodes = execution.optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    file_count = input_bytes // MIN_FILE_BYTES + 1
    if (
        2 * file_count < get_shuffle_partitions(spark)
        and "hashpartitioning" in execution.executedPlan().toString()
    ):
        return df.repartition(file_count)
    return df
