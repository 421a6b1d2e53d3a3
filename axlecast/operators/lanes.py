"""Co-partitioning of tables by a coarse key, so windows, aggregations and joins on finer keys need no further shuffle.

Spark reshuffles both sides of a join unless they are partitioned by all the join keys. The exception is
tables partitioned by a partition ID column, provided that column is one of the join keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from axlecast.operators import skew

PARTITION_ID_COLUMN = "_lane"


class KeyPartitioning(NamedTuple):
    """Hash partitioning by ``keys`` into ``number`` partitions. Assumes there are no hot keys."""

    keys: tuple[str, ...]
    number: int

    @classmethod
    def for_rows(
        cls, spark: SparkSession, keys: Sequence[str], row_count: int
    ) -> KeyPartitioning:
        """Choose a partition count. Once every core has a full partition, add partitions rather than enlarging them."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, row_count // skew.MIN_SLICE_ROWS
        )
        return cls(tuple(keys), max(ceil(row_count / skew.TASK_ROWS), parallelism, 2))

    def deal(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            PARTITION_ID_COLUMN, pmod(F.hash(*self.keys), lit(self.number))
        ).repartitionById(self.number, PARTITION_ID_COLUMN)


def partition_local_keys(df: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Return ``keys`` plus the partition ID column, if present, so that grouping by them avoids a shuffle."""
    return (
        [*keys, PARTITION_ID_COLUMN]
        if PARTITION_ID_COLUMN in df.columns
        else list(keys)
    )


def join_copartitioned(
    fact_df: DataFrame, dimension_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join two co-partitioned tables without a shuffle or sort."""
    return fact_df.join(
        dimension_df.hint("shuffle_hash"), [*on, PARTITION_ID_COLUMN], "left"
    )
