"""Parquet-backed tables with idempotent replace, append and upsert."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from axlecast import files
from axlecast.operators.dedup import keep_latest_per_key
from axlecast.operators.joins import join_small_dimension
from axlecast.sources.versions import Version, VersionedDirectory

MAX_CURRENT_VERSIONS = 16
NUM_BUCKETS = 1_024

_BUCKET_COLUMN = "_bucket"


class Table(VersionedDirectory):
    """A versioned Parquet table.

    If ``cluster_by`` is set, rows are sorted by a hash of that column so that key lookups skip most Parquet pages.
    If ``streamed`` is set, only the latest tag can be replayed, so the idempotency check ignores older tags.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        *,
        cluster_by: str | None = None,
        streamed: bool = False,
    ) -> None:
        super().__init__(spark, path)
        self.partition_by = list(partition_by)
        self.cluster_by = cluster_by
        self.streamed = streamed

    def has(self, tag: str) -> bool:
        return self.ends_with(tag) if self.streamed else super().has(tag)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined to ``matching``, a materialized DataFrame of distinct keys."""
        versions = self.current()
        rows = self._read(versions)
        if matching is not None:
            pruned_df = rows.where(self._may_match(matching))
            rows = join_small_dimension(
                pruned_df, matching, matching.columns, "left_semi"
            ).select(*rows.columns)
        return self._combine(rows, versions)

    def read_part(self, tag: str) -> DataFrame:
        """Read the rows appended under ``tag``."""
        versions = [
            next(
                version
                for version in self._newest_first()
                if version.tag == tag and version.since == version.number
            )
        ]
        return self._combine(self._read(versions), versions)

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._write(rows, tag, since=0)
        return self.read()

    def append(self, rows: DataFrame, tag: str) -> None:
        """Append ``rows`` unless ``tag`` has already been committed."""
        if not self.has(tag):
            self._write(rows, tag, since=None)
        if len(versions := self.current()) > MAX_CURRENT_VERSIONS:
            self._merge_newest(versions)

    def _merge_newest(self, versions: list[Version]) -> None:
        """Compact the newest versions into one, including an older one only if it is no larger than those after it combined."""
        sizes = [
            files.get_file_count_and_size(self.spark, version.path)[1]
            for version in versions
        ]
        start = len(versions) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        to_compact = versions[start:]
        self._write(
            self._combine(self._read(to_compact), to_compact),
            to_compact[-1].tag,
            since=to_compact[0].since,
        )

    def _combine(self, rows: DataFrame, versions: Sequence[Version]) -> DataFrame:
        return rows.drop("version", _BUCKET_COLUMN)

    def _may_match(self, matching: DataFrame) -> Column:
        """Build a partition and bucket pruning predicate that can be pushed down to the scan."""
        pruning_columns = {
            name: col(name) for name in self.partition_by if name in matching.columns
        }
        if self.cluster_by in matching.columns:
            pruning_columns[_BUCKET_COLUMN] = self._bucket()
        distinct_values = (
            matching.select(*map(collect_set, pruning_columns.values())).first()
            if pruning_columns
            else ()
        )
        condition = lit(True)
        for name, values in zip(pruning_columns, distinct_values):
            condition &= col(name).isin(values)
        return condition

    def _bucket(self) -> Column:
        return pmod(F.hash(self.cluster_by), lit(NUM_BUCKETS))

    def _write(self, rows: DataFrame, tag: str, *, since: int | None) -> None:
        if self.cluster_by:
            rows = rows.withColumn(_BUCKET_COLUMN, self._bucket()).sortWithinPartitions(
                *self.partition_by, _BUCKET_COLUMN
            )
        with self.new_version(tag, rows.schema.json(), since=since) as path:
            rows.write.parquet(path, partitionBy=self.partition_by or None)

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        # The stored schema restores the order and types of partition columns, even for an empty table.
        schema = StructType.fromJson(json.loads(self.description(versions[-1]))).add(
            "version", "integer"
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(version.path for version in versions)).select(
            *schema.names
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key. An upsert writes only the changed rows."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], **layout
    ) -> None:
        super().__init__(spark, path, **layout)
        self.key = list(key)

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Insert or replace ``rows`` by key."""
        self.append(rows, tag)

    def _combine(self, rows: DataFrame, versions: Sequence[Version]) -> DataFrame:
        """Merge the versions, keeping the latest row per key.

        Only the changes are shuffled, provided their keys are few enough to broadcast for the anti-join with the base version.
        """
        if len(versions) > 1:
            is_change = col("version") > versions[0].number
            changes_df = rows.where(is_change)
            unchanged_df = join_small_dimension(
                rows.where(~is_change),
                changes_df.select(*self.key),
                self.key,
                "left_anti",
            )
            rows = unchanged_df.unionByName(
                keep_latest_per_key(changes_df, self.key, "version")
            ).select(*rows.columns)
        return super()._combine(rows, versions)
