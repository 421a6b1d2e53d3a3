"""Exactly-once micro-batch writes to tables.

After a restart, Spark replays the uncommitted micro-batch with the same batch ID and rows. Writes are
tagged with that ID, and a table skips any tag it has already committed.

These streams accept arbitrarily late data, so their state never expires. Small per-key state lives in
RocksDB. Rows that must be re-sorted with later arrivals are partitioned by month and clustered by wagon,
so a micro-batch reads only the affected partitions and buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from axlecast.functions.checks import truncate_to_month
from axlecast.session import create_small_dataframe
from axlecast.sources.tables import KeyedTable, Table
from axlecast.streaming.state import disk_backed_state

MONTH_PARTITION_COLUMN = "filed_under"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, a handler called with each micro-batch and its tag, and the output table."""

    stream: DataFrame
    absorb: Callable[[DataFrame, str], None]
    table: Table
    output_mode: str = "append"
    count_state_rows: bool = True

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``. By default, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with disk_backed_state(self.table.spark, count_rows=self.count_state_rows):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.table.path}/_progress")
                .foreachBatch(
                    lambda batch_df, batch_id: self.absorb(
                        batch_df, f"micro-batch-{batch_id}"
                    )
                )
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run and return the output table, which may be empty."""
        self.start().awaitTermination()
        if not self.table.exists():
            self.absorb(
                create_small_dataframe(
                    self.table.spark, [], self.stream.schema.toDDL()
                ),
                "nothing-yet",
            )
        return self.table.read().drop(MONTH_PARTITION_COLUMN)


def monthly_table(spark: SparkSession, path: str) -> Table:
    """Return a streaming output table partitioned by month and clustered by wagon."""
    return Table(
        spark,
        path,
        partition_by=[MONTH_PARTITION_COLUMN],
        cluster_by="wagnum",
        streamed=True,
    )


def wagon_table(spark: SparkSession, path: str, key: Sequence[str]) -> KeyedTable:
    """Return a streaming output table keyed by wagon, or by wagon and month."""
    return KeyedTable(spark, path, key, cluster_by="wagnum", streamed=True)


def with_month_partition(df: DataFrame, date_column: str) -> DataFrame:
    return df.withColumn(MONTH_PARTITION_COLUMN, truncate_to_month(date_column))
