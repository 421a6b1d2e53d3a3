"""Streaming jobs for movement reports and unplanned repairs, where duplicates may arrive at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from axlecast.functions.checks import truncate_to_month
from axlecast.plans import cleaning
from axlecast.plans.cleaning import WAGON_MONTH_KEYS
from axlecast.sources.inbox import FileStreamSource
from axlecast.sources.schemas import CARGO, MOVEMENTS, RUNNING_REPAIRS
from axlecast.sources.snapshot import read_parquet
from axlecast.streaming.sinks import (
    StreamJob,
    with_month_partition,
    monthly_table,
    wagon_table,
)


def enriched_movements(
    spark: SparkSession, movements: FileStreamSource, cargo_path: str, output_dir: str
) -> StreamJob:
    """Deduplicate reports, enrich them with cargo attributes and append them to ``<output_dir>/enriched_movements``.

    Previously seen reports are tracked in the state store, so a micro-batch never reads the table.
    """
    cargo_df = read_parquet(spark, cargo_path, CARGO)
    table = monthly_table(spark, f"{output_dir}/enriched_movements")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            # A replayed micro-batch must still run to rebuild the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(
                with_month_partition(
                    cleaning.join_cargo(batch_df, cargo_df), "repdate"
                ),
                tag,
            )

    reports_df = cleaning.movement_reports(movements.stream(spark, MOVEMENTS))
    return StreamJob(
        reports_df.drop("seq").dropDuplicates(),
        process_batch,
        table,
        count_state_rows=False,
    )


def running_repair_counts(
    spark: SparkSession, repairs: FileStreamSource, output_dir: str
) -> StreamJob:
    """Keep the number of distinct unplanned repairs per wagon and month in ``<output_dir>/running_repair_counts``.

    The repairs seen so far and their counts are keyed state, so a micro-batch never reads the table.
    """
    table = wagon_table(spark, f"{output_dir}/running_repair_counts", WAGON_MONTH_KEYS)
    counts_df = (
        cleaning.distinct_running_repairs(repairs.stream(spark, RUNNING_REPAIRS))
        .groupBy("wagnum", truncate_to_month("rem_month").alias("month"))
        .agg(count("*").alias("repair_count"))
    )
    # No tag: a replayed micro-batch must run to rebuild the state, and upserting its totals is idempotent.
    return StreamJob(
        counts_df,
        lambda updates_df, _tag: table.upsert(updates_df),
        table,
        output_mode="update",
    )
