"""Streaming jobs for mileage readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from axlecast.domain import Period
from axlecast.operators.joins import union_all
from axlecast.plans import cleaning
from axlecast.plans.cleaning import WAGON_MONTH_KEYS
from axlecast.plans.month_ends import summarize_months, usage_from_summaries
from axlecast.scratch import workspace
from axlecast.sources.inbox import FileStreamSource
from axlecast.sources.schemas import READINGS
from axlecast.streaming.sinks import (
    MONTH_PARTITION_COLUMN,
    StreamJob,
    with_month_partition,
    monthly_table,
    wagon_table,
)


def latest_mileage(
    spark: SparkSession, readings: FileStreamSource, period: Period, output_dir: str
) -> StreamJob:
    """Maintain each wagon's latest non-null reading and non-null reading count in ``<output_dir>/latest_mileage``.

    The state is only one row per wagon, so this uses Spark's built-in streaming aggregation.
    """
    table = wagon_table(spark, f"{output_dir}/latest_mileage", ["wagnum"])
    latest_df = (
        cleaning.filter_non_null_readings(readings.stream(spark, READINGS), period)
        .groupBy("wagnum")
        .agg(
            F.max(struct("repdate", "seq", "ost_prob")).alias("newest"),
            count("*").alias("reading_count"),
        )
        .select("wagnum", "newest.*", "reading_count")
    )
    # No tag: a replayed micro-batch must run to rebuild the state, and upserting its totals is idempotent.
    return StreamJob(
        latest_df,
        lambda updates_df, _tag: table.upsert(updates_df),
        table,
        output_mode="update",
    )


def monthly_usage(
    spark: SparkSession, readings: FileStreamSource, period: Period, output_dir: str
) -> StreamJob:
    """Maintain each wagon's monthly distance, moving days and closing mileage in ``<output_dir>/monthly_usage``.

    Each micro-batch re-sorts only the readings of the affected wagon-months. The effect on a wagon's
    other months is derived from their stored summaries.
    """
    history_table = monthly_table(spark, f"{output_dir}/reading_history")
    summary_table = wagon_table(
        spark, f"{output_dir}/month_summaries", WAGON_MONTH_KEYS
    )
    usage_table = wagon_table(spark, f"{output_dir}/monthly_usage", WAGON_MONTH_KEYS)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Add a null-date row per wagon so that wagons with only invalid readings are still recorded.
        history_df = union_all(
            [
                cleaning.filter_valid_readings(batch_df, period),
                cleaning.distinct_wagons(batch_df),
            ]
        )
        history_table.append(with_month_partition(history_df, "repdate"), tag)

        with workspace(spark) as scratch:
            affected_keys_df = scratch.store(
                history_table.read_part(tag)
                .select("wagnum", MONTH_PARTITION_COLUMN)
                .distinct()
            )
            stale_months_df = affected_keys_df.where(
                col(MONTH_PARTITION_COLUMN).isNotNull()
            )
            summary_table.upsert(
                summarize_months(
                    scratch.store(history_table.read(matching=stale_months_df)), period
                ),
                tag,
            )
            wagons_df = affected_keys_df.where(
                col(MONTH_PARTITION_COLUMN).isNull()
            ).select("wagnum")
            usage_table.upsert(
                usage_from_summaries(
                    summary_table.read(matching=wagons_df), wagons_df, period
                ),
                tag,
            )

    return StreamJob(readings.stream(spark, READINGS), process_batch, usage_table)
