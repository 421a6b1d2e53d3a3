"""Queries for the daily panel, the monthly features and the tables derived from them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from axlecast.domain import DEFAULT_PERIOD, Period
from axlecast.jobs import features as jobs
from axlecast.plans import examples, features, panel
from axlecast.plans.cleaning import WAGON_MONTH_KEYS
from axlecast.scratch import create_scratch_dir
from axlecast.sources.deliveries import BatchStore
from axlecast.sources.replay import replay_as_batches
from axlecast.sources.schemas import (
    FLEET_SOURCES,
    LABELS,
    MOVEMENTS,
    PARAM_DATES,
    PARAMS,
    READINGS,
    REQUESTS,
)
from axlecast.sources.snapshot import read_fleet, read_table, read_tables


def fill_daily_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return gap-filled remaining mileage for every wagon and day, with the derived distance and speed."""
    return panel.fill_daily_mileage(
        *read_tables(spark, tables_dir, READINGS, PARAMS), DEFAULT_PERIOD
    )


def fill_mileage_past_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill remaining mileage for every wagon and day, using only readings up to that day."""
    return panel.fill_mileage_past_only(
        read_table(spark, tables_dir, READINGS), DEFAULT_PERIOD
    )


def daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the wide wagon-day table of mileage, distance, load and planned repairs that underlies the features."""
    return panel.daily_panel(read_fleet(spark, tables_dir), DEFAULT_PERIOD)


def monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute distance, speed, idle days and remaining mileage per wagon and month."""
    return features.monthly_usage(
        *read_tables(spark, tables_dir, READINGS, PARAMS), DEFAULT_PERIOD
    )


def monthly_usage_past_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the usage features as of each month end, without using later readings."""
    return features.monthly_usage_past_only(
        *read_tables(spark, tables_dir, READINGS, PARAMS), DEFAULT_PERIOD
    )


def monthly_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count loaded moving days and distinct cargo types per wagon and month."""
    return features.monthly_payload(
        *read_tables(spark, tables_dir, READINGS, MOVEMENTS), DEFAULT_PERIOD
    )


def monthly_repair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count planned and unplanned repairs per wagon and month."""
    return features.monthly_repair_counts(read_fleet(spark, tables_dir), DEFAULT_PERIOD)


def monthly_wagon_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return attributes, age, remaining service life and remaining fraction of the mileage norm per wagon and month."""
    readings, params = read_tables(spark, tables_dir, READINGS, PARAMS)
    return features.mileage_and_attributes(readings, params, DEFAULT_PERIOD).drop(
        "max_ost_prob"
    )


def monthly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute all 28 features per wagon and month."""
    return features.monthly_features(read_fleet(spark, tables_dir), DEFAULT_PERIOD)


def past_only_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute all 28 features as of each month end, so that training uses only data available at prediction time."""
    param_dates = read_table(spark, tables_dir, PARAM_DATES)
    return features.point_in_time_features(
        read_fleet(spark, tables_dir), param_dates, DEFAULT_PERIOD
    )


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the training table rows directly from the snapshot."""
    return examples.training_table(
        read_table(spark, tables_dir, LABELS), monthly_features(spark, tables_dir)
    )


def store_training_table(spark: SparkSession, tables_dir: str) -> str:
    """Write ``labelled_features`` to a table for jobs that read a training table, and return its path."""
    table = jobs.training_table(spark, create_scratch_dir(spark))
    table.replace(labelled_features(spark, tables_dir))
    return table.path


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feature job on batch directories to write a table of labels joined to the previous month's features."""
    raw_dir = replay_as_batches(spark, tables_dir, [*FLEET_SOURCES, LABELS])
    return jobs.build_training_table(
        spark, raw_dir, DEFAULT_PERIOD, create_scratch_dir(spark)
    )


def build_scoring_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feature job on batch directories to write a table of requests joined to the latest features."""
    raw_dir = replay_as_batches(spark, tables_dir, [*FLEET_SOURCES, REQUESTS])
    requests_path = BatchStore(spark, raw_dir).folder(REQUESTS)
    return jobs.build_scoring_table(
        spark,
        raw_dir,
        requests_path,
        DEFAULT_PERIOD.next_month,
        create_scratch_dir(spark),
    )


def refresh_monthly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first batch's features, merge in the later batches and the new month, and return old and new values."""
    fleet = read_fleet(spark, tables_dir)
    output_dir = create_scratch_dir(spark)
    is_first_batch = col("batch") == 1
    initial_period = Period(
        DEFAULT_PERIOD.start, DEFAULT_PERIOD.end.replace(day=1) - timedelta(days=1)
    )
    initial_df = jobs.refresh_features(
        fleet.where(is_first_batch), is_first_batch, "first", initial_period, output_dir
    )
    refreshed_df = jobs.refresh_features(
        fleet, ~is_first_batch, "later", DEFAULT_PERIOD, output_dir
    )

    old_columns = {
        "old_distance_sum": col("distance_sum"),
        "old_max_ost_prob": col("max_ost_prob"),
    }
    comparison_df = refreshed_df.join(
        initial_df.withColumns(old_columns).select(*WAGON_MONTH_KEYS, *old_columns),
        WAGON_MONTH_KEYS,
        "left",
    )
    is_new = col("old_distance_sum").isNull().alias("is_new")
    return comparison_df.select(
        *refreshed_df.drop("month_ost_prob").columns, is_new, *old_columns
    )


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the training table to model input: a label and an array of 28 features per horizon and example."""
    return examples.feature_matrix(labelled_features(spark, tables_dir))


def compact_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training table with each numeric column downcast to its narrowest type, and return the types."""
    return jobs.compact_table(
        spark, store_training_table(spark, tables_dir), create_scratch_dir(spark)
    )
