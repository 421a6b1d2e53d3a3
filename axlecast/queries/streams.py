"""Queries that replay a snapshot through a streaming job in micro-batches and return its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlecast.domain import DEFAULT_PERIOD
from axlecast.queries.modelling import store_features_and_models
from axlecast.scratch import create_scratch_dir
from axlecast.sources.replay import replay_as_file_stream
from axlecast.sources.schemas import (
    CARGO,
    LABELS,
    MOVEMENTS,
    READINGS,
    REQUESTS,
    RUNNING_REPAIRS,
    SCORES,
)
from axlecast.sources.snapshot import table_path
from axlecast.streaming import forecasts, mileage, reports


def stream_latest_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest remaining mileage for each wagon."""
    readings = replay_as_file_stream(spark, tables_dir, READINGS)
    return mileage.latest_mileage(
        spark, readings, DEFAULT_PERIOD, create_scratch_dir(spark)
    ).catch_up()


def stream_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each wagon's monthly distance and moving days, updating past months for late-arriving readings."""
    readings = replay_as_file_stream(spark, tables_dir, READINGS)
    return mileage.monthly_usage(
        spark, readings, DEFAULT_PERIOD, create_scratch_dir(spark)
    ).catch_up()


def stream_enrich_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate movement reports and enrich them with cargo attributes."""
    movements = replay_as_file_stream(spark, tables_dir, MOVEMENTS)
    cargo_path = table_path(tables_dir, CARGO)
    return reports.enriched_movements(
        spark, movements, cargo_path, create_scratch_dir(spark)
    ).catch_up()


def stream_running_repair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the running count of distinct unplanned repairs per wagon and month."""
    repairs = replay_as_file_stream(spark, tables_dir, RUNNING_REPAIRS)
    return reports.running_repair_counts(
        spark, repairs, create_scratch_dir(spark)
    ).catch_up()


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score requests as they arrive, using the stored features and the two saved models."""
    work_dir = store_features_and_models(spark, tables_dir)
    requests = replay_as_file_stream(spark, tables_dir, REQUESTS)
    month = DEFAULT_PERIOD.next_month
    return forecasts.scored_requests(
        spark, requests, work_dir, work_dir, month, work_dir
    ).catch_up()


def stream_forecast_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each forecaster's monthly F1 from separate score and label streams."""
    scores = replay_as_file_stream(spark, tables_dir, SCORES)
    labels = replay_as_file_stream(spark, tables_dir, LABELS)
    return forecasts.forecast_quality(
        spark, scores, labels, create_scratch_dir(spark)
    ).catch_up()
