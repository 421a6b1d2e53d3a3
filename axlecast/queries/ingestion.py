"""Queries that load, validate and clean the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from axlecast.domain import DEFAULT_PERIOD
from axlecast.jobs import intake, loading
from axlecast.operators.compaction import compute_numeric_ranges
from axlecast.operators.joins import union_all
from axlecast.plans import cleaning
from axlecast.scratch import create_scratch_dir
from axlecast.sources import schemas
from axlecast.sources.replay import replay_as_batches, as_exports
from axlecast.sources.snapshot import read_table, read_tables


def admit_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the intake job: number exported rows by batch, file and position, and cast them to the declared types."""
    return intake.admit_exports(
        spark, as_exports(spark, tables_dir), create_scratch_dir(spark)
    )


def load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six fleet sources batch by batch and return row and key counts per batch."""
    raw_dir = replay_as_batches(spark, tables_dir, schemas.FLEET_SOURCES)
    return loading.load_deliveries(spark, raw_dir, create_scratch_dir(spark))


def load_label_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read labels and requests from CSV, assign each row a status and quarantine invalid rows."""
    raw_dir = replay_as_batches(spark, tables_dir, [schemas.LABELS, schemas.REQUESTS])
    return loading.load_label_files(spark, raw_dir, create_scratch_dir(spark))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the readings that the daily panel would drop, impute or double-count, with the reason for each."""
    readings = read_table(spark, tables_dir, schemas.READINGS)
    return loading.validate_readings(
        readings, DEFAULT_PERIOD, create_scratch_dir(spark)
    )


def validate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each line of the submitted forecasts and classify it as malformed, superseded or valid."""
    return loading.validate_submissions(
        read_table(spark, tables_dir, schemas.SUBMISSIONS), create_scratch_dir(spark)
    )


def latest_wagon_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest attributes for each wagon, by arrival order."""
    return cleaning.latest_params(read_table(spark, tables_dir, schemas.PARAMS))


def wagon_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each wagon's attribute history as validity intervals (SCD Type 2) for point-in-time lookups."""
    return cleaning.attribute_history(
        *read_tables(spark, tables_dir, schemas.PARAMS, schemas.PARAM_DATES)
    )


def upsert_wagon_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the attribute batches in order and return the wagon table with each wagon's change count."""
    raw_dir = replay_as_batches(spark, tables_dir, [schemas.PARAMS])
    return loading.upsert_wagon_params(spark, raw_dir, create_scratch_dir(spark))


def clean_planned_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest record for each planned repair, flagging repairs done at the sending station."""
    return cleaning.clean_planned_repairs(
        read_table(spark, tables_dir, schemas.PLANNED_REPAIRS)
    )


def running_repair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct unplanned repairs per wagon and month, both in total and as counted by the features."""
    return cleaning.running_repair_counts(
        read_table(spark, tables_dir, schemas.RUNNING_REPAIRS)
    )


def enrich_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate movement reports and enrich them with cargo attributes."""
    return cleaning.enrich_movements(
        *read_tables(spark, tables_dir, schemas.MOVEMENTS, schemas.CARGO)
    )


def profile_raw_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the value range and missing values of every numeric column in the six fleet sources."""
    return union_all(
        compute_numeric_ranges(read_table(spark, tables_dir, source)).select(
            lit(source.name).alias("source"), "*"
        )
        for source in schemas.FLEET_SOURCES
    ).drop("column_type")


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each attribute row's wagon type, ownership type and design using a persisted dictionary."""
    encoded = loading.encode_categories(
        read_table(spark, tables_dir, schemas.PARAMS), create_scratch_dir(spark)
    )
    return encoded.select(
        "seq", "wagnum", "rod_id_code", "ownertype_code", "design_code"
    )
