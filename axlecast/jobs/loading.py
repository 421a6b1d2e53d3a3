"""Ingestion jobs that load, validate, upsert and encode raw batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from axlecast.domain import TARGETS, Period
from axlecast.operators.compaction import build_dictionary, encode
from axlecast.operators.joins import union_all
from axlecast.plans import validation
from axlecast.plans.cleaning import upsert_params
from axlecast.plans.validation import OK
from axlecast.session import run_concurrently, create_small_dataframe
from axlecast.sources.csv_files import read_validated_csv
from axlecast.sources.deliveries import BatchStore
from axlecast.sources.schemas import (
    FLEET_SOURCES,
    LABELS,
    PARAMS,
    REQUESTS,
    WAGONS,
    Source,
)
from axlecast.sources.tables import Table

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_CATEGORICAL_ATTRIBUTES = ("rod_id", "ownertype", "design")


def load_deliveries(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Append each new batch to ``<output_dir>/<source>`` and return a load report for the stored tables."""
    batch_store = BatchStore(spark, raw_dir)
    # List batches up front so a missing source fails the job before anything is loaded.
    batches_by_source = {
        source: batch_store.batches(source) for source in FLEET_SOURCES
    }

    def load_source(source: Source) -> DataFrame:
        table = Table(spark, f"{output_dir}/{source.name}")
        for batch in batches_by_source[source]:
            if not table.has(f"batch-{batch}"):
                table.append(
                    batch_store.read(source, [batch], required=[source.key]),
                    f"batch-{batch}",
                )
        return table.read() if table.exists() else batch_store.read(source, [])

    return _build_load_report(
        dict(
            zip(
                FLEET_SOURCES,
                run_concurrently(spark, load_source, FLEET_SOURCES),
                strict=True,
            )
        )
    )


def _build_load_report(dfs_by_source: Mapping[Source, DataFrame]) -> DataFrame:
    """Count the rows, null-key rows, distinct keys and first-seen keys per source and batch."""
    keys_df = union_all(
        df.select(
            lit(source.name).alias("source"), "batch", col(source.key).alias("key")
        )
        for source, df in dfs_by_source.items()
    )
    has_key = col("key").isNotNull()
    return (
        keys_df.groupBy("source", "key", "batch")
        .agg(count("*").alias("rows"))
        .withColumn(
            "first_batch", F.min("batch").over(Window.partitionBy("source", "key"))
        )
        .groupBy("source", "batch")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(has_key, 0).otherwise(col("rows"))).alias("null_key_rows"),
            count("key").alias("key_count"),
            count_if(has_key & (col("batch") == col("first_batch"))).alias(
                "new_key_count"
            ),
        )
    )


def load_label_files(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Validate the label and request files and return all stored rows with their ``status``.

    Valid rows are written to ``<output_dir>/labels`` and ``<output_dir>/requests``, and invalid rows to
    ``<output_dir>/quarantine``. Values that do not match their column's type are read as null.
    """
    batch_store = BatchStore(spark, raw_dir)
    labels_df, requests_df = (
        read_validated_csv(spark, batch_store.folder(source), source, lenient=True)
        for source in (LABELS, REQUESTS)
    )
    validated_dfs = {
        "labels": validation.check_labels(labels_df),
        "requests": validation.check_requests(requests_df),
    }
    validated_dfs = {
        name: df.withColumn("source", lit(name)) for name, df in validated_dfs.items()
    }

    is_valid = col("status") == OK
    outputs = {name: df.where(is_valid) for name, df in validated_dfs.items()}
    outputs["quarantine"] = union_all(validated_dfs.values()).where(~is_valid)
    stored_dfs = run_concurrently(
        spark,
        lambda name: Table(spark, f"{output_dir}/{name}").replace(outputs[name]),
        outputs,
    )
    return union_all(stored_dfs).select(
        "source", "seq", "wagnum", "month", *TARGETS, "status"
    )


def _write_validated_rows(
    validated_df: DataFrame, is_valid: Column, path: str
) -> DataFrame:
    """Write rows to the ``outcome=accepted`` and ``outcome=quarantined`` partitions in one pass and one commit."""
    outcome = when(is_valid, ACCEPTED).otherwise(QUARANTINED)
    return Table(validated_df.sparkSession, path, partition_by=["outcome"]).replace(
        validated_df.withColumn("outcome", outcome)
    )


def validate_readings(
    readings_df: DataFrame, period: Period, output_dir: str
) -> DataFrame:
    """Write the readings partitioned by validation outcome and return the quarantined rows with their ``reason``."""
    validated_df = validation.check_readings(readings_df, period)
    stored_df = _write_validated_rows(
        validated_df, col("reason").isNull(), f"{output_dir}/checked_readings"
    )
    return stored_df.where(col("outcome") == QUARANTINED).select(
        "seq", "batch", "wagnum", "repdate", "reason"
    )


def validate_submissions(submissions_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the parsed rows partitioned by outcome, keeping the raw text of quarantined rows, and return all rows."""
    validated_df = validation.check_submissions(submissions_df)
    is_valid = col("status") == OK
    raw_text_cols = {
        name: when(~is_valid, col(name))
        for name in validated_df.columns
        if name.endswith("_text")
    }
    stored_df = _write_validated_rows(
        validated_df.withColumns(raw_text_cols),
        is_valid,
        f"{output_dir}/checked_submissions",
    )
    return stored_df.drop("outcome", *raw_text_cols)


def upsert_wagon_params(
    spark: SparkSession, raw_dir: str, output_dir: str
) -> DataFrame:
    """Upsert each pending batch of wagon attributes into ``<output_dir>/wagons``, oldest first.

    A batch covers most wagons, so each upsert rewrites the whole table. The same commit records
    the batch as applied.
    """
    batch_store = BatchStore(spark, raw_dir)
    table = Table(spark, f"{output_dir}/wagons")
    applied_batches = {
        int(version.tag.removeprefix("batch-")) for version in table.versions()
    }
    pending_batches = [
        batch for batch in batch_store.batches(PARAMS) if batch not in applied_batches
    ]
    if (
        pending_batches
        and applied_batches
        and pending_batches[0] < max(applied_batches)
    ):
        raise ValueError(
            f"Batch {pending_batches[0]} came after batch {max(applied_batches)} was applied; rebuild in a new folder"
        )

    wagons_df = (
        table.read()
        if applied_batches
        else create_small_dataframe(spark, [], WAGONS.schema)
    )
    for batch in pending_batches:
        wagons_df = table.replace(
            upsert_params(wagons_df, batch_store.read(PARAMS, [batch]), batch),
            f"batch-{batch}",
        )
    return wagons_df


def encode_categories(params_df: DataFrame, output_dir: str) -> DataFrame:
    """Dictionary-encode the categorical attributes, write the dictionary and return the encoded rows."""
    table = Table(params_df.sparkSession, f"{output_dir}/category_dictionary")
    dictionary_df = table.replace(build_dictionary(params_df, _CATEGORICAL_ATTRIBUTES))
    return encode(params_df, dictionary_df, _CATEGORICAL_ATTRIBUTES)
