"""Jobs that build the feature, training and scoring tables from raw batches."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from axlecast.domain import DEFAULT_PERIOD, Period
from axlecast.operators.compaction import narrow, infer_narrowest_types
from axlecast.plans import examples, refresh
from axlecast.plans.cleaning import WAGON_MONTH_KEYS
from axlecast.plans.features import aggregate_daily_panel, monthly_features
from axlecast.sources.csv_files import read_validated_csv
from axlecast.sources.deliveries import BatchStore
from axlecast.sources.schemas import FLEET_SOURCES, LABELS, REQUESTS, FleetData
from axlecast.sources.tables import KeyedTable, Table

# Late data arrives within about 45 days, so it mostly affects the last two stored months.
OPEN_MONTHS = 2


def training_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/training_table", partition_by=["label_month"])


def scoring_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/scoring_table")


def get_feature_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/monthly_features",
        WAGON_MONTH_KEYS,
        partition_by=["month"],
    )


def build_training_table(
    spark: SparkSession, raw_dir: str, period: Period, output_dir: str
) -> DataFrame:
    """Join each label to the previous month's features and write the result to ``<output_dir>/training_table``."""
    batch_store = BatchStore(spark, raw_dir)
    labels_df = read_validated_csv(spark, batch_store.folder(LABELS), LABELS)
    training_df = examples.training_table(
        labels_df, monthly_features(batch_store.fleet(), period)
    )
    return training_table(spark, output_dir).replace(training_df)


def build_scoring_table(
    spark: SparkSession,
    raw_dir: str,
    requests_path: str,
    prediction_month: date,
    output_dir: str,
    first_day: date = DEFAULT_PERIOD.start,
) -> DataFrame:
    """Join each request to its features and write the result to ``<output_dir>/scoring_table``.

    Features are computed from ``first_day`` through the day before the prediction month.
    """
    if prediction_month.day != 1:
        raise ValueError(
            f"The prediction month must be given by its first day, not {prediction_month}"
        )
    features_df = monthly_features(
        BatchStore(spark, raw_dir).fleet(),
        Period(first_day, prediction_month - timedelta(1)),
    )
    scoring_df = examples.scoring_table(
        read_validated_csv(spark, requests_path, REQUESTS),
        features_df,
        prediction_month,
    )
    return scoring_table(spark, output_dir).replace(scoring_df)


def refresh_features(
    fleet: FleetData,
    is_new_row: Column,
    batch_tag: str,
    period: Period,
    output_dir: str,
    open_months: int = OPEN_MONTHS,
) -> DataFrame:
    """Upsert a batch into ``<output_dir>/monthly_features`` unless it is already applied, and return the table.

    ``fleet`` holds all rows received so far, and ``is_new_row`` selects those in the batch identified
    by ``batch_tag``. The end of the period may be extended between runs. Only new and changed
    rows are written. ``open_months`` affects performance only, not the result.
    """
    table = get_feature_table(fleet.readings.sparkSession, output_dir)
    if table.has(batch_tag):
        return table.read()

    first_open_month_expr = add_months(F.max("month"), 1 - max(open_months, 1))
    first_open_month = (
        table.read().select(first_open_month_expr).first()[0]
        if table.exists()
        else None
    )
    if first_open_month is None:
        return table.replace(
            refresh.storable_features(aggregate_daily_panel(fleet, period), fleet),
            batch_tag,
        )
    table.upsert(
        refresh.changed_features(
            table.read(), fleet, is_new_row, period, first_open_month
        ),
        batch_tag,
    )
    return table.read()


def refresh_from_deliveries(
    spark: SparkSession, raw_dir: str, period: Period, output_dir: str
) -> DataFrame:
    """Incrementally update ``<output_dir>/monthly_features`` with the batches that arrived since the last run.

    Batch numbers must increase, and a batch must be complete in all sources before it is visible to the job.
    """
    batch_store = BatchStore(spark, raw_dir)
    latest_batch = max(
        batch for source in FLEET_SOURCES for batch in batch_store.batches(source)
    )
    applied_batches = [
        int(version.tag.split("_")[1])
        for version in get_feature_table(spark, output_dir).versions()
        if version.tag
    ]
    is_new_row = col("batch") > max(applied_batches) if applied_batches else lit(True)
    return refresh_features(
        batch_store.fleet(),
        is_new_row,
        f"batch_{latest_batch}_to_{period.end}",
        period,
        output_dir,
    )


def compact_table(spark: SparkSession, table_path: str, output_dir: str) -> DataFrame:
    """Downcast a training table to its narrowest types, write ``<output_dir>/training_table`` and return the types."""
    training_df = Table(spark, table_path).read()
    types_df = Table(spark, f"{output_dir}/column_types").replace(
        infer_narrowest_types(training_df)
    )
    training_table(spark, output_dir).replace(narrow(training_df, types_df))
    return types_df
