"""Filtering and deduplication of the raw sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    month,
    sha2,
    struct,
    when,
)

from axlecast.domain import Period
from axlecast.functions.checks import is_month_start, truncate_to_month
from axlecast.functions.decisions import to_flag
from axlecast.operators.dedup import keep_latest_per_key
from axlecast.operators.joins import join_small_dimension
from axlecast.operators.lanes import partition_local_keys
from axlecast.sources.schemas import CARGO_ATTRIBUTES, WAGON_ATTRIBUTES

WAGON_DAY_KEYS = ["wagnum", "repdate"]
WAGON_MONTH_KEYS = ["wagnum", "month"]
REPORT_COLUMNS = ["wagnum", "repdate", "isload", "fr_id", "last_fr_id"]


def drop_null_wagons(df: DataFrame) -> DataFrame:
    return df.where(col("wagnum").isNotNull())


def distinct_wagons(df: DataFrame) -> DataFrame:
    """Return the distinct wagons in a source. The fleet is defined as the wagons with a reading on any date."""
    return drop_null_wagons(df).select("wagnum").distinct()


def wagon_months(wagons: DataFrame, period: Period) -> DataFrame:
    return wagons.withColumn("month", explode(period.months()))


def is_valid_in_period(period: Period, date_col: str) -> Column:
    """Check that a row's date is within the period and its ``month`` column matches that date's month number."""
    return period.contains(date_col) & (col("month") == month(date_col))


def filter_valid_readings(readings: DataFrame, period: Period) -> DataFrame:
    """Return the readings used in the daily panel, including duplicates and null values."""
    return (
        drop_null_wagons(readings)
        .where(is_valid_in_period(period, "repdate"))
        .select(*WAGON_DAY_KEYS, "seq", "ost_prob")
    )


def filter_non_null_readings(readings: DataFrame, period: Period) -> DataFrame:
    return filter_valid_readings(readings, period).where(col("ost_prob").isNotNull())


def latest_params(params: DataFrame) -> DataFrame:
    """Return each wagon's latest attributes by arrival order, nulls included, and its number of ``versions``."""
    versions = drop_null_wagons(params).select("wagnum", "seq", *WAGON_ATTRIBUTES)
    return keep_latest_per_key(
        versions, ["wagnum"], "seq", count("*").alias("versions")
    )


def attribute_history(params: DataFrame, param_dates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of wagon attributes, from ``valid_from`` to ``valid_to`` (null for the current row).

    Only the latest version of each day is kept, and unchanged versions start no new interval. That leaves at most
    one row per wagon and day, so window partitions stay small.
    """
    dated_params = (
        drop_null_wagons(params)
        .drop("batch")
        .join(param_dates.where(col("valid_from").isNotNull()), "seq")
    )
    wagon_window = Window.partitionBy("wagnum").orderBy("valid_from")
    attributes = struct(*WAGON_ATTRIBUTES)
    return (
        keep_latest_per_key(dated_params, ["wagnum", "valid_from"], "seq")
        .withColumn(
            "is_change", ~attributes.eqNullSafe(lag(attributes).over(wagon_window))
        )
        .where("is_change")
        .withColumn("valid_to", date_sub(lead("valid_from").over(wagon_window), 1))
        .select("wagnum", "valid_from", "valid_to", "seq", *WAGON_ATTRIBUTES)
    )


def upsert_params(existing: DataFrame, updates: DataFrame, batch_id: int) -> DataFrame:
    """Upsert a batch into the wagon table, tracking each wagon's first and last batch and its number of ``changes``."""
    attributes = struct(*WAGON_ATTRIBUTES)
    old = col("old")
    new = col("new")
    joined = existing.select(
        "wagnum", attributes.alias("old"), "first_batch", "last_batch", "changes"
    ).join(
        latest_params(updates).select("wagnum", attributes.alias("new")),
        "wagnum",
        "full",
    )
    return joined.select(
        "wagnum",
        *(coalesce(new, old)[name].alias(name) for name in WAGON_ATTRIBUTES),
        coalesce("first_batch", lit(batch_id)).alias("first_batch"),
        when(new.isNotNull(), batch_id)
        .otherwise(col("last_batch"))
        .alias("last_batch"),
        # Struct comparison treats null fields as equal.
        (coalesce("changes", lit(0)) + to_flag(old != new)).alias("changes"),
    )


def clean_planned_repairs(planned_repairs: DataFrame) -> DataFrame:
    """Keep the latest record per wagon and day, flagging whether the sending and repair stations are the same."""
    columns = ["seq", "wagnum", "rem_month", "month", "st_id_send", "st_id_rem"]
    is_same_station = coalesce(col("st_id_send") == col("st_id_rem"), lit(False))
    latest_repairs = keep_latest_per_key(
        drop_null_wagons(planned_repairs).select(*columns),
        ["wagnum", "rem_month"],
        "seq",
    )
    return latest_repairs.select(*columns, is_same_station.alias("st_send_prem_eq"))


def planned_repair_days(planned_repairs: DataFrame, period: Period) -> DataFrame:
    """Return the wagon-days in the period whose latest repair record has a ``month`` matching its date."""
    repairs = clean_planned_repairs(planned_repairs).where(
        is_valid_in_period(period, "rem_month")
    )
    return repairs.select("wagnum", col("rem_month").alias("repdate"))


def distinct_running_repairs(running_repairs: DataFrame) -> DataFrame:
    """Deduplicate the dated unplanned repairs. Remarks can be very long, so their SHA-256 is shuffled instead."""
    dated_repairs = drop_null_wagons(running_repairs).where(
        col("rem_month").isNotNull()
    )
    return (
        dated_repairs.drop("batch").withColumn("remark", sha2("remark", 256)).distinct()
    )


def running_repair_counts(running_repairs: DataFrame) -> DataFrame:
    """Count unplanned repairs per wagon and month. The ``curr_repair_count`` feature counts only those dated the 1st."""
    return (
        distinct_running_repairs(running_repairs)
        .groupBy("wagnum", truncate_to_month("rem_month").alias("month"))
        .agg(
            count("*").alias("repair_count"),
            count_if(is_month_start("rem_month")).alias("curr_repair_count"),
        )
    )


def movement_reports(movements: DataFrame, period: Period | None = None) -> DataFrame:
    """Select the wagon load columns of the movement reports, ignoring the reporting station."""
    reports = (
        drop_null_wagons(movements)
        .withColumnRenamed("plan_date", "repdate")
        .select(*REPORT_COLUMNS, "seq")
    )
    return reports.where(period.contains("repdate")) if period else reports


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the earliest ``seq`` of each as ``first_seq``."""
    return reports.groupBy(*partition_local_keys(reports, REPORT_COLUMNS)).agg(
        F.min("seq").alias("first_seq")
    )


def cargo_variants(cargo: DataFrame) -> DataFrame:
    """Return the distinct attribute combinations of each cargo. A null id is treated as a separate cargo."""
    return cargo.select("fr_id", *CARGO_ATTRIBUTES).distinct()


def join_cargo(reports: DataFrame, cargo: DataFrame) -> DataFrame:
    """Left-join cargo attributes, giving one row per report and cargo variant, or null attributes if unmatched."""
    return join_small_dimension(
        reports, cargo_variants(cargo), ["fr_id"], null_safe=True
    )


def with_movement_row_counts(reports: DataFrame, cargo: DataFrame) -> DataFrame:
    """Add ``movement_rows``: the number of rows ``join_cargo`` would produce for the report."""
    variant_counts = (
        cargo_variants(cargo).groupBy("fr_id").agg(count("*").alias("movement_rows"))
    )
    return join_small_dimension(
        reports, variant_counts, ["fr_id"], null_safe=True
    ).fillna(1, ["movement_rows"])


def enrich_movements(movements: DataFrame, cargo: DataFrame) -> DataFrame:
    """Return the deduplicated reports for all dates, joined with their cargo attributes."""
    enriched = join_cargo(deduplicate_reports(movement_reports(movements)), cargo)
    return enriched.select(*REPORT_COLUMNS, *CARGO_ATTRIBUTES, "first_seq")
