"""Compute the 28 features for each fleet wagon and month."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    last_day,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from axlecast.domain import (
    SPECIFICATION_FEATURES,
    FEATURES,
    USAGE_FEATURES,
    WEAR_FEATURES,
    Period,
)
from axlecast.functions.checks import truncate_to_month
from axlecast.functions.decisions import to_flag
from axlecast.functions.mileage import mileage_limit, mean_daily_speed, years_between
from axlecast.operators.joins import SizedDimension, union_all
from axlecast.operators.lanes import PARTITION_ID_COLUMN, partition_local_keys
from axlecast.plans import cleaning, panel
from axlecast.plans.cleaning import WAGON_DAY_KEYS, WAGON_MONTH_KEYS
from axlecast.plans.month_ends import month_end_mileage
from axlecast.scratch import Workspace
from axlecast.sources.schemas import FleetData


def _when_moving(col_name: str) -> Column:
    return when(col("distance") > 0, col(col_name))


def _usage_aggregates(rows_per_entry: Column) -> dict[str, Column]:
    distance = _when_moving("distance")
    distance_stats = {
        "max": F.max(distance),
        "min": F.min(distance),
        "avg": avg(distance),
        "std": stddev_samp(distance),
    }
    return {
        "days_zero_speed": F.sum(rows_per_entry) - count(distance),
        "days_speed_non_zero": count(distance),
        **{
            f"speed_day_{name}": mean_daily_speed(value)
            for name, value in distance_stats.items()
        },
        "distance_sum": F.sum(distance),
        **{
            f"distance_day_{name}": distance_stats[name]
            for name in ("min", "max", "avg", "std")
        },
    }


def _payload_aggregates() -> dict[str, Column]:
    return {
        "days_payload": F.sum(_when_moving("isload")),
        "uniq_payload": count_distinct(_when_moving("fr_id")),
    }


def _month_end_mileage(period: Period) -> Column:
    return F.max(when(panel.is_last_entry_of_month(period), col("ost_prob"))).alias(
        "month_ost_prob"
    )


def _aggregate_by_month(
    daily_df: DataFrame, aggregates: Mapping[str, Column], *extra_aggregates: Column
) -> DataFrame:
    """Aggregate daily rows by wagon and month, replacing null results of ``aggregates`` with 0."""
    return (
        daily_df.groupBy(
            *partition_local_keys(daily_df, ["wagnum"]),
            truncate_to_month("repdate").alias("month"),
        )
        .agg(
            *(coalesce(expr, lit(0)).alias(name) for name, expr in aggregates.items()),
            *extra_aggregates,
        )
        .drop(PARTITION_ID_COLUMN)
    )


def monthly_usage(readings: DataFrame, params: DataFrame, period: Period) -> DataFrame:
    """Compute monthly idle and moving day counts, speed and distance on moving days, and remaining mileage."""
    return _usage_features(
        panel.mileage_series(readings, period).entries, params, period
    )


def monthly_usage_past_only(
    readings: DataFrame, params: DataFrame, period: Period
) -> DataFrame:
    """Compute ``monthly_usage`` from point-in-time mileage, using no future readings and counting each day once."""
    daily_mileage = panel.fill_mileage_past_only(readings, period).withColumn(
        "closes_day", lit(True)
    )
    return _usage_features(daily_mileage, params, period)


def _usage_features(entries: DataFrame, params: DataFrame, period: Period) -> DataFrame:
    monthly_df = _aggregate_by_month(
        entries, _usage_aggregates(lit(1)), _month_end_mileage(period)
    )
    return _with_attributes(monthly_df, cleaning.latest_params(params)).select(
        *WAGON_MONTH_KEYS, *USAGE_FEATURES
    )


def monthly_payload(
    readings: DataFrame, movements: DataFrame, period: Period
) -> DataFrame:
    """Count loaded moving days and distinct cargo types on moving days, per wagon and month."""
    entries = panel.mileage_series(
        readings, period, day_facts=panel.first_loads(movements, period)
    ).entries
    return _aggregate_by_month(entries, _payload_aggregates())


def count_rows_per_day(
    readings: DataFrame, reports: DataFrame, cargo: DataFrame
) -> DataFrame:
    """Count ``reading_rows``, ``movement_rows`` and the resulting ``panel_rows`` per wagon-day with a reading or report."""
    return (
        union_all(
            [
                readings,
                cleaning.with_movement_row_counts(
                    cleaning.deduplicate_reports(reports), cargo
                ),
            ]
        )
        .fillna(0, ["movement_rows"])
        .groupBy(*WAGON_DAY_KEYS)
        .agg(
            count("seq").alias("reading_rows"),
            F.sum("movement_rows").alias("movement_rows"),
        )
        .withColumn(
            "panel_rows",
            panel.at_least_one("reading_rows") * panel.at_least_one("movement_rows"),
        )
    )


def monthly_repair_counts(fleet: FleetData, period: Period) -> DataFrame:
    """Count planned repair days, their panel rows and unplanned repairs per wagon and month, defaulting to 0."""
    workspace = Workspace.lasting(fleet.readings.sparkSession)
    repair_days = SizedDimension.store(
        cleaning.planned_repair_days(fleet.planned_repairs, period), workspace
    )

    def filter_to_repair_days(df: DataFrame) -> DataFrame:
        return repair_days.join_to(df, WAGON_DAY_KEYS, "left_semi")

    daily_row_counts = count_rows_per_day(
        filter_to_repair_days(cleaning.filter_valid_readings(fleet.readings, period)),
        filter_to_repair_days(cleaning.movement_reports(fleet.movements, period)),
        fleet.cargo,
    )
    planned_counts = _aggregate_by_month(
        repair_days.rows.join(daily_row_counts, WAGON_DAY_KEYS, "left"),
        {
            "repair_days": count("*"),
            "plan_repair_count_month": F.sum(panel.at_least_one("panel_rows")),
        },
    )
    wagon_months = cleaning.wagon_months(
        cleaning.distinct_wagons(fleet.readings), period
    )
    monthly_counts = wagon_months.join(planned_counts, WAGON_MONTH_KEYS, "left").fillna(
        0, ["repair_days", "plan_repair_count_month"]
    )
    return _with_running_repair_counts(monthly_counts, fleet.running_repairs)


def _with_running_repair_counts(
    monthly_df: DataFrame, running_repairs: DataFrame
) -> DataFrame:
    repair_counts = cleaning.running_repair_counts(running_repairs).drop("repair_count")
    return monthly_df.join(repair_counts, WAGON_MONTH_KEYS, "left").fillna(
        0, ["curr_repair_count"]
    )


def _with_attributes(monthly_df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join attributes keyed by wagon or wagon-month, and derive features from them and the month-end mileage."""
    join_keys = [name for name in WAGON_MONTH_KEYS if name in attributes.columns]
    # Compute is_probeg before the join so that it stays null for wagons without attributes.
    attributes = attributes.withColumn("is_probeg", to_flag(col("norma_km") == 0))
    remaining_mileage = coalesce(
        "month_ost_prob", mileage_limit(col("norma_km")), lit(0.0)
    )
    remaining_service_years = years_between("month", "srok_sl")
    return monthly_df.join(attributes, join_keys, "left").withColumns(
        {
            "max_ost_prob": remaining_mileage,
            "ost_percent": when(col("is_probeg") == 1, 1.0).otherwise(
                try_divide(remaining_mileage, "norma_km")
            ),
            "last_age": remaining_service_years,
            "age": years_between("date_build", "month"),
            "over_age": to_flag(remaining_service_years < 0),
        }
    )


def mileage_and_attributes(
    readings: DataFrame, params: DataFrame, period: Period
) -> DataFrame:
    """Compute the month-end mileage ``max_ost_prob`` and the 12 attribute features without building the daily panel."""
    monthly_df = _with_attributes(
        month_end_mileage(readings, period), cleaning.latest_params(params)
    )
    return monthly_df.select(
        *WAGON_MONTH_KEYS, "max_ost_prob", *SPECIFICATION_FEATURES, *WEAR_FEATURES
    )


def aggregate_daily_panel(fleet: FleetData, period: Period) -> DataFrame:
    """Compute the daily panel aggregates that the features need, per fleet wagon and month.

    The panel repeats each mileage entry once per movement report on that day. Those rows are counted
    rather than materialized, so a single aggregation over the mileage entries yields all metrics.
    """
    return _aggregate_entries(panel.entries_with_events(fleet, period), period)


def _aggregate_entries(entries: DataFrame, period: Period) -> DataFrame:
    panel_row_count = panel.at_least_one("movement_rows")
    repair_aggregates = {
        "plan_repair_count_month": F.sum(when(col("planned_repair"), panel_row_count))
    }
    return _aggregate_by_month(
        entries,
        {
            **_usage_aggregates(panel_row_count),
            **repair_aggregates,
            **_payload_aggregates(),
        },
        _month_end_mileage(period),
    )


def assemble_features(monthly_aggregates: DataFrame, fleet: FleetData) -> DataFrame:
    """Add the attribute and unplanned repair features to the output of ``aggregate_daily_panel``."""
    with_attributes = _with_attributes(
        monthly_aggregates, cleaning.latest_params(fleet.params)
    )
    return _with_running_repair_counts(with_attributes, fleet.running_repairs)


def monthly_features(fleet: FleetData, period: Period) -> DataFrame:
    """Compute all features and the corresponding ``month_to_predict`` per fleet wagon and month."""
    return _select_feature_columns(
        assemble_features(aggregate_daily_panel(fleet, period), fleet)
    )


def point_in_time_features(
    fleet: FleetData, param_dates: DataFrame, period: Period
) -> DataFrame:
    """Compute ``monthly_features`` as of the last day of each month, for all months in one pass.

    A wagon is included from the month of its first dated reading. Gaps at the end of a month are forward-filled,
    and attributes come from the version valid at month end.
    """
    first_reading_dates = (
        cleaning.drop_null_wagons(fleet.readings)
        .groupBy("wagnum")
        .agg(F.min("repdate").alias("first_day"))
    )
    events = panel.aggregate_daily_events(
        panel.period_reports(fleet.movements, period), fleet, period
    )
    counter = replace(panel.MILEAGE_COUNTER, sees_later_months=False)
    entries = counter.fill_days(
        cleaning.filter_valid_readings(fleet.readings, period),
        first_reading_dates,
        period,
        events,
    ).entries
    monthly_aggregates = _aggregate_entries(
        entries.where(col("first_day") <= last_day("repdate")), period
    )

    def is_valid_at_month_end(month: Column) -> Column:
        return last_day(month).between(
            col("valid_from"), coalesce("valid_to", last_day(month))
        )

    history = cleaning.attribute_history(fleet.params, param_dates)
    monthly_attributes = history.withColumn(
        "month", explode(F.filter(period.months(), is_valid_at_month_end))
    )
    return _select_feature_columns(
        _with_running_repair_counts(
            _with_attributes(monthly_aggregates, monthly_attributes),
            fleet.running_repairs,
        )
    )


def _select_feature_columns(features: DataFrame) -> DataFrame:
    return features.select(
        *WAGON_MONTH_KEYS, *FEATURES, add_months("month", 1).alias("month_to_predict")
    )
