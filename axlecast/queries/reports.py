"""Data quality audits and fleet reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlecast.domain import DEFAULT_PERIOD
from axlecast.plans import audits, fleet_reports
from axlecast.plans.features import mileage_and_attributes, monthly_features
from axlecast.sources.schemas import (
    LABELS,
    MOVEMENTS,
    PARAMS,
    PLANNED_REPAIRS,
    READINGS,
    REQUESTS,
)
from axlecast.sources.snapshot import read_fleet, read_table, read_tables


def panel_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the wagon-days with more than one row in the daily panel."""
    return audits.panel_fanout(read_fleet(spark, tables_dir), DEFAULT_PERIOD)


def unmatched_wagons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return wagons that are missing readings or attributes, with the affected row count per source."""
    return audits.unmatched_wagons(
        read_fleet(spark, tables_dir), *read_tables(spark, tables_dir, LABELS, REQUESTS)
    )


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each range of consecutive days for which a wagon's mileage must be imputed."""
    return audits.reading_gaps(read_table(spark, tables_dir, READINGS), DEFAULT_PERIOD)


def month_end_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the wagon-months whose month-end mileage is backfilled from a later month, causing data leakage."""
    return audits.month_end_leakage(
        read_table(spark, tables_dir, READINGS), DEFAULT_PERIOD
    )


def mileage_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each increase in a mileage counter, with the latest planned repair that could explain it."""
    return audits.mileage_resets(
        *read_tables(spark, tables_dir, READINGS, PLANNED_REPAIRS), DEFAULT_PERIOD
    )


def label_repair_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure agreement between labels and recorded planned repairs, per horizon and month."""
    return audits.label_repair_agreement(
        *read_tables(spark, tables_dir, LABELS, PLANNED_REPAIRS)
    )


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the wagon-months with conflicting duplicate labels, which add label noise to training."""
    return audits.label_conflicts(read_table(spark, tables_dir, LABELS))


def leakage_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how backfilling month-end mileage from later readings changes its predictive power for repairs."""
    return audits.leakage_effect(
        *read_tables(spark, tables_dir, LABELS, READINGS), DEFAULT_PERIOD
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each feature's drift between the training months and the month used as forecast input."""
    return audits.feature_drift(
        monthly_features(read_fleet(spark, tables_dir), DEFAULT_PERIOD), DEFAULT_PERIOD
    )


def mileage_runout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the days until each wagon's remaining mileage runs out at its recent usage rate."""
    return fleet_reports.mileage_runout(
        read_table(spark, tables_dir, READINGS), DEFAULT_PERIOD
    )


def cargo_haulage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report total mileage, typical daily distance and the top wagon by distance, per cargo and month."""
    return fleet_reports.cargo_haulage(
        *read_tables(spark, tables_dir, READINGS, MOVEMENTS), DEFAULT_PERIOD
    )


def fleet_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate utilization, age and repair volume by wagon type, ownership type and month."""
    return fleet_reports.fleet_utilization(
        monthly_features(read_fleet(spark, tables_dir), DEFAULT_PERIOD)
    )


def repair_rate_by_mileage_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return next-month repair rates by decile of remaining mileage."""
    labels, readings, params = read_tables(spark, tables_dir, LABELS, READINGS, PARAMS)
    return fleet_reports.repair_rate_by_mileage_decile(
        labels, mileage_and_attributes(readings, params, DEFAULT_PERIOD)
    )


def mileage_baseline_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the remaining mileage ratio alone as a repair predictor, the baseline a model must outperform."""
    labels, readings, params = read_tables(spark, tables_dir, LABELS, READINGS, PARAMS)
    return fleet_reports.mileage_baseline_quality(
        labels, mileage_and_attributes(readings, params, DEFAULT_PERIOD)
    )


def approx_wagons_per_cargo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the approximate distinct wagon count for each cargo, per month and overall."""
    return fleet_reports.approx_wagons_per_cargo(
        read_table(spark, tables_dir, MOVEMENTS), DEFAULT_PERIOD
    )


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate daily distance quantiles per wagon type and month, to detect implausible counter jumps."""
    return fleet_reports.approx_distance_quantiles(
        *read_tables(spark, tables_dir, READINGS, PARAMS), DEFAULT_PERIOD
    )
