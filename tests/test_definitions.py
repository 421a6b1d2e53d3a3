"""Compare every query that can be expressed in SQL with its reference SQL definition."""

import pandas as pd
import pyarrow as pa
import pytest

from axlecast.queries import (
    features,
    forecasters,
    ingestion,
    modelling,
    reports,
    streams,
)
from axlecast.queries.definitions import load_sql_definition
from tests.comparison import assert_same_rows, run_sql
from tests.running import run_ahead

SQL_DEFINITIONS = {
    ingestion.admit_exports: "admitted_exports",
    ingestion.load_deliveries: "load_deliveries",
    ingestion.load_label_files: "load_label_files",
    ingestion.validate_readings: "validate_readings",
    ingestion.validate_submissions: "validate_submissions",
    ingestion.latest_wagon_params: "latest_wagon_params",
    ingestion.wagon_attribute_history: "wagon_attribute_history",
    ingestion.upsert_wagon_params: "upsert_wagon_params",
    ingestion.clean_planned_repairs: "clean_planned_repairs",
    ingestion.running_repair_counts: "running_repair_counts",
    ingestion.enrich_movements: "enrich_movements",
    ingestion.profile_raw_ranges: "profile_raw_ranges",
    ingestion.encode_categories: "encode_categories",
    features.fill_daily_mileage: "fill_daily_mileage",
    features.fill_mileage_past_only: "fill_mileage_past_only",
    features.daily_panel: "daily_panel",
    features.monthly_usage: "monthly_usage",
    features.monthly_usage_past_only: "monthly_usage_past_only",
    features.monthly_payload: "monthly_payload",
    features.monthly_repair_counts: "monthly_repair_counts",
    features.monthly_wagon_attributes: "monthly_wagon_attributes",
    features.monthly_features: "monthly_features",
    features.build_training_table: "training_table",
    features.build_scoring_table: "scoring_table",
    features.refresh_monthly_features: "refreshed_features",
    features.feature_matrix: "feature_matrix",
    features.compact_training_table: "training_table_types",
    reports.panel_fanout_audit: "panel_fanout_audit",
    reports.unmatched_wagons: "unmatched_wagons",
    reports.reading_gaps: "reading_gaps",
    reports.month_end_leakage: "month_end_leakage",
    reports.mileage_resets: "mileage_resets",
    reports.label_repair_agreement: "label_repair_agreement",
    reports.label_conflicts: "label_conflicts",
    reports.leakage_effect: "leakage_effect",
    reports.feature_drift: "feature_drift",
    reports.mileage_runout: "mileage_runout",
    reports.cargo_haulage: "cargo_haulage",
    reports.fleet_utilization: "fleet_utilization",
    reports.repair_rate_by_mileage_decile: "repair_rate_by_mileage_decile",
    reports.mileage_baseline_quality: "mileage_baseline_quality",
    forecasters.export_decisions: "export_decisions",
    forecasters.average_precision: "average_precision",
    forecasters.f1_by_wagon_type: "f1_by_wagon_type",
    forecasters.threshold_sweep: "threshold_sweep",
    forecasters.best_thresholds: "best_thresholds",
    forecasters.classification_report: "classification_report",
    forecasters.score_stability: "score_stability",
    forecasters.score_calibration: "score_calibration",
    forecasters.threshold_carryover: "threshold_carryover",
    forecasters.grade_submissions: "grade_submissions",
    modelling.class_weights: "class_weights",
    streams.stream_latest_mileage: "latest_mileage",
    streams.stream_monthly_usage: "monthly_distance",
    streams.stream_enrich_movements: "distinct_movements",
    streams.stream_running_repair_counts: "distinct_repair_counts",
    streams.stream_forecast_quality: "monthly_forecast_quality",
}


@pytest.fixture(scope="module")
def on_small_tables(spark, small_tables):
    with run_ahead(spark, small_tables, SQL_DEFINITIONS) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def on_odd_tables(slicing_spark, odd_tables):
    with run_ahead(slicing_spark, odd_tables, SQL_DEFINITIONS) as get_result:
        yield get_result


def test_point_in_time_features_match_month_end_snapshots(slicing_spark, odd_tables):
    def compute_features_as_of(cutoff):
        params_sql = f"""SELECT p.* FROM wagon_params p JOIN wagon_param_dates USING (seq) WHERE valid_from <= '{cutoff}'
                       QUALIFY row_number() OVER (PARTITION BY wagnum ORDER BY valid_from DESC, seq DESC) = 1"""
        return run_sql(
            f"FROM ({load_sql_definition('monthly_features')}) WHERE last_day(month) = '{cutoff}'",
            odd_tables,
            mileage_readings=run_sql(
                f"FROM mileage_readings WHERE repdate <= '{cutoff}'", odd_tables
            ),
            wagon_params=run_sql(params_sql, odd_tables),
        )

    expected = pa.concat_tables(
        map(
            compute_features_as_of,
            pd.date_range("2022-08-01", "2023-02-28", freq="ME").date,
        )
    )
    assert_same_rows(features.past_only_features(slicing_spark, odd_tables), expected)
