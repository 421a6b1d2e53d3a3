"""Check physical plans for operators, scans and shuffles that would limit scalability."""

import re

import pytest

from axlecast.domain import DEFAULT_PERIOD
from axlecast.plans.features import aggregate_daily_panel
from axlecast.queries import features, forecasters, reports
from axlecast.sources.schemas import FLEET_SOURCES
from axlecast.sources.snapshot import read_fleet


def physical_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    "query",
    [
        features.monthly_features,
        features.daily_panel,
        reports.mileage_resets,
        forecasters.threshold_sweep,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_tables, query
):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition",
        physical_plan(query(spark, small_tables)),
    )


def test_monthly_features_use_one_window_with_pushdown_and_column_pruning(
    spark, small_tables
):
    plan = physical_plan(features.monthly_features(spark, small_tables))
    assert len(re.findall(r"^\(\d+\) Window", plan, re.MULTILINE)) == 1
    # The second scan of the readings selects only the column that identifies the fleet's wagons.
    assert [plan.count(f"/{source.name}.parquet") for source in FLEET_SOURCES] == [
        2,
        1,
        1,
        1,
        1,
        1,
    ]
    assert "GreaterThanOrEqual(repdate,2022-08-01)" in plan
    assert "GreaterThanOrEqual(plan_date,2022-08-01)" in plan
    assert not re.findall(r"ReadSchema: .*\b(st_id|st_id_rem|design):", plan)


def test_approx_average_precision_bins_scores_in_single_scan(spark, small_tables):
    plan = physical_plan(forecasters.approx_average_precision(spark, small_tables))
    assert plan.count("/outside_scores.parquet") == 1 and "ExistingRDD" not in plan


def test_movement_reports_are_shuffled_once_and_never_sorted(spark, odd_tables):
    plan = physical_plan(
        aggregate_daily_panel(read_fleet(spark, odd_tables), DEFAULT_PERIOD)
    )
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort)\nInput .*?: (.*)", plan, re.MULTILINE
    )
    assert [operator for operator, columns in operators if "isload" in columns] == [
        "Exchange"
    ]


def test_daily_panel_does_not_build_struct_per_reading(spark, odd_tables):
    plan = physical_plan(
        aggregate_daily_panel(read_fleet(spark, odd_tables), DEFAULT_PERIOD)
    )
    assert not re.findall(r"struct\([^)]*ost_prob", plan)
