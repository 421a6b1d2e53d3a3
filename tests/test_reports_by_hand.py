"""Test reports and data quality checks against hand-computed results for a minimal fleet."""

from datetime import date
from statistics import pstdev

import pytest
from pytest import approx

from axlecast.jobs import loading
from axlecast.operators.thresholds import backtest_thresholds
from axlecast.plans import audits, cleaning, features, fleet_reports, forecasters
from axlecast.scratch import checkpoint
from axlecast.session import create_small_dataframe
from axlecast.sources.schemas import LABELS, PARAM_DATES, REQUESTS, SUBMISSIONS
from axlecast.sources.tables import Table
from tests.test_features import FEBRUARY, JANUARY, SIX_DAY_PERIOD, make_fleet, reading

JAN_29, JAN_30, JAN_31 = (date(2023, 1, day) for day in (29, 30, 31))
FEB_1, FEB_2, FEB_3 = (date(2023, 2, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def fleet(spark):
    """Wagon 1 is repaired in a gap spanning month end, wagon 2 has a duplicate reading, and wagon 3 has only a null."""
    readings_by_wagon = {
        1: [(JAN_29, 500), (JAN_30, 476), (FEB_2, 1000), (FEB_3, 952)],
        2: [(JAN_29, 800), (JAN_31, 700), (JAN_31, 700), (FEB_1, 650)],
        3: [(JAN_29, None)],
    }
    loads = [(2, 7), (2, 8), (5, 7)]
    return make_fleet(
        spark,
        readings=[
            reading(wagnum, *entry)
            for wagnum, entries in readings_by_wagon.items()
            for entry in entries
        ],
        params=[
            {"wagnum": wagnum, "norma_km": 1000, "rod_id": 1, "ownertype": 0}
            for wagnum in (1, 2, 4)
        ],
        movements=[
            {"wagnum": wagnum, "plan_date": FEB_1, "isload": 1, "fr_id": cargo}
            for wagnum, cargo in loads
        ],
        planned_repairs=[{"wagnum": 1, "rem_month": FEB_1, "month": 2}],
        running_repairs=[{"wagnum": 2, "rem_month": JANUARY}],
    )


@pytest.fixture(scope="module")
def labels(spark):
    wagon_targets = [(1, 1, 1), (2, 0, 0), (2, 1, 0), (3, 0, None)]
    rows = [
        (seq, 1, wagnum, FEBRUARY, *targets)
        for seq, (wagnum, *targets) in enumerate(wagon_targets)
    ]
    return create_small_dataframe(spark, rows, LABELS.schema)


@pytest.fixture(scope="module")
def monthly(fleet):
    return checkpoint(features.monthly_features(fleet, SIX_DAY_PERIOD))


@pytest.fixture(scope="module")
def tallies(spark):
    counts_by_month = {
        JANUARY: [(0.8, 1, 0), (0.3, 0, 1)],
        FEBRUARY: [(1.0, 1, 0), (0.92, 0, 3), (0.25, 1, 0)],
    }
    rows = [
        ("m", "month", month, *entry)
        for month, entries in counts_by_month.items()
        for entry in entries
    ]
    schema = "model string, horizon string, month date, score double, positives long, negatives long"
    return create_small_dataframe(spark, rows, schema)


def collect_sorted(df):
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def test_reading_gaps(fleet):
    assert collect_sorted(audits.reading_gaps(fleet.readings, SIX_DAY_PERIOD)) == [
        (1, JAN_31, FEB_1, 2, 476, 1000, 0),
        (2, JAN_30, JAN_30, 1, 800, 700, 100),
        (2, FEB_2, FEB_3, 2, 650, None, None),
        (3, JAN_29, FEB_3, 6, None, None, None),
    ]


def test_month_end_leakage(fleet):
    assert collect_sorted(audits.month_end_leakage(fleet.readings, SIX_DAY_PERIOD)) == [
        (1, JANUARY, 1000, FEB_2, 2, 476, True)
    ]


def test_mileage_resets(fleet):
    resets = audits.mileage_resets(
        fleet.readings, fleet.planned_repairs, SIX_DAY_PERIOD
    )
    assert collect_sorted(resets) == [(2, 1, FEB_2, 1000, 524, FEB_1, 1)]


def test_panel_fanout(fleet):
    assert collect_sorted(audits.panel_fanout(fleet, SIX_DAY_PERIOD)) == [
        (2, JAN_31, 2, 0, 2),
        (2, FEB_1, 1, 2, 2),
    ]


def test_unmatched_wagons(spark, fleet, labels):
    requests = create_small_dataframe(
        spark, [(0, 5, FEBRUARY), (1, None, FEBRUARY)], REQUESTS.schema
    )
    assert collect_sorted(audits.unmatched_wagons(fleet, labels, requests)) == [
        (3, "params", 1, 0, 0, 0, 0, 1, 0),
        (4, "readings", 0, 1, 0, 0, 0, 0, 0),
        (5, "both", 0, 0, 0, 0, 1, 0, 1),
    ]


def test_label_repair_agreement(fleet, labels):
    assert collect_sorted(
        audits.label_repair_agreement(labels, fleet.planned_repairs)
    ) == [
        ("day", FEBRUARY, 1, 0, 0, 2, 1.0),
        ("month", FEBRUARY, 1, 1, 0, 2, 0.75),
    ]


def test_label_conflicts(labels):
    assert collect_sorted(audits.label_conflicts(labels)) == [
        ("month", 2, FEBRUARY, 1, 1, 1)
    ]


def test_leakage_effect(fleet, labels):
    """With backfill, the repaired wagon ends January at 1000 km and ranks last. At its actual 476 km it ranks first."""
    assert collect_sorted(
        audits.leakage_effect(labels, fleet.readings, SIX_DAY_PERIOD)
    ) == [
        ("day", "filled", 3, 1, approx(1 / 3)),
        ("day", "past_only", 3, 1, 1),
        ("month", "filled", 3, 2, approx((1 / 2 + 2 / 3) / 2)),
        ("month", "past_only", 3, 2, approx((1 + 2 / 3) / 2)),
    ]


def test_mileage_runout(fleet):
    runout = fleet_reports.mileage_runout(fleet.readings, SIX_DAY_PERIOD)
    assert collect_sorted(runout) == [
        (1, FEB_3, 952, (24 + 48) / 2, 952 / 36),
        (2, FEB_1, 650, (100 + 50) / 3, 13),
    ]


def test_monthly_usage_past_only(fleet):
    usage = features.monthly_usage_past_only(
        fleet.readings, fleet.params, SIX_DAY_PERIOD
    )
    assert collect_sorted(
        usage.select(
            "wagnum", "month", "days_zero_speed", "distance_sum", "max_ost_prob"
        )
    ) == [
        *[(1, JANUARY, 2, 24, 476), (1, FEBRUARY, 2, 48, 952)],
        *[(2, JANUARY, 2, 100, 700), (2, FEBRUARY, 2, 50, 650)],
        *[(3, JANUARY, 3, 0, 0), (3, FEBRUARY, 3, 0, 0)],
    ]


def test_fleet_utilization(monthly):
    assert collect_sorted(fleet_reports.fleet_utilization(monthly)) == [
        (1, 0, JANUARY, 2, 0, 0, 124, 0, 1, 0, 1e6 / 124),
        (1, 0, FEBRUARY, 2, 0, 0, 98, 1, 0, 0.5, 0),
        *(
            (None, None, month, 1, 1, 0, 0, 0, 0, None, None)
            for month in (JANUARY, FEBRUARY)
        ),
    ]


def test_feature_drift(monthly):
    drift = {
        row[0]: row[1:]
        for row in audits.feature_drift(monthly, SIX_DAY_PERIOD).collect()
    }
    stddev = pstdev([24, 100, 0])
    assert drift["distance_sum"] == approx(
        (0, 0, 124 / 3, 98 / 3, stddev, -26 / 3 / stddev)
    )
    assert drift["rod_id"] == approx((1 / 3, 1 / 3, 1, 1, 0, None))


def test_score_calibration(tallies):
    bins = forecasters.score_calibration(tallies).drop(*forecasters.FORECASTER_KEYS)
    assert collect_sorted(bins) == [
        (2, 1, 0.25, 1),
        (3, 1, 0.3, 0),
        (8, 1, 0.8, 1),
        (9, 4, approx(0.94), 0.25),
    ]


def test_backtest_thresholds(tallies):
    """January's lowest perfect threshold is the first at or above 0.3. February's optimal range starts at 0.92."""
    backtest = backtest_thresholds(tallies, forecasters.FORECASTER_KEYS, "month")
    assert collect_sorted(backtest) == [
        ("m", "month", FEBRUARY, approx(300 / 999), approx(2 / 6), approx(2 / 3))
    ]


def test_attribute_history_and_point_in_time_features(spark):
    versions = [
        (900, FEB_2),
        (500, JANUARY),
        (700, JAN_31),
        (800, JAN_31),
        (800, FEB_1),
        (500, FEB_3),
        (1, None),
    ]
    versioned_fleet = make_fleet(
        spark,
        readings=[
            reading(1, JAN_29, 400),
            reading(1, FEB_2, 250),
            reading(2, FEB_3, 50),
        ],
        params=[{"wagnum": 1, "norma_km": norm} for norm, _ in versions],
    )
    dates = create_small_dataframe(
        spark, [(seq, day) for seq, (_, day) in enumerate(versions)], PARAM_DATES.schema
    )
    assert collect_sorted(
        cleaning.attribute_history(versioned_fleet.params, dates).select(
            "valid_from", "valid_to", "norma_km"
        )
    ) == [
        (JANUARY, JAN_30, 500),
        (JAN_31, FEB_1, 800),
        (FEB_2, FEB_2, 900),
        (FEB_3, None, 500),
    ]
    # The 150 km decrease is attributed to 30 January, but is not yet known on that date.
    features_df = features.point_in_time_features(
        versioned_fleet, dates, SIX_DAY_PERIOD
    )
    assert collect_sorted(
        features_df.select(
            "wagnum", "month", "distance_sum", "max_ost_prob", "ost_percent"
        )
    ) == [
        (1, JANUARY, 0, 400, 400 / 800),
        (1, FEBRUARY, 0, 250, 250 / 500),
        (2, FEBRUARY, 0, 50, None),
    ]


def test_label_files(spark, tmp_path):
    lines = [
        "1,2023-01-01,1,0",
        ",2023-01-02,2,0",
        "1,2023-01-02,2,0",
        "1,2023-01-01,1,yes",
        "1,soon,1,0",
    ]
    (tmp_path / "repair_labels/batch=1").mkdir(parents=True)
    (tmp_path / "repair_labels/batch=1/a.csv").write_text(
        "\n".join(["wagnum,month,target_month,target_day", *lines])
    )
    (tmp_path / "forecast_requests").mkdir()
    (tmp_path / "forecast_requests/a.csv").write_text(
        "wagnum,month\n1,2023-03-01\n1,2023-03-31\n"
    )
    validated_df = loading.load_label_files(spark, str(tmp_path), f"{tmp_path}/out")
    statuses = [status for *_, status in collect_sorted(validated_df)]
    assert statuses == [
        "ok",
        "null_key",
        "bad_month",
        "bad_target",
        "null_key",
        "ok",
        "bad_month",
    ]
    for name, count in {"labels": 1, "requests": 1, "quarantine": 5}.items():
        assert Table(spark, f"{tmp_path}/out/{name}").read().count() == count


def test_submissions_are_quarantined_with_their_original_text(spark, tmp_path):
    rows = [
        (1, "a", 7, " 2023-01-01", "0", "0"),
        (2, "a", 7, "2023-01-01 ", " 1", "0"),
        (3, "a", 7, "2023-01-01", "1.0", "1"),
        (4, "a", 7, "2023-1-1", "True", "1"),
        (5, "A", 7, "2023-01-01", "0", "1"),
    ]
    validated_df = loading.validate_submissions(
        create_small_dataframe(spark, rows, SUBMISSIONS.schema), str(tmp_path)
    )
    assert collect_sorted(validated_df) == [
        (1, "a", 7, JANUARY, 0, 0, "superseded"),
        (2, "a", 7, JANUARY, 1, 0, "ok"),
        (3, "a", 7, JANUARY, None, 1, "bad_target"),
        (4, "a", 7, None, None, 1, "bad_key"),
        (5, "A", 7, JANUARY, 0, 1, "ok"),
    ]
    quarantine_df = (
        Table(spark, f"{tmp_path}/checked_submissions")
        .read()
        .where(f"outcome = '{loading.QUARANTINED}'")
    )
    raw_df = quarantine_df.select(
        "seq",
        "file_name",
        "wagnum",
        "month_text",
        "target_month_text",
        "target_day_text",
    )
    assert collect_sorted(raw_df) == [rows[0], rows[2], rows[3]]
