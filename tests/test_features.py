"""Tests for gap filling, monthly features and incremental refresh, on a fleet small enough to verify by hand."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from axlecast.domain import DEFAULT_PERIOD, Period
from axlecast.jobs.features import get_feature_table, refresh_features
from axlecast.plans import features, panel
from axlecast.session import create_small_dataframe
from axlecast.sources.schemas import FLEET_SOURCES, FleetData
from tests.comparison import assert_same_rows

SIX_DAY_PERIOD = Period(date(2023, 1, 29), date(2023, 2, 3))
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
ABSENT = object()


def make_fleet(spark, **rows_by_source):
    """Build ``FleetData`` from dict rows. ``seq`` defaults to the row index, ``batch`` to 1, other columns to null."""

    def make_df(source, rows):
        records = [{"seq": seq, "batch": 1, **row} for seq, row in enumerate(rows)]
        return create_small_dataframe(
            spark,
            [[row.get(name) for name in source.columns] for row in records],
            source.schema,
        )

    sources = zip(FleetData._fields, FLEET_SOURCES, strict=True)
    return FleetData(
        *(make_df(source, rows_by_source.get(name, [])) for name, source in sources)
    )


def reading(wagnum, day, value, batch=1):
    return {
        "wagnum": wagnum,
        "repdate": day,
        "month": day.month,
        "ost_prob": value,
        "batch": batch,
    }


@pytest.fixture(scope="module")
def fleet(spark):
    mileage_by_wagon = {
        1: [500, 476, ABSENT, 404, 1000],
        2: [None],
        3: [None],
        4: [None],
        5: [ABSENT, 300, 300, 252, 252, 252],
    }
    return make_fleet(
        spark,
        readings=[
            reading(wagnum, SIX_DAY_PERIOD.start + timedelta(offset), value)
            for wagnum, values in mileage_by_wagon.items()
            for offset, value in enumerate(values)
            if value is not ABSENT
        ],
        params=[
            {"wagnum": wagnum, "norma_km": norm}
            for wagnum, norm in {1: 1000, 2: 0, 3: 800, 5: 1000}.items()
        ],
        movements=[
            {"wagnum": 5, "plan_date": FEBRUARY, "isload": 1, "fr_id": cargo_id}
            for cargo_id in (7, 8, 7)
        ],
        planned_repairs=[{"wagnum": 5, "rem_month": FEBRUARY, "month": 2}],
        running_repairs=[
            {"wagnum": 1, "rem_month": day, "fault_code": code}
            for day, code in [
                (JANUARY, "a"),
                (JANUARY, "a"),
                (JANUARY, "b"),
                (date(2023, 1, 15), "c"),
            ]
        ],
    )


def collect_by_wagon(rows, column):
    series = {}
    for row in sorted(rows, key=lambda row: row.repdate):
        series.setdefault(row.wagnum, []).append(row[column])
    return series


def test_gaps_use_backfill_then_forward_fill_then_mileage_norm(fleet):
    rows = panel.fill_daily_mileage(
        fleet.readings, fleet.params, SIX_DAY_PERIOD
    ).collect()
    assert collect_by_wagon(rows, "ost_prob") == {
        1: [500, 476, 404, 404, 1000, 1000],
        2: [1_000_000] * 6,
        3: [800] * 6,
        4: [None] * 6,
        5: [300, 300, 300, 252, 252, 252],
    }
    assert collect_by_wagon(rows, "distance")[1] == [0, 24, 72, 0, 0, 0]
    assert collect_by_wagon(rows, "origin")[1] == [
        "reading",
        "reading",
        "next",
        "reading",
        "reading",
        "previous",
    ]


def test_forward_fill_never_uses_future_readings(fleet):
    rows = panel.fill_mileage_past_only(fleet.readings, SIX_DAY_PERIOD).collect()
    assert collect_by_wagon(rows, "ost_prob")[1] == [500, 476, 476, 404, 1000, 1000]
    assert collect_by_wagon(rows, "distance")[1] == [0, 24, 0, 72, 0, 0]
    assert collect_by_wagon(rows, "days_stale")[5] == [None, 0, 0, 0, 0, 0]


def test_monthly_features_for_partial_months(fleet):
    features_df = features.monthly_features(fleet, SIX_DAY_PERIOD)
    rows = {(row.wagnum, row.month): row for row in features_df.collect()}
    usage_columns = [
        "days_zero_speed",
        "days_speed_non_zero",
        "distance_sum",
        "max_ost_prob",
        "ost_percent",
    ]
    assert [rows[1, JANUARY][name] for name in usage_columns] == [1, 2, 96, 404, 0.404]
    assert [rows[1, FEBRUARY][name] for name in usage_columns] == [3, 0, 0, 1000, 1]
    assert [rows[2, JANUARY][name] for name in usage_columns] == [3, 0, 0, 1_000_000, 1]
    assert [rows[4, JANUARY][name] for name in usage_columns] == [3, 0, 0, 0, None]
    assert rows[1, JANUARY].distance_day_std == pytest.approx(33.941125)
    assert rows[1, JANUARY].curr_repair_count == 2
    assert (rows[4, JANUARY].is_probeg, rows[4, JANUARY].over_age) == (None, 0)

    # Two distinct movement records fan the day out to two panel rows, but its distance and load count only once.
    fanout_row = rows[5, FEBRUARY]
    assert [fanout_row[name] for name in usage_columns] == [3, 1, 48, 252, 0.252]
    assert (
        fanout_row.plan_repair_count_month,
        fanout_row.days_payload,
        fanout_row.uniq_payload,
    ) == (2, 1, 1)

    subset_df = features.mileage_and_attributes(
        fleet.readings, fleet.params, SIX_DAY_PERIOD
    )
    assert_same_rows(subset_df, features_df.select(subset_df.columns))


def test_incremental_refresh_matches_full_rebuild_and_writes_only_changes(
    spark, tmp_path
):
    august = date(2022, 8, 5)
    september = date(2022, 9, 5)
    december = date(2022, 12, 1)
    base_readings = [
        reading(wagnum, day, value)
        for wagnum in range(1, 9)
        for day, value in [(august, 900), (december, 500)]
    ]
    fleet = make_fleet(
        spark,
        readings=[
            *base_readings,
            reading(1, date(2022, 11, 30), 600),
            reading(2, september, 700, batch=2),
            # Wagon 10 reports again after a gap of several months, 11 has no further readings and 12 is new.
            *(reading(wagnum, august, 900) for wagnum in (10, 11)),
            *(
                reading(wagnum, date(2023, 2, 9), 100, batch=2)
                for wagnum in (1, 10, 12)
            ),
        ],
        movements=[
            {
                "wagnum": 3,
                "plan_date": august + timedelta(1),
                "isload": 1,
                "fr_id": 1,
                "batch": 2,
            },
            {"wagnum": 4, "plan_date": september, "isload": 1, "fr_id": None},
            {"wagnum": 99, "plan_date": september, "batch": 2},
        ],
        cargo=[{"fr_class": 1}, {"fr_class": 2, "batch": 2}],
        planned_repairs=[{"wagnum": 5, "rem_month": september, "month": 9, "batch": 2}],
        running_repairs=[{"wagnum": 6, "rem_month": date(2022, 9, 1), "batch": 2}],
        params=[
            {"wagnum": 7, "norma_km": 1000},
            {"wagnum": 7, "norma_km": 2000, "batch": 2},
        ],
    )
    is_first_batch = col("batch") == 1
    output_dir = str(tmp_path)
    refresh_features(
        fleet.where(is_first_batch),
        is_first_batch,
        "one",
        Period(date(2022, 8, 1), date(2023, 1, 31)),
        output_dir,
    )
    for _ in range(2):
        refreshed_df = refresh_features(
            fleet, ~is_first_batch, "two", DEFAULT_PERIOD, output_dir
        )

    rebuilt_df = features.monthly_features(fleet, DEFAULT_PERIOD)
    assert_same_rows(
        refreshed_df.drop("month_ost_prob"), rebuilt_df.drop("month_to_predict")
    )
    table = get_feature_table(spark, output_dir)
    assert [version.tag for version in table.versions()] == ["one", "two"]
    assert [
        row.month for row in table.read_part("two").where("wagnum = 8").collect()
    ] == [FEBRUARY]
