"""A stream that is stopped in the middle of a micro-batch resumes with no row lost or counted twice."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from axlecast.domain import DEFAULT_PERIOD
from axlecast.queries.definitions import load_sql_definition
from axlecast.session import run_concurrently, create_small_dataframe
from axlecast.sources import tables
from axlecast.sources.inbox import FileStreamSource
from axlecast.sources.replay import replay_as_file_stream
from axlecast.sources.schemas import (
    CARGO,
    LABELS,
    MOVEMENTS,
    READINGS,
    RUNNING_REPAIRS,
    SCORES,
)
from axlecast.sources.snapshot import table_path
from axlecast.streaming import forecasts, mileage, reports
from tests.comparison import assert_same_rows, run_sql
from tests.stopping import stopped_at


@pytest.fixture
def inbox(spark, odd_tables):
    return lambda source: replay_as_file_stream(spark, odd_tables, source, deliveries=2)


@pytest.fixture
def assert_resumes_to(odd_tables):
    def assert_recovery(job, query_name):
        with stopped_at(f"{job.table.path}/_finished/0/2-"):
            job.catch_up()
        assert_same_rows(
            job.catch_up(), run_sql(load_sql_definition(query_name), odd_tables)
        )

    return assert_recovery


def test_latest_mileage(spark, inbox, assert_resumes_to, tmp_path):
    assert_resumes_to(
        mileage.latest_mileage(spark, inbox(READINGS), DEFAULT_PERIOD, str(tmp_path)),
        "latest_mileage",
    )


def test_monthly_usage(spark, inbox, assert_resumes_to, tmp_path):
    assert_resumes_to(
        mileage.monthly_usage(spark, inbox(READINGS), DEFAULT_PERIOD, str(tmp_path)),
        "monthly_distance",
    )


def test_enriched_movements(spark, odd_tables, inbox, assert_resumes_to, tmp_path):
    job = reports.enriched_movements(
        spark, inbox(MOVEMENTS), table_path(odd_tables, CARGO), str(tmp_path)
    )
    assert_resumes_to(job, "distinct_movements")


def test_running_repair_counts(spark, inbox, assert_resumes_to, tmp_path):
    job = reports.running_repair_counts(spark, inbox(RUNNING_REPAIRS), str(tmp_path))
    assert_resumes_to(job, "distinct_repair_counts")


def test_forecast_quality(spark, inbox, assert_resumes_to, tmp_path):
    job = forecasts.forecast_quality(spark, inbox(SCORES), inbox(LABELS), str(tmp_path))
    assert_resumes_to(job, "monthly_forecast_quality")


def test_late_data_is_counted_but_does_not_overwrite_newer_reading(spark, tmp_path):
    def ingest_reading(seq, reading_date, value):
        df = create_small_dataframe(
            spark,
            [(seq, 1, 7, reading_date, reading_date.month, value)],
            READINGS.schema,
        )
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        return mileage.latest_mileage(
            spark, FileStreamSource(f"{tmp_path}/inbox"), DEFAULT_PERIOD, str(tmp_path)
        ).catch_up()

    ingest_reading(1, date(2023, 1, 5), 100.0)
    assert ingest_reading(2, date(2022, 9, 1), 900.0).collect() == [
        (7, date(2023, 1, 5), 1, 100.0, 2)
    ]


def test_empty_source_produces_empty_table_with_expected_schema(
    spark, odd_tables, tmp_path
):
    (tmp_path / "inbox").mkdir()
    empty_source = FileStreamSource(f"{tmp_path}/inbox")
    output_dir = str(tmp_path)
    jobs = {
        "latest_mileage": mileage.latest_mileage(
            spark, empty_source, DEFAULT_PERIOD, output_dir
        ),
        "monthly_distance": mileage.monthly_usage(
            spark, empty_source, DEFAULT_PERIOD, output_dir
        ),
        "distinct_movements": reports.enriched_movements(
            spark, empty_source, table_path(odd_tables, CARGO), output_dir
        ),
        "distinct_repair_counts": reports.running_repair_counts(
            spark, empty_source, output_dir
        ),
        "monthly_forecast_quality": forecasts.forecast_quality(
            spark, empty_source, empty_source, output_dir
        ),
    }
    for query_name, result_df in zip(
        jobs, run_concurrently(spark, lambda job: job.catch_up(), jobs.values())
    ):
        assert_same_rows(
            result_df, run_sql(load_sql_definition(query_name), odd_tables).slice(0, 0)
        )


def test_micro_batches_avoid_table_reads_and_limit_current_versions(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CURRENT_VERSIONS", 3)
    repairs_source = replay_as_file_stream(
        spark, odd_tables, RUNNING_REPAIRS, deliveries=7
    )
    job = reports.running_repair_counts(spark, repairs_source, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.delattr(tables.Table, "read")
        job.start().awaitTermination()
    assert len(job.table.current()) <= 3 < 7 < len(job.table.versions())
    assert_same_rows(
        job.table.read(),
        run_sql(load_sql_definition("distinct_repair_counts"), odd_tables),
    )


def test_deduplicates_reports_without_tracking_total_state_rows(
    spark, odd_tables, inbox, tmp_path
):
    job = reports.enriched_movements(
        spark, inbox(MOVEMENTS), table_path(odd_tables, CARGO), str(tmp_path)
    )
    query = job.start()
    query.awaitTermination()
    (state_metrics,) = query.recentProgress[0].stateOperators
    assert state_metrics.numRowsTotal <= 0 < state_metrics.numRowsUpdated
    assert_same_rows(
        job.catch_up(), run_sql(load_sql_definition("distinct_movements"), odd_tables)
    )


def test_monthly_usage_does_not_leak_checkpoint_files(spark, inbox, tmp_path):
    job = mileage.monthly_usage(spark, inbox(READINGS), DEFAULT_PERIOD, str(tmp_path))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    files_before = set(checkpoint_dir.rglob("part-*"))
    job.catch_up()
    assert set(checkpoint_dir.rglob("part-*")) <= files_before
