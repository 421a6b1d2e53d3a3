"""End-to-end tests that run jobs through the CLI."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from axlecast import cli
from axlecast.domain import TEN_DAY_HORIZON
from axlecast.jobs.features import get_feature_table
from axlecast.models.boosting import BoostingParams
from axlecast.queries.definitions import load_sql_definition
from axlecast.sources.csv_files import read_csv
from axlecast.sources.deliveries import BatchStore
from axlecast.sources.replay import replay_as_batches
from axlecast.sources.schemas import FLEET_SOURCES, READINGS, REQUESTS, RUNNING_REPAIRS
from axlecast.sources.snapshot import read_table
from axlecast.sources.tables import Table
from tests.comparison import assert_same_rows, run_sql


def run(job, **options):
    cli.main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"axlecast {job}" in capsys.readouterr().out


def test_options_are_parsed_into_job_parameter_types():
    path_args = ["--table-path=t", "--models-dir=m", "--reports-dir=r"]
    options = cli.build_parser().parse_args(
        ["train", *path_args, "--horizon=day", "--settings=depth=7,row_share=0.5"]
    )
    assert (options.horizon, options.settings) == (
        TEN_DAY_HORIZON,
        BoostingParams(depth=7, row_share=0.5),
    )


def test_exports_are_cast_to_schema_and_numbered_by_batch_file_and_row(spark, tmp_path):
    for path, values in {
        "batch=2/a": [4],
        "batch=1/b": [3],
        "batch=1/a": [1, 2],
    }.items():
        rows = [
            {
                "ost_prob": n,
                "repdate": datetime(2022, 8, 1),
                "wagnum": 7,
                "month": 8,
                "note": "x",
            }
            for n in values
        ]
        (tmp_path / READINGS.name / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / READINGS.name / f"{path}.parquet"
        )
    run("admit", exports_dir=tmp_path, raw_dir=tmp_path / "raw")

    ingested_rows = (
        BatchStore(spark, f"{tmp_path}/raw").read(READINGS).orderBy("seq").collect()
    )
    assert ingested_rows == [
        (n, batch, 7, date(2022, 8, 1), 8, n)
        for batch, n in [(1, 1), (1, 2), (1, 3), (2, 4)]
    ]


def test_requests_are_numbered_by_line(spark, tmp_path):
    (tmp_path / REQUESTS.name / "batch=1").mkdir(parents=True)
    (tmp_path / REQUESTS.name / "batch=1/asked.csv").write_text(
        "month,wagnum\n2023-03-01,9\n2023-03-01,3\n"
    )
    run("admit", exports_dir=tmp_path, raw_dir=tmp_path / "raw")
    requests_df = read_csv(spark, f"{tmp_path}/raw/{REQUESTS.name}", REQUESTS)
    assert sorted(requests_df.collect()) == [
        (1, 9, date(2023, 3, 1)),
        (2, 3, date(2023, 3, 1)),
    ]


def test_features_refresh_incrementally_as_batches_arrive(spark, odd_tables, tmp_path):
    store = BatchStore(spark, f"{tmp_path}/raw")
    for batch, end_date in [(1, "2022-12-20"), (2, "2023-02-28"), (3, "2023-02-28")]:
        for source in FLEET_SOURCES:
            store.add(
                source,
                batch,
                read_table(spark, odd_tables, source).where(f"batch = {batch}"),
            )
        run(
            "refresh",
            raw_dir=store.root,
            period=f"2022-08-01..{end_date}",
            output_dir=tmp_path,
        )

    features_df = get_feature_table(spark, str(tmp_path)).read().drop("month_ost_prob")
    assert_same_rows(
        features_df,
        run_sql(load_sql_definition("monthly_features"), odd_tables).drop_columns(
            "month_to_predict"
        ),
    )


def test_stream_over_batch_directories_matches_batch_query(spark, odd_tables, tmp_path):
    raw_dir = replay_as_batches(spark, odd_tables, [RUNNING_REPAIRS])
    run(
        "stream-repairs",
        repairs=f"{raw_dir}/{RUNNING_REPAIRS.name}",
        output_dir=tmp_path / "streamed",
    )
    run(
        "query",
        name="ingestion.running_repair_counts",
        tables_dir=odd_tables,
        output_dir=tmp_path / "whole",
    )
    stream_df, batch_df = (
        Table(spark, f"{tmp_path}/{mode}/running_repair_counts").read()
        for mode in ("streamed", "whole")
    )
    assert_same_rows(stream_df, batch_df.drop("curr_repair_count"))


def test_grading_joins_rows_by_key(spark, tmp_path):
    (tmp_path / "truth.csv").write_text(
        "wagnum,month,target_month,target_day\n1,2023-01-01,1,1\n2,2023-01-01,1,0\n3,2023-01-01,0,0\n"
    )
    (tmp_path / "entry.csv").write_text(
        "wagnum,month,target_month,target_day\n3,2023-01-01,0,1\n2,2023-01-01,1,1\n1,2023-01-01,1,1\n"
    )
    run(
        "grade",
        truth_path=tmp_path / "truth.csv",
        forecast_paths=tmp_path / "entry.csv",
        output_dir=tmp_path,
    )
    (grade,) = Table(spark, f"{tmp_path}/grades").read().collect()
    assert (grade.f1_month, grade.f1_day, grade.score, grade.accepted) == (
        1.0,
        0.5,
        0.75,
        True,
    )
