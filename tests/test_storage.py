"""Table writes are atomic and idempotent, and malformed deliveries are rejected."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from axlecast import files
from axlecast.domain import DEFAULT_PERIOD
from axlecast.jobs import features, loading
from axlecast.scratch import create_scratch_dir, workspace
from axlecast.session import create_small_dataframe
from axlecast.sources import schemas, tables, versions
from axlecast.sources.csv_files import read_csv, read_validated_csv
from axlecast.sources.deliveries import BatchStore
from axlecast.sources.replay import replay_as_batches
from axlecast.sources.schemas import DeliveryError
from axlecast.sources.snapshot import read_table
from axlecast.sources.tables import KeyedTable, Table
from tests.comparison import assert_same_rows
from tests.stopping import stopped_at
from tests.test_plans import physical_plan


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with stopped_at(table.path):
        table.replace(spark.range(10, 20))
    assert collect_ids(table.read()) == [0, 1, 2]
    assert collect_ids(table.replace(spark.range(5, 7))) == [5, 6]


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for start, tag in [(0, "a"), (2, "b"), (4, "a")]:
        table.append(spark.range(start, start + 2), tag)
    assert collect_ids(table.read()) == [0, 1, 2, 3]


@pytest.mark.parametrize("rows", [[], [(date(2023, 1, 1), 1), (None, 2)]])
def test_partition_columns_preserve_position_and_type(spark, tmp_path, rows):
    df = create_small_dataframe(spark, rows, "month date, id int")
    assert_same_rows(
        Table(spark, str(tmp_path), partition_by=["month"]).replace(df), df
    )


def test_upserts_replace_by_key_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CURRENT_VERSIONS", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    changes = {
        "a": [(1, "one"), (2, "two")],
        "b": [(2, None)],
        "c": [(3, "three")],
        "d": [(1, "uno")],
    }
    for tag in [*changes, "a"]:
        table.upsert(
            create_small_dataframe(spark, changes[tag], "id int, name string"), tag
        )
    assert dict(table.read().collect()) == {1: "uno", 2: None, 3: "three"}
    assert len(table.current()) <= 2 and len(table.versions()) > len(changes)


def test_active_versions_and_marker_listings_stay_bounded_after_many_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CURRENT_VERSIONS", 3)
    monkeypatch.setattr(versions, "MARKERS_PER_PAGE", 2)
    table = Table(spark, str(tmp_path), streamed=True)
    table.replace(spark.range(100, 100_000))
    for batch_id in range(12):
        for _ in range(2):
            table.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1),
                f"batch-{batch_id}",
            )
        assert len(table.current()) <= 3
    assert collect_ids(table.read().where("id < 101")) == [*range(12), 100]
    assert table.current()[0].number == 1

    glob_calls, glob = [], files.glob
    monkeypatch.setattr(
        files, "glob", lambda *args: glob_calls.append(args) or glob(*args)
    )
    assert table.current() and not table.has("batch-12")
    assert len(glob_calls) <= 6


def test_key_lookup_prunes_scan_and_read_shuffles_only_changes(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id", "part"], partition_by=["part"], cluster_by="id"
    )
    table.replace(
        spark.range(1_000).selectExpr("id", "id % 4 AS part", "'old' AS state")
    )
    table.upsert(
        create_small_dataframe(
            spark, [(5, 1, "new")], "id long, part long, state string"
        )
    )
    matched_df = table.read(
        matching=create_small_dataframe(spark, [(5, 1), (9, 1)], "id long, part long")
    )
    plan = physical_plan(matched_df)
    assert "In(_bucket" in plan and re.search(
        r"PartitionFilters: .*part#\d+L = 1", plan
    )
    assert physical_plan(table.read()).count("hashpartitioning") == 1
    assert sorted(matched_df.collect()) == [(5, 1, "new"), (9, 1, "old")]


def test_compact_table_downcasts_types_and_preserves_values(spark, tmp_path):
    rows = [
        (date(2023, 1, 1), 5_000_000_000, 126, 127, 0.5),
        (date(2023, 2, 1), 1, None, 0, None),
    ]
    schema = "label_month date, wagnum long, small long, edge long, share double"
    Table(spark, f"{tmp_path}/wide").replace(
        create_small_dataframe(spark, rows, schema)
    )
    features.compact_table(spark, f"{tmp_path}/wide", str(tmp_path))
    stored_df = features.training_table(spark, str(tmp_path)).read()
    assert [dtype for _, dtype in stored_df.dtypes] == [
        "date",
        "bigint",
        "tinyint",
        "smallint",
        "float",
    ]
    assert sorted(stored_df.collect()) == rows


def test_workspace_is_deleted_on_exit(spark):
    with workspace(spark) as scratch:
        assert collect_ids(scratch.store(spark.range(2))) == [0, 1]
    assert not files.exists(spark, scratch.folder)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_loading_resumes_without_duplicating_batches(spark, odd_tables, tmp_path):
    raw_dir = replay_as_batches(spark, odd_tables, schemas.FLEET_SOURCES)
    with stopped_at("running_repairs/_finished/0/2-"):
        loading.load_deliveries(spark, raw_dir, str(tmp_path))
    for _ in range(2):
        loading.load_deliveries(spark, raw_dir, str(tmp_path))
    for source in schemas.FLEET_SOURCES:
        assert_same_rows(
            Table(spark, f"{tmp_path}/{source.name}").read(),
            read_table(spark, odd_tables, source),
        )


def test_wagon_params_upsert_resumes_from_interrupted_batch(
    spark, odd_tables, tmp_path
):
    raw_dir = replay_as_batches(spark, odd_tables, [schemas.PARAMS])
    with stopped_at("batch-2"):
        loading.upsert_wagon_params(spark, raw_dir, f"{tmp_path}/stopped")
    resumed_df = loading.upsert_wagon_params(spark, raw_dir, f"{tmp_path}/stopped")
    assert_same_rows(
        resumed_df, loading.upsert_wagon_params(spark, raw_dir, f"{tmp_path}/unbroken")
    )
    assert_same_rows(
        loading.upsert_wagon_params(spark, raw_dir, f"{tmp_path}/stopped"), resumed_df
    )


def test_missing_column_is_null_unless_required(spark, tmp_path):
    create_small_dataframe(spark, [(2, 7)], "fr_class int, fr_id bigint").write.parquet(
        f"{tmp_path}/cargo_types/batch=4"
    )
    batch_store = BatchStore(spark, str(tmp_path))
    assert batch_store.read(schemas.CARGO, required=["fr_id"]).collect() == [
        (7, 2, None, None, None, 4)
    ]
    with pytest.raises(DeliveryError, match="skoroport"):
        batch_store.read(schemas.CARGO)


def test_missing_source_fails_jobs_before_writing(spark, odd_tables, tmp_path):
    raw_dir = replay_as_batches(spark, odd_tables, [schemas.CARGO, schemas.LABELS])
    with pytest.raises(DeliveryError, match="mileage_readings"):
        loading.load_deliveries(spark, raw_dir, str(tmp_path))
    with pytest.raises(DeliveryError, match="mileage_readings"):
        features.build_training_table(spark, raw_dir, DEFAULT_PERIOD, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "text", ["wagnum,seq,month\n5,1,2023-03-01\n", "seq,wagnum\n1,5\n"]
)
def test_read_csv_rejects_mismatched_header(spark, tmp_path, text):
    (tmp_path / "requests.csv").write_text(text)
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, str(tmp_path), schemas.REQUESTS).collect()


def test_csv_with_missing_column_fails_fast(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("wagnum,month,target_month\n5,2023-03-01,1\n")
    with pytest.raises(DeliveryError, match="target_day"):
        read_validated_csv(spark, str(tmp_path), schemas.LABELS)


def test_csv_without_seq_is_numbered_by_batch_and_line_across_file_splits(
    spark, tmp_path
):
    for batch, wagons in {10: range(301, 401), 2: range(1, 301)}.items():
        lines = [
            "wagnum,month,target_month,target_day",
            *(f"{wagnum},2023-01-01,0,0" for wagnum in wagons),
        ]
        (tmp_path / f"batch={batch}").mkdir()
        (tmp_path / f"batch={batch}/labels.csv").write_text("\n".join(lines))
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    labels = read_validated_csv(
        small_split_spark, str(tmp_path), schemas.LABELS
    ).collect()
    assert sorted((row.seq, row.wagnum) for row in labels) == [
        (n, n) for n in range(1, 401)
    ]


def test_every_reading_is_accepted_or_quarantined(spark, odd_tables, tmp_path):
    readings = read_table(spark, odd_tables, schemas.READINGS)
    loading.validate_readings(readings, DEFAULT_PERIOD, str(tmp_path))
    stored_df = Table(spark, f"{tmp_path}/checked_readings").read()
    assert_same_rows(stored_df.select(readings.columns), readings)
    accepted_df = stored_df.where(col("outcome") == loading.ACCEPTED)
    assert (
        accepted_df.count()
        == accepted_df.dropna(subset="ost_prob")
        .select("wagnum", "repdate")
        .distinct()
        .count()
    )
