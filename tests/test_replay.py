"""Replaying a snapshot as batch deliveries preserves all rows."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from axlecast.session import create_small_dataframe
from axlecast.sources.replay import replay_as_batches
from axlecast.sources.schemas import READINGS
from axlecast.sources.snapshot import read_parquet, table_path
from tests.comparison import assert_same_rows


def assert_replay_preserves_rows(spark, folder, batches):
    reading = {"wagnum": 1, "repdate": date(2023, 1, 1), "month": 1, "ost_prob": None}
    records = (
        {**reading, "seq": seq, "batch": batch} for seq, batch in enumerate(batches)
    )
    df = create_small_dataframe(
        spark,
        ([record[name] for name in READINGS.columns] for record in records),
        READINGS.schema,
    )
    df.write.parquet(table_path(folder, READINGS))
    raw_dir = replay_as_batches(spark, folder, [READINGS])
    assert_same_rows(read_parquet(spark, f"{raw_dir}/{READINGS.name}", READINGS), df)


def test_few_batches_are_written_without_sorting(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    assert_replay_preserves_rows(spark, str(tmp_path), [2, 1, 2, 1])


@pytest.mark.parametrize("batches", [[], [1, None], range(6)])
def test_replay_preserves_rows_with_empty_input_null_batch_or_many_batches(
    spark, tmp_path, batches
):
    assert_replay_preserves_rows(spark, str(tmp_path), batches)
