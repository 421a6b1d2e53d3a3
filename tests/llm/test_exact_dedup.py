"""Tests that streaming deduplication keeps state across batches, restarts and failures, and handles hash collisions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from axlecast import files
from axlecast.llm.exact_dedup import StreamingDeduplicator
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, bag, random_text

LONG_TEXT = random_text(0, 200_000)


@pytest.fixture
def deliver(tmp_path):
    (tmp_path / "in box").mkdir()

    def write_input_file(name, rows):
        ids, texts = zip(*rows)
        columns = {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        pq.write_table(
            pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, texts)),
            tmp_path / f"in box/{name}.parquet",
        )

    return write_input_file


@pytest.fixture
def stream(spark, tmp_path, deliver):
    return lambda **options: StreamingDeduplicator(
        spark, f"{tmp_path}/in box", f"{tmp_path}/dedup", **options
    )


def groups(deduplicator):
    return bag(
        deduplicator.groups()
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )


def test_state_persists_across_batches_restarts_and_failures(
    stream, deliver, monkeypatch
):
    deliver(
        "a",
        [
            (7, "same  text"),
            (8, "same\n\ttext"),
            (9, " same text"),
            (10, None),
            (11, LONG_TEXT),
            (None, "twice"),
        ],
    )
    query = stream().start()
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 5 and "rocksdbSstFileSize" in state.customMetrics

    deliver(
        "b",
        [
            (3, "same text"),
            (12, ""),
            (13, LONG_TEXT),
            (14, LONG_TEXT + "!"),
            (15, "twice"),
            (15, "twice"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="NoneType"):
        patch.setattr(files, "creating", None)
        stream().catch_up()
    assert stream().links().count() == 6

    resumed = stream().catch_up()
    assert [
        row.first_id for row in resumed.links().collect() if row.doc_id in (3, 7, 8)
    ] == [7, 7, 7]
    assert groups(resumed) == bag(
        [
            *[(3, 3, 3, True), (7, 3, 3, False), (8, 3, 3, False), (9, 9, 1, True)],
            *[(10, 10, 2, True), (12, 10, 2, False)],
            *[(11, 11, 2, True), (13, 11, 2, False), (14, 14, 1, True)],
            *[(15, 15, 3, True), (15, 15, 3, False), (None, 15, 3, False)],
        ]
    )


def test_texts_with_colliding_digests_are_deduplicated_separately(stream, deliver):
    deduplicator = stream(digest=lambda content: length(content).cast("string"))
    deliver("a", [(1, "cat"), (5, "dog"), (3, "cat"), (6, "dog")])
    assert groups(deduplicator.catch_up()) == bag(
        [(1, 1, 2, True), (3, 1, 2, False), (5, 5, 2, True), (6, 5, 2, False)]
    )

    deliver("b", [(2, "dog"), (7, "owl"), (None, "owl"), (8, "cat")])
    first_ids = {
        row.doc_id: row.first_id for row in deduplicator.catch_up().links().collect()
    }
    assert first_ids == {1: 1, 3: 1, 8: 1, 2: 5, 5: 5, 6: 5, 7: 7, None: 7}
    assert deduplicator.links().count() == 8


def test_next_duplicate_becomes_canonical_when_original_file_is_deleted(
    stream, deliver, tmp_path
):
    deliver("a", [(1, "cat")])
    stream().catch_up()
    (tmp_path / "in box/a.parquet").unlink()
    deliver("b", [(2, "cat"), (3, "cat")])
    assert groups(stream().catch_up()) == bag(
        [(1, 1, 1, True), (2, 2, 2, True), (3, 2, 2, False)]
    )


def test_empty_input_produces_no_groups(spark, stream, tmp_path):
    assert not groups(stream().catch_up())
    spark.sql("SELECT 1L AS doc_id, '' AS text WHERE false").write.parquet(
        f"{tmp_path}/in box", "append"
    )
    assert not groups(stream().catch_up())
