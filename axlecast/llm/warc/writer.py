"""Sharded WARC writer with deterministic output, independent of row order and cluster configuration.

Pages are range-partitioned and sorted by URL, and each shard is written as a sequence of files. A task writes each
file under a temporary name and then renames it to include its digest, so task retries are idempotent.
Writing the manifest commits the archive; readers ignore any file that it doesn't list.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, octet_length, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from axlecast import files
from axlecast.llm.common.columns import nulls_last_key, string_or_empty
from axlecast.llm.common.ranges import range_partition_id
from axlecast.llm.warc.reader import MANIFEST_SCHEMA, get_manifest_path, read_manifest
from axlecast.llm.warc.records import build_warcinfo_record, build_page_record
from axlecast.operators.joins import join_dimension, union_all
from axlecast.scratch import Workspace, workspace

# The default shard count is the square root of the total payload size in this unit: 62 for 1 GB, 19,532 for 100 TB.
SHARD_UNIT_BYTES = 256 * 1024

_SORT_COLUMNS = ("url", "page_id", "digest")


def write_archive(
    pages_df: DataFrame,
    folder: str,
    *,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    shards: int | None = None,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record per row of ``pages_df`` and return the manifest, which has one row per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id``
    becomes a response and the others become revisits. A file's compressed size exceeds ``max_file_bytes`` only if
    a single page does. ``folder`` must be on a file system supported by PyArrow and must not contain an archive.

    Null ``html`` is written as an empty payload, and long payloads are never truncated. A null ``page_id`` sorts
    last. A null or empty ``url`` reads back as null; spaces and control characters in URLs are percent-encoded.
    Ties are broken by ``url``, and duplicate rows each get their own record. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    payload = string_or_empty("html").cast("binary")
    records_df = pages_df.select(
        col("url").cast("string"),
        col("page_id").cast("long"),
        sha2(payload, 256).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    write_partition = partial(
        _write_shards,
        folder=files.get_qualified_uri(spark, folder),
        date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        max_file_bytes=max_file_bytes,
    )
    with files.creating(spark, get_manifest_path(folder)) as staging_path, workspace(
        spark
    ) as scratch:
        keys_df = scratch.store(records_df.drop("payload"))
        row_count, total_bytes = keys_df.select(count("*"), F.sum("size")).first()
        shards = shards or math.isqrt((total_bytes or 0) // SHARD_UNIT_BYTES) + 1
        references_df = _find_revisit_originals(
            keys_df.where(col("size") >= min_revisit_bytes), scratch
        )
        sorted_df = _sort_into_shards(
            records_df,
            references_df,
            range_partition_id(keys_df, _SORT_COLUMNS, shards, row_count),
            shards,
        )
        sorted_df.mapInArrow(
            write_partition, from_arrow_schema(MANIFEST_SCHEMA)
        ).write.json(staging_path)
    return read_manifest(spark, folder)


def _find_revisit_originals(keys_df: DataFrame, scratch: Workspace) -> DataFrame:
    """For each page with a duplicated payload, return a reference to the original page that stores the payload."""
    duplicates_df = (
        keys_df.groupBy("digest")
        .agg(
            F.min(nulls_last_key("page_id", "url")).alias("original"),
            count("*").alias("pages"),
        )
        .where(col("pages") > 1)
    )
    return join_dimension(
        keys_df, scratch.store(duplicates_df), ["digest"], "inner"
    ).select(*_SORT_COLUMNS, "original")


def _sort_into_shards(
    records_df: DataFrame, references_df: DataFrame, shard_id: Column, num_shards: int
) -> DataFrame:
    """Shard and sort the records, attaching references by union and window so payloads are shuffled only once."""
    is_record = col("size").isNotNull()
    page_window = (
        Window.partitionBy("shard", *_SORT_COLUMNS)
        .orderBy("size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_original = (col("original") == nulls_last_key("page_id", "url")) & (
        col("repeat") == 0
    )
    return (
        union_all([records_df, references_df])
        .withColumn("shard", shard_id)
        .repartitionById(num_shards, "shard")
        .withColumns(
            {
                "original": first("original").over(page_window),
                "repeat": count("size").over(page_window) - 1,
            }
        )
        .where(is_record)
        .withColumn("original", when(~is_original, col("original")))
        .sortWithinPartitions("shard", *_SORT_COLUMNS)
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(folder)
    pages = (page for batch in batches for page in batch.to_pylist())
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        for file_index, records in groupby(
            _assign_records_to_files(shard_pages, date, max_file_bytes), itemgetter(0)
        ):
            temp_path = f"{root}/_draft-{uuid4().hex}"
            digest = sha256()
            record_count = 0
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1024**2
            ) as stream:
                for _, record in records:
                    stream.write(record)
                    digest.update(record)
                    record_count += 1
                file_size = stream.tell()
            file_name = (
                f"pages-{shard:05d}-{file_index:05d}-{digest.hexdigest()[:16]}.warc.gz"
            )
            filesystem.move(temp_path, f"{root}/{file_name}")
            entry = {
                "file": file_name,
                "shard": shard,
                "pages": record_count - 1,
                "bytes": file_size,
                "sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([entry], MANIFEST_SCHEMA)


def _assign_records_to_files(
    pages: Iterable[dict], date: str, max_file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(file index, gzipped record)`` pairs for a shard, rolling over to a new file at the size limit."""
    file_index, remaining_bytes = -1, 0
    for page in pages:
        record = build_page_record(page, date)
        if len(record) > remaining_bytes:
            warcinfo = build_warcinfo_record(sha256(record).hexdigest(), date)
            file_index = file_index + 1
            remaining_bytes = max_file_bytes - len(warcinfo)
            yield file_index, warcinfo
        remaining_bytes -= len(record)
        yield file_index, record
