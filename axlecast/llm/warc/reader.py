"""Read a committed WARC archive. Files are streamed in parallel and never have to fit in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from io import BufferedReader

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from axlecast import files
from axlecast.llm.common.batches import CHUNK_BYTES
from axlecast.llm.warc.records import read_pages
from axlecast.operators.joins import join_dimension
from axlecast.scratch import materialize

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "pages": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
HEADER_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
MAX_BATCH_ROWS = 10_000


def get_manifest_path(folder: str) -> str:
    return f"{folder}/manifest"


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file with its name, shard, page count, size and SHA-256."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        get_manifest_path(folder), mode="FAILFAST"
    )


def read_archive(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Return one row per page record with the ``HEADER_SCHEMA`` columns and, optionally, ``payload``.

    The payload is null for revisits. Regardless of ``payloads``, each record is validated against its digests and
    each file against the manifest's page count; corrupt data fails the job.
    """
    manifest_df = read_manifest(spark, folder)
    schema = (
        HEADER_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else HEADER_SCHEMA
    )
    read_partition = partial(
        _read_files, folder=files.get_qualified_uri(spark, folder), schema=schema
    )
    return manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "file"
    ).mapInArrow(read_partition, from_arrow_schema(schema))


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived pages as ``page_id``, ``url`` and ``html``, resolving revisits to their response's HTML."""
    records_df = materialize(read_archive(spark, folder))
    responses_df = records_df.where(col("record_type") == "response")
    revisits_df = records_df.where(col("record_type") == "revisit").select(
        "page_id", "url", "refers_to_record"
    )
    payloads_df = responses_df.select(
        col("record_id").alias("refers_to_record"), "payload"
    )
    page_columns = ("page_id", "url", col("payload").cast("string").alias("html"))
    return responses_df.select(*page_columns).union(
        join_dimension(revisits_df, payloads_df, ["refers_to_record"]).select(
            *page_columns
        )
    )


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffered_pages = []
        buffered_bytes = 0
        page_count = 0
        with BufferedReader(
            filesystem.open_input_stream(f"{root}/{entry['file']}", compression="gzip")
        ) as stream:
            for page in read_pages(stream):
                buffered_pages.append(page)
                buffered_bytes += page["payload_bytes"]
                page_count += 1
                if (
                    buffered_bytes >= CHUNK_BYTES
                    or len(buffered_pages) == MAX_BATCH_ROWS
                ):
                    yield pa.RecordBatch.from_pylist(buffered_pages, schema)
                    buffered_pages, buffered_bytes = [], 0
        if page_count != entry["pages"]:
            raise ValueError(
                f"{entry['file']} is damaged: it holds {page_count} pages instead of {entry['pages']}"
            )
        yield pa.RecordBatch.from_pylist(buffered_pages, schema)
