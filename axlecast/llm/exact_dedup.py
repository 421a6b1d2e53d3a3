"""Streaming exact deduplication of documents in Parquet files.

State is stored in RocksDB and never expires. It maps each digest to the id and storage location of the first
document with that digest, but does not hold the text. When a digest recurs, both texts are fetched and
compared byte by byte, so a hash collision never causes a document to be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from axlecast import files
from axlecast.llm.common.columns import (
    nulls_last_key,
    string_or_empty,
    collapse_whitespace,
)
from axlecast.operators.joins import SizedDimension, join_dimension, union_all
from axlecast.scratch import Workspace, materialize, workspace
from axlecast.session import create_small_dataframe
from axlecast.streaming.state import disk_backed_state

# Files to reread are selected by a hash bucket of their path, which bounds the size of the filter's IN list.
NUM_FILE_BUCKETS = 2**16

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_LINK_SCHEMA = f"doc_id long, locator {_LOCATOR_TYPE}, digest string, first_id long, first_locator {_LOCATOR_TYPE}"


def sha256(content: Column) -> Column:
    return sha2(content, 256)


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Deduplicate ``source``, a Parquet file or append-only directory, storing state and results in ``folder``.

    Texts are compared byte by byte after collapsing each run of ASCII whitespace to one space. Null is treated as
    empty, and long texts are compared in full. Rows are identified by file and row index, so duplicate rows and null
    ids need no special handling. Other columns are not read. Source files must be immutable.

    Texts whose digests collide are deduplicated separately. If the file containing a text's first occurrence has
    been deleted, the next duplicate is treated as new and replaces it.
    """

    spark: SparkSession
    source: str
    folder: str
    max_batch_bytes: int = 2**40
    digest: Callable[[Column], Column] = sha256

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the stream with a trigger ``interval`` such as ``"5 minutes"``, or ``availableNow`` by default."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        # Process files regardless of their modification time.
        docs_df = (
            reader.option("maxFileAge", "36500d")
            .parquet(self._pattern())
            .select("doc_id", "text", _row_locator())
        )
        # current_timestamp() is the micro-batch timestamp, so a digest's first document never changes.
        state_df = (
            docs_df.withColumns(
                {
                    "arrived": current_timestamp(),
                    "document": nulls_last_key("doc_id", "locator"),
                }
            )
            .groupBy(self.digest(_normalized_text_bytes()).alias("digest"))
            .agg(
                F.min(struct("arrived", "document"))["document"].alias("first"),
                count("*").alias("seen"),
            )
            .select("first.doc_id", "first.locator", "digest", "seen")
        )
        # Each micro-batch contains the updated state rows plus the incoming documents without their text.
        writer = (
            union_all([state_df, docs_df.drop("text")])
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        with disk_backed_state(self.spark):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/state")
                .start()
            )

    def catch_up(self) -> StreamingDeduplicator:
        self.start().awaitTermination()
        return self

    def links(self) -> DataFrame:
        """Return each processed document with the ``first_id`` and ``first_locator`` of its text's first occurrence.

        A document with new text links to itself. Within a micro-batch, the smallest id is first. Links are immutable.
        """
        if not files.glob(self.spark, f"{self.folder}/links/batch=*"):
            return create_small_dataframe(self.spark, [], _LINK_SCHEMA)
        return (
            self.spark.read.schema(_LINK_SCHEMA)
            .parquet(f"{self.folder}/links")
            .drop("batch")
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed document.

        Each duplicate group keeps exactly one row: the one with the smallest id, regardless of arrival order. Null ids
        sort last, and ties are broken by file and row index. Empty input gives an empty result.
        """
        links_df = self.links()
        duplicate_groups_df = (
            links_df.groupBy("first_locator")
            .agg(
                F.min(nulls_last_key("doc_id", "locator")).alias("keeper"),
                count("*").alias("group_size"),
            )
            .where(col("group_size") > 1)
        )
        canonical_doc = coalesce("keeper", nulls_last_key("doc_id", "locator"))
        return join_dimension(
            links_df, materialize(duplicate_groups_df), ["first_locator"]
        ).select(
            "doc_id",
            canonical_doc["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical_doc["locator"] == col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _pattern(self) -> str:
        """Return ``source`` as a glob. File streams treat a plain path as a directory, but a glob can match a file."""
        parent, separator, name = self.source.rstrip("/").rpartition("/")
        return f"{parent}{separator}{{{name}}}"

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        output_path = f"{self.folder}/links/batch={batch_id}"
        with workspace(self.spark) as scratch:
            # Evaluating the batch updates the state store, so replayed batches must be evaluated too.
            stored_batch_df = scratch.store(batch_df)
            if files.exists(self.spark, output_path):
                return
            grouped_by_doc = stored_batch_df.withColumn(
                "is_new", isnull("seen")
            ).groupBy("doc_id", "locator")
            docs_df = scratch.store(
                grouped_by_doc.agg(
                    *(F.max(name).alias(name) for name in ("digest", "seen", "is_new"))
                )
            )
            first_docs_df = docs_df.where(col("is_new") & isnotnull("seen")).select(
                "doc_id", "locator", "digest"
            )
            self_links_df = first_docs_df.withColumns(
                {"first_id": col("doc_id"), "first_locator": col("locator")}
            )
            shared_digest_df = docs_df.where(~col("seen").eqNullSafe(1))
            with files.creating(self.spark, output_path) as staging_path:
                self_links_df.unionByName(
                    self._check_hits(shared_digest_df, scratch)
                ).write.parquet(staging_path)

    def _check_hits(self, docs_df: DataFrame, scratch: Workspace) -> DataFrame:
        """Link each digest hit to the first document with that digest if their content is identical."""
        contents_df = self._fetch(
            docs_df.select("locator", isnull("seen").alias("is_hit")), scratch
        )
        links_df = scratch.store(
            _compare(contents_df.where("is_hit"), contents_df.where(~col("is_hit")))
        )
        unmatched_df = links_df.where(isnull("first_locator"))
        if unmatched_df.count() == 0:
            return links_df
        return links_df.unionByName(self._check_refuted(unmatched_df, scratch)).where(
            isnotnull("first_locator")
        )

    def _check_refuted(self, hits_df: DataFrame, scratch: Workspace) -> DataFrame:
        """Resolve unmatched hits by comparing them with earlier texts that share their digest, and with each other."""
        originals_df = self.links().where(col("locator") == col("first_locator"))
        candidates_df = SizedDimension.store(
            hits_df.select("digest").distinct(), scratch
        ).join_to(originals_df, ["digest"], "left_semi")
        locators_df = candidates_df.unionByName(hits_df).select(
            "locator", isnull("first_locator").alias("is_hit")
        )
        contents_df = self._fetch(locators_df, scratch)
        precedence = struct(
            "is_hit", nulls_last_key("doc_id", "locator").alias("document")
        )
        first_docs_df = contents_df.groupBy("digest", "content").agg(
            F.min(precedence)["document"].alias("first")
        )
        return _compare(
            contents_df.where("is_hit"),
            first_docs_df.select("digest", "content", "first.*"),
        )

    def _fetch(self, locators_df: DataFrame, scratch: Workspace) -> DataFrame:
        """Look up ``doc_id``, ``content`` and ``digest`` by locator, reading only files in the matching hash buckets."""
        locator_dim = SizedDimension.store(locators_df, scratch)
        buckets = locator_dim.rows.select(
            collect_set(_file_bucket("locator.file"))
        ).first()[0]
        source_df = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self._pattern())
        docs_df = source_df.where(
            _file_bucket("_metadata.file_path").isin(buckets)
        ).select("doc_id", "text", _row_locator())
        fetched_df = (
            locator_dim.join_to(docs_df, ["locator"], "inner")
            .withColumn("content", _normalized_text_bytes())
            .drop("text")
        )
        return scratch.store(
            fetched_df.withColumn("digest", self.digest(col("content")))
        )


def _compare(hits_df: DataFrame, first_docs_df: DataFrame) -> DataFrame:
    """Join hits to first documents on digest. ``first_id`` and ``first_locator`` are null unless the content matches."""
    lookup_df = first_docs_df.select(
        "digest", struct("doc_id", "locator", "content").alias("first")
    )
    matched_doc = when(col("content") == col("first.content"), col("first"))
    return join_dimension(hits_df, lookup_df, ["digest"]).select(
        "doc_id",
        "locator",
        "digest",
        matched_doc["doc_id"].alias("first_id"),
        matched_doc["locator"].alias("first_locator"),
    )


def _normalized_text_bytes() -> Column:
    return collapse_whitespace(string_or_empty("text")).cast("binary")


def _row_locator() -> Column:
    locator = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
    return locator.alias("locator")


def _file_bucket(path_col: str) -> Column:
    return pmod(F.hash(path_col), lit(NUM_FILE_BUCKETS))
