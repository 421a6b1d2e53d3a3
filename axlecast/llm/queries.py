"""Queries that run each corpus operator with its production settings on a full table in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, sha2, size, sort_array

from axlecast.llm import recipe
from axlecast.llm.decontamination import measure_contamination
from axlecast.llm.exact_dedup import StreamingDeduplicator
from axlecast.llm.extraction.wrappers import extract_main_text
from axlecast.llm.language_model.training import train_language_model
from axlecast.llm.near_dedup.groups import find_near_duplicates
from axlecast.llm.sharding import stored_size_bytes, text_checksum
from axlecast.llm.tables import read_table, get_table_path
from axlecast.llm.token_counts import compute_length_histogram
from axlecast.llm.warc.reader import read_archive
from axlecast.llm.warc.writer import write_archive
from axlecast.scratch import create_scratch_dir


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's payload size, digest and revisit target."""
    archive_dir = create_scratch_dir(spark)
    write_archive(read_table(spark, tables_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model and a unigram baseline.

    One seventh of the documents is held out from training.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = recipe.is_held_out(recipe.LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.where(~held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items they match."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _as_long(size("item_ids"), "n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run streaming deduplication and return each document's exact-duplicate group and the group's retained row."""
    deduplicator = StreamingDeduplicator(
        spark, get_table_path(tables_dir, "documents"), create_scratch_dir(spark)
    )
    groups = deduplicator.catch_up().groups()
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's connected component at an 85% similarity threshold, and whether the document is kept."""
    groups = find_near_duplicates(
        read_table(spark, tables_dir, "documents"), percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability from a model trained on three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = recipe.train_default_toxicity_model(spark, tables_dir).score(docs)
    return scored.select(
        "doc_id",
        recipe.is_held_out(recipe.TOXICITY_FOLDS).alias("held_out"),
        "score",
        "predicted",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, along with its source's size and target."""
    report = recipe.plan_default_mix(
        read_table(spark, tables_dir, "documents")
    ).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def hilbert_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot by evenly splitting a Hilbert curve over source, language and length."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", *recipe.SHARD_DIMENSIONS
    )
    docs_with_stats = docs.withColumns(
        {"size": stored_size_bytes(), "text_crc32": text_checksum()}
    )
    return recipe.assign_default_shards(
        docs_with_stats, keep=["doc_id", "size", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit(recipe.SHARD_BALANCE).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the exact histogram of document token lengths, with the tokens left after truncating to each length."""
    return compute_length_histogram(read_table(spark, tables_dir, "documents"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    extracted = extract_main_text(read_table(spark, tables_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", _as_long(length("text"), "n_chars")
    )


def _as_long(column: Column, name: str) -> Column:
    return column.cast("long").alias(name)
