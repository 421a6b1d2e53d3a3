"""Group near-duplicate documents and deduplicate each group to a single row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from axlecast.llm.common.batches import to_list_array, iter_chunks
from axlecast.llm.common.columns import (
    nulls_last_key,
    string_or_empty,
    pack_columns,
    unpack_columns,
)
from axlecast.llm.near_dedup.components import connected_components
from axlecast.llm.near_dedup.links import CandidateVerifier, build_candidate_clusters
from axlecast.llm.near_dedup.signatures import MinMaxHasher, compute_shingle_sets
from axlecast.operators.joins import SizedDimension, join_small_dimension
from axlecast.operators.sieve import bloom_prefilter
from axlecast.scratch import materialize, workspace

# Small enough for a chunk's shingles to stay in the CPU cache across all permutations.
SKETCH_CHUNK_BYTES = 512 * 1024


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    hasher: MinMaxHasher = MinMaxHasher(),
    **tile_limits: int,
) -> DataFrame:
    """Group documents into connected components, linking pairs with at least ``percent`` Jaccard similarity.

    Each document is represented by its set of ASCII-lowercased ``width``-word shingles. A shorter text forms a
    single shingle. Texts that share an LSH band are verified against their full shingle sets.

    The result has one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    group), ``kept`` (whether the row has that id), ``group_size``, the text's ``digest``, and ``kept_digest`` (the
    digest of the group's first text, ordered by id and digest).

    Null, empty and wordless texts never match, and long texts are not truncated. Duplicate rows count as copies of
    each other and get the same result. Null ids sort last. Empty input gives an empty result, and other columns
    are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        _text_digest().alias("digest"),
        string_or_empty("text").alias("text"),
    )
    compute_sketches = partial(_sketch_batches, width=width, hasher=hasher)
    with workspace(docs.sparkSession) as work:
        sketches = work.store(
            texts.mapInArrow(
                compute_sketches,
                "doc_id long, digest binary, size long, buckets array<long>",
            )
        )
        # Collapse exact duplicates into a single graph node.
        nodes = work.store(
            sketches.where(col("size") > 0)
            .groupBy("digest", "size", "buckets")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        clusters = build_candidate_clusters(nodes, work)
        candidate_nodes = SizedDimension.store(
            nodes.select("node", "digest").join(clusters, "node", "left_semi"), work
        )
        candidate_texts = (
            candidate_nodes.join_to(texts, ["digest"], "inner")
            .groupBy("node")
            .agg(first("text").alias("text"))
        )
        edges = CandidateVerifier(width, percent, **tile_limits).links(
            clusters, work.store(candidate_texts), work
        )
        components = connected_components(edges, work)

        duplicate_nodes = work.store(
            nodes.join(components, "node", "left")
            .where(isnotnull("component") | (col("copies") > 1))
            .select(
                "digest",
                "doc_id",
                "copies",
                coalesce("component", "node").alias("component"),
            )
        )
        group_aggs = F.min(nulls_last_key("doc_id", "digest")).alias("first"), F.sum(
            "copies"
        ).alias("group_size")
        with_group_stats = SizedDimension.store(
            duplicate_nodes.groupBy("component").agg(*group_aggs), work
        ).join_to(duplicate_nodes, ["component"])
        stats_by_digest = SizedDimension.store(
            with_group_stats.select("digest", "first", "group_size"), work
        )
        representative = coalesce("first", nulls_last_key("doc_id", "digest"))
        return materialize(
            stats_by_digest.join_to(sketches.drop("buckets"), ["digest"]).select(
                "doc_id",
                col("size").alias("n_shingles"),
                representative["doc_id"].alias("component_id"),
                representative["doc_id"].eqNullSafe(col("doc_id")).alias("kept"),
                coalesce("group_size", lit(1)).alias("group_size"),
                "digest",
                representative["digest"].alias("kept_digest"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicates``.

    The row with the smallest id is kept. Ties between rows with the same id and text are broken by smallest row hash.
    """
    duplicates = find_near_duplicates(docs, percent, width).where(col("group_size") > 1)
    is_representative = col("kept") & (col("digest") == col("kept_digest"))
    representative_counts = materialize(
        duplicates.groupBy("digest", "component_id").agg(
            count_if(is_representative).alias("firsts")
        )
    )
    joined = join_small_dimension(
        pack_columns(docs, doc_id=col("doc_id"), digest=_text_digest()),
        representative_counts,
        ["digest"],
    )
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    retained_rows = joined.where(isnull("firsts") | has_min_id & (col("firsts") == 1))

    tied_digests = representative_counts.where(col("firsts") > 1)
    if tied_digests.isEmpty():
        return unpack_columns(retained_rows)
    tied_rows = bloom_prefilter(joined, tied_digests, ["digest"]).where(
        has_min_id & (col("firsts") > 1)
    )
    row_struct = struct(*joined.columns)
    deduplicated_ties = (
        tied_rows.groupBy("digest")
        .agg(min_by(row_struct, xxhash64(to_json(row_struct))).alias("row"))
        .select("row.*")
    )
    return unpack_columns(retained_rows.unionByName(deduplicated_ties))


def _text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return unhex(substring(sha2(string_or_empty("text"), 256), 1, 32))


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], width: int, hasher: MinMaxHasher
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", SKETCH_CHUNK_BYTES):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        buckets = hasher.buckets(
            [shingles for shingles in shingle_sets if len(shingles)]
        )
        columns = [
            chunk["doc_id"],
            chunk["digest"],
            sizes,
            to_list_array(buckets.ravel(), hasher.bands * (sizes > 0)),
        ]
        yield pa.record_batch(columns, names=["doc_id", "digest", "size", "buckets"])
