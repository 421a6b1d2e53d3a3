"""Induce a wrapper (extraction rule) for each layout of a host from all of the host's pages, and apply it.

Each page is parsed once. Every distinct layout is aligned with the host's most common layout to map corresponding
nodes of different pages to the same slot. Slot statistics are then aggregated per host: constant text is
template, and the variable slots that hold the article are content. A host's pages are never grouped into a
single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    greatest,
    inline,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from axlecast.llm.common.batches import iter_chunks
from axlecast.llm.common.columns import sanitize_utf8, string_or_empty
from axlecast.llm.extraction.content import CHAR_COUNT_FIELDS, content_nodes
from axlecast.llm.extraction.dom import ParsedPage
from axlecast.llm.extraction.matching import name_slots
from axlecast.operators.joins import SizedDimension, join_small_dimension
from axlecast.scratch import Workspace, materialize, workspace

# A text is constant if it appears in the same slot in at least this number and share of the host's distinct articles.
MIN_CONSTANT_ARTICLES = 3
MIN_CONSTANT_SHARE = 0.9

_BLOCK_TYPE = pa.struct(
    {"node": pa.int32(), "text": pa.string(), "link_chars": pa.int64()}
)
_PARSED_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "labels": pa.list_(pa.string()),
        "parents": pa.list_(pa.int32()),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``blocks`` in document order for each input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space.
    Null or empty HTML gives empty text; long or malformed HTML is parsed in full. Pages without a usable ``url`` are
    treated as one host. Hosts with too few pages to detect constant text fall back on markup and text distribution.
    Duplicate rows are preserved but counted once in the statistics, so they don't cause an article to be classified
    as template. Empty input gives an empty result, and other columns are ignored.
    """
    parsed_df = materialize(parse_pages(pages))
    return apply_wrappers(parsed_df, induce_wrappers(parsed_df))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its layout and blocks. ``host`` and ``layout`` are hashes; ``layout`` is unique across hosts."""
    raw_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_utf8("html").alias("html"),
    )
    host_hash = xxhash64(
        lower(
            regexp_extract(
                string_or_empty("url"), r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1
            )
        )
    )
    parsed_df = raw_df.mapInArrow(
        _parse_html_batches, from_arrow_schema(_PARSED_PAGE_SCHEMA)
    ).withColumn("host", host_hash)
    return parsed_df.withColumn("layout", xxhash64("host", "labels", "parents"))


def induce_wrappers(parsed_df: DataFrame) -> DataFrame:
    """Return one row per ``layout``, with per-node ``is_content`` flags and ``constants`` (hashes of constant texts)."""
    with workspace(parsed_df.sparkSession) as scratch:
        layouts_df = _align_layouts(parsed_df, scratch)
        nodes_df = layouts_df.select(
            "layout", "host", posexplode("slots").alias("node", "slot")
        )
        slot_stats_dim = SizedDimension.store(
            _aggregate_slot_stats(parsed_df, nodes_df, scratch), scratch
        )
        constants = coalesce("constants", array()).alias("constants")
        node_stats = struct(
            "node", struct(*CHAR_COUNT_FIELDS).alias("usage"), constants
        )
        layout_stats_df = (
            slot_stats_dim.join_to(nodes_df, ["host", "slot"])
            .fillna(0, list(CHAR_COUNT_FIELDS))
            .groupBy("layout")
            .agg(sort_array(collect_list(node_stats)).alias("nodes"))
        )
        is_content = arrow_udf(_select_content_nodes, "array<boolean>")(
            "labels", "parents", "nodes.usage"
        )
        classified_df = layouts_df.join(layout_stats_df, "layout").withColumn(
            "is_content", is_content
        )
        return materialize(
            classified_df.select("layout", "is_content", "nodes.constants")
        )


def apply_wrappers(parsed_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    def is_content_block(block: Column) -> Column:
        is_constant = array_contains(
            col("constants")[block["node"]], xxhash64(block["text"])
        )
        return col("is_content")[block["node"]] & ~is_constant

    joined_df = join_small_dimension(
        parsed_df.select("page_id", "url", "layout", "blocks"), wrappers_df, ["layout"]
    )
    content_df = joined_df.withColumn(
        "blocks", F.filter("blocks", is_content_block)["text"]
    )
    return content_df.select(
        "page_id", "url", array_join("blocks", " ").alias("text"), "blocks"
    )


def _align_layouts(parsed_df: DataFrame, scratch: Workspace) -> DataFrame:
    """Align each distinct layout with its host's most common layout and return it with the ``slots`` of its nodes."""
    layouts_df = scratch.store(
        parsed_df.groupBy("host", "layout", "labels", "parents").count()
    )
    ranking_key = struct("count", (-size("labels")).alias("brevity"), "layout")
    models_df = layouts_df.groupBy("host").agg(
        max_by(struct("labels", "parents"), ranking_key).alias("model")
    )
    joined_df = SizedDimension.store(models_df, scratch).join_to(layouts_df, ["host"])
    slots = arrow_udf(_align_slots, "array<long>")(
        "labels", "parents", "model.labels", "model.parents"
    )
    return scratch.store(
        joined_df.select("host", "layout", "labels", "parents", slots.alias("slots"))
    )


def _aggregate_slot_stats(
    parsed_df: DataFrame, nodes_df: DataFrame, scratch: Workspace
) -> DataFrame:
    """Compute the average ``CHAR_COUNT_FIELDS`` per article and the hashes of constant texts for each host and slot.

    Pages count as the same article if their two longest blocks are the same.
    """
    block_stats = transform(
        "blocks",
        lambda block: struct(
            length(block["text"]).alias("chars"),
            xxhash64(block["text"]).alias("text"),
            block["node"].alias("node"),
            block["link_chars"].alias("link_chars"),
        ),
    )
    pages_df = scratch.store(
        parsed_df.select(
            "host", "layout", sort_array(block_stats, asc=False).alias("blocks")
        )
    )
    pages_df = pages_df.withColumn("article", xxhash64(F.slice("blocks.text", 1, 2)))
    host_counts_df = (
        pages_df.where(size("blocks") > 0)
        .groupBy("host")
        .agg(count_distinct("article").alias("all"))
    )
    blocks_df = pages_df.select("layout", "article", inline("blocks"))
    text_counts_df = (
        join_small_dimension(blocks_df, nodes_df, ["layout", "node"], "inner")
        .groupBy("host", "slot", "text", "chars", "link_chars")
        .agg(count_distinct("article").alias("articles"))
    )
    is_constant = col("articles") >= greatest(
        lit(MIN_CONSTANT_ARTICLES), MIN_CONSTANT_SHARE * col("all")
    )
    return (
        SizedDimension.store(host_counts_df, scratch)
        .join_to(text_counts_df, ["host"], "inner")
        .groupBy("host", "slot", "all")
        .agg(
            (F.sum(col("chars") * col("articles")) / col("all")).alias("chars"),
            (F.sum(col("link_chars") * col("articles")) / col("all")).alias(
                "link_chars"
            ),
            (F.sum("chars") / col("all")).alias("new_chars"),
            collect_set(when(is_constant, col("text"))).alias("constants"),
        )
    )


def _parse_html_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        pages = [ParsedPage(html) for html in chunk["html"].to_pylist()]
        parsed_columns = (
            [getattr(page, name) for page in pages]
            for name in ("labels", "parents", "blocks")
        )
        yield pa.record_batch(
            [chunk["page_id"], chunk["url"], *parsed_columns],
            schema=_PARSED_PAGE_SCHEMA,
        )


def _align_slots(
    labels: pa.Array, parents: pa.Array, model_labels: pa.Array, model_parents: pa.Array
) -> pa.Array:
    layouts = zip(labels.to_pylist(), parents.to_pylist())
    models = zip(model_labels.to_pylist(), model_parents.to_pylist())
    return pa.array(map(name_slots, layouts, models), pa.list_(pa.int64()))


def _select_content_nodes(
    labels: pa.Array, parents: pa.Array, usage: pa.Array
) -> pa.Array:
    content_flags = map(
        content_nodes, labels.to_pylist(), parents.to_pylist(), usage.to_pylist()
    )
    return pa.array(content_flags, pa.list_(pa.bool_()))
