"""Detect benchmark contamination by n-gram matching against a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from axlecast.llm.common.columns import string_or_empty, pack_columns, unpack_columns
from axlecast.llm.phrase_index import PositionalIndex, terms, text_hash
from axlecast.operators.joins import join_small_dimension
from axlecast.scratch import materialize, workspace

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Report each indexed row's overlap with the benchmark ``text``, and which ``item_id`` values it matches.

    Each item is split into n-grams of ``window`` words. A shorter item yields one n-gram, and a null or empty item
    yields none. A document word is a hit if it falls within a matching n-gram. The result has ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit``, ``spans`` (hit ranges as ``start`` and exclusive ``end``), ``item_ids``
    and ``contaminated``, which is true if there are any hits and they cover at least ``min_hit_percent`` of the words.

    Duplicate items count once. Items with a null id produce hits but are not listed. Other columns are ignored.
    """
    with workspace(index.spark) as scratch:
        ngrams_df = scratch.store(_build_benchmark_ngrams(benchmark, window))
        ngram_metadata_df = ngrams_df.select(
            "phrase", size("terms").alias("length"), "item_ids"
        )
        matches_df = join_small_dimension(
            index.search(ngrams_df), ngram_metadata_df, ["phrase"], "inner"
        )
        matched_items_df = matches_df.select(
            "doc", explode("item_ids").alias("item_id")
        )
        doc_items_df = matched_items_df.groupBy("doc").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        n_hit = coalesce("n_hit", lit(0))
        report_df = index.documents().join(
            _merge_match_spans(matches_df).join(doc_items_df, "doc", "left"),
            "doc",
            "left",
        )
        return materialize(
            report_df.select(
                "doc_id",
                "text_hash",
                "n_words",
                n_hit.alias("n_hit"),
                coalesce("spans", array()).alias("spans"),
                coalesce("item_ids", array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, *, sort_postings: bool = True, **options: int
) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``find_contamination`` on it.

    Returns one row per input row, including duplicates and null ids; empty input gives an empty result. Null or
    empty text has no words and is never contaminated. Long text is searched in full. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as scratch:
        index = PositionalIndex.build(
            docs, scratch.new_path(), sort_postings=sort_postings
        )
        return find_contamination(index, benchmark, **options)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``measure_contamination``, preserving all columns.

    Each row is evaluated on its own text, even if it shares a ``doc_id`` with another.
    """
    join_keys = ["doc_id", "text_hash"]
    contaminated_df = (
        measure_contamination(docs, benchmark, **options)
        .where("contaminated")
        .select(*join_keys)
        .distinct()
    )
    packed_df = pack_columns(docs, doc_id=col("doc_id"), text_hash=text_hash())
    return unpack_columns(
        join_small_dimension(
            packed_df, contaminated_df, join_keys, "left_anti", null_safe=True
        )
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct n-grams, each with a ``phrase`` id and the ids of the items that contain it."""
    items_df = benchmark.select(
        "item_id", terms(string_or_empty("text")).alias("words")
    ).where(size("words") > 0)
    start_positions = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(start_positions, lambda start: F.slice("words", start, window))
    return (
        items_df.select("item_id", explode(ngrams).alias("terms"))
        .groupBy("terms")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("phrase", monotonically_increasing_id())
    )


def _merge_match_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per document. The match count is bounded by the document's length."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.select("doc", "start", (col("start") + col("length")).alias("end"))
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
