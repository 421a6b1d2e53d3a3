"""A positional inverted index in Parquet, with exact phrase and proximity search.

Each task indexes its own documents into one segment, so building the index requires no shuffle. A search
intersects the offset-adjusted postings of each phrase's rarest terms, then checks the other terms only at
the candidate positions. This avoids joining phrases to the long posting lists of common words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_count,
    bit_or,
    col,
    collect_set,
    concat,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from axlecast.llm.common.columns import ascii_lower, string_or_empty
from axlecast.operators.joins import SizedDimension
from axlecast.operators.sieve import bloom_prefilter
from axlecast.scratch import Workspace, materialize, workspace

NUM_RAREST_TERMS = 2

_MATCH_KEY = ("phrase", "doc", "start")


def terms(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return regexp_extract_all(ascii_lower(text), lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows with the same ``doc_id``."""
    return xxhash64(string_or_empty("text"))


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index stored at ``path``. Its ``doc`` column is a surrogate key, unique per indexed row."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, *, sort_postings: bool = True
    ) -> PositionalIndex:
        """Index every term of every row, with no length limit.

        Null text has no terms. Duplicate rows and rows with null ids are indexed too. Sorting a segment's postings
        by term uses all the memory available to a task; search results are the same with ``sort_postings=False``.
        """
        doc_metadata = struct(
            monotonically_increasing_id().alias("doc"),
            "doc_id",
            text_hash().alias("text_hash"),
        )
        # A sentinel posting with a null term marks the end of each document. Only that posting stores the metadata.
        terms_with_sentinel = concat(
            terms(string_or_empty("text")), array(lit(None).cast("string"))
        )
        entries = (
            docs.select(doc_metadata.alias("identity"), "text")
            .select(
                "identity", posexplode(terms_with_sentinel).alias("position", "term")
            )
            .select(
                "term",
                "identity.doc",
                "position",
                when(isnull("term"), col("identity")).alias("ends"),
            )
        )
        if sort_postings:
            # Sorting by an integer hash clusters each term's postings much faster than sorting by the string.
            entries = entries.sortWithinPartitions(F.hash("term"))
        entries.write.parquet(path, compression="zstd")
        return cls(docs.sparkSession, path)

    @cached_property
    def _entries(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def postings(self) -> DataFrame:
        """Return the postings as ``term``, ``doc`` and zero-based ``position``."""
        return self._entries.where(isnotnull("term")).drop("ends")

    def documents(self) -> DataFrame:
        """Return ``doc``, ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        sentinels = self._entries.where(isnotnull("ends.doc"))
        return sentinels.select("ends.*", col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return every match as ``phrase``, ``doc`` and ``start``.

        ``phrases`` must have a unique ``phrase`` key and a ``terms`` array. A phrase matches at ``start`` if each
        term i is positioned between ``start + i`` and ``start + i + slop``, and at least one term is exactly at
        ``start + i``. A slop of 0 matches the exact phrase, 1 allows an inserted word, and 2 allows adjacent terms
        to be transposed. With a nonzero slop, one word may match several nearby repeats of the same term.
        A phrase with no terms never matches.
        """
        with workspace(self.spark) as work:
            exploded_terms = posexplode("terms").alias("offset", "term")
            phrase_terms = SizedDimension.store(
                phrases.select("phrase", size("terms").alias("length"), exploded_terms),
                work,
            )
            vocabulary = SizedDimension.store(
                phrase_terms.rows.select("term").distinct(), work
            )
            shift = explode(sequence(lit(0), lit(slop)))
            candidates = work.store(
                self._intersect(
                    self._rarest(phrase_terms.rows, vocabulary, work), shift
                )
            )
            return materialize(
                self._confirm(candidates, phrase_terms, vocabulary, shift)
            )

    def _rarest(
        self, phrase_terms: DataFrame, vocabulary: SizedDimension, work: Workspace
    ) -> SizedDimension:
        """Select each phrase's terms with the shortest posting lists, dropping phrases that have an unindexed term."""
        frequencies = (
            vocabulary.join_to(self.postings(), ["term"], "left_semi")
            .groupBy("term")
            .count()
        )
        rarity_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked = (
            SizedDimension.store(frequencies, work)
            .join_to(phrase_terms, ["term"])
            .withColumns(
                {
                    "rank": row_number().over(rarity_window),
                    "fewest": first("count").over(rarity_window),
                }
            )
        )
        is_selected = (col("rank") <= NUM_RAREST_TERMS) & isnotnull("fewest")
        return SizedDimension.store(
            ranked.where(is_selected).select(*phrase_terms.columns, "rank"), work
        )

    def _intersect(self, rarest_terms: SizedDimension, shift: Column) -> DataFrame:
        """Intersect the posting lists of each phrase's rarest terms to get candidate start positions."""
        return (
            rarest_terms.join_to(self.postings(), ["term"], "inner")
            .withColumn("shift", shift)
            .withColumn("start", col("position") - col("offset") - col("shift"))
            .groupBy(*_MATCH_KEY, "length")
            .agg(bit_count(bit_or(expr("shiftleft(1, rank)"))).alias("found"))
            .where(col("found") == least("length", lit(NUM_RAREST_TERMS)))
            .select(*_MATCH_KEY)
        )

    def _confirm(
        self,
        candidates: DataFrame,
        phrase_terms: SizedDimension,
        vocabulary: SizedDimension,
        shift: Column,
    ) -> DataFrame:
        expected_postings = (
            phrase_terms.join_to(candidates, ["phrase"], "inner")
            .withColumn("shift", shift)
            .withColumn("position", col("start") + col("offset") + col("shift"))
        )
        candidate_postings = vocabulary.join_to(
            bloom_prefilter(self.postings(), candidates, ["doc"]), ["term"], "left_semi"
        )
        return (
            expected_postings.join(
                candidate_postings, ["doc", "position", "term"], "left_semi"
            )
            .groupBy(*_MATCH_KEY, "length")
            .agg(
                size(collect_set("offset")).alias("found"),
                F.min("shift").alias("least_shift"),
            )
            .where((col("found") == col("length")) & (col("least_shift") == 0))
            .select(*_MATCH_KEY)
        )
