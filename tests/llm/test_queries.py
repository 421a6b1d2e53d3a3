"""Test the corpus queries on the small tables against reference SQL where available, otherwise against invariants."""

import re
from html import unescape
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from axlecast.llm import queries
from axlecast.llm.definitions import load_query_sql
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import tokenize_words
from tests.running import run_ahead

QUERIES_WITH_SQL = [
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.exact_duplicates,
    queries.archived_pages,
]
QUERIES_WITHOUT_SQL = [
    queries.language_model_scores,
    queries.source_mix,
    queries.hilbert_shards,
    queries.token_lengths,
    queries.main_texts,
]


@pytest.fixture(scope="module")
def rows_of(spark, small_tables):
    with run_ahead(
        spark, small_tables, QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
    ) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def beside_table(rows_of, small_tables):
    def join_with_input(query, table_name="documents"):
        input_pdf = pq.read_table(f"{small_tables}/{table_name}.parquet").to_pandas()
        result_pdf = rows_of(query).to_pandas()
        assert (
            len(input_pdf)
            == len(result_pdf)
            == len(joined_pdf := input_pdf.merge(result_pdf))
        )
        return joined_pdf

    return join_with_input


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(query, rows_of, small_tables):
    assert_same_rows(
        rows_of(query), run_sql(load_query_sql(query.__name__), small_tables)
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(beside_table):
    pdf = beside_table(queries.language_model_scores)
    assert list(pdf.held_out) == [
        crc32(str(doc_id).encode()) % 7 == 2 for doc_id in pdf.doc_id
    ]
    assert set(pdf.train_tokens) == {
        sum(len(tokenize_words(text)) + 1 for text in pdf.text[~pdf.held_out])
    }
    assert (pdf.n_known == pdf.n_tokens)[~pdf.held_out].all()
    assert pdf.score[pdf.held_out].sum() > pdf.base_score[pdf.held_out].sum()


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, medium_tables):
    labels_pdf = pq.read_table(f"{medium_tables}/labels.parquet").to_pandas()
    pdf = (
        queries.toxicity_scores(spark, medium_tables)
        .toArrow()
        .to_pandas()
        .merge(labels_pdf)
        .query("held_out")
    )
    toxic_scores, clean_scores = (
        pdf.score[pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() + (
        toxic_scores[:, None] == clean_scores
    ).mean() / 2 > 0.75
    assert (pdf.predicted == pdf.toxic).mean() > 0.9


def test_source_mix_allocates_full_budget(beside_table):
    pdf = beside_table(queries.source_mix)
    source_stats = pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max", "source_size": "first"}
    )
    assert source_stats.target.sum() == pytest.approx(
        1.5 * sum(len(tokenize_words(text)) for text in pdf.text)
    )
    assert (source_stats.target <= 2 * source_stats.source_size).all() and (
        pdf.taken <= 2 * pdf["size"]
    ).all()
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"]
    ).all()


def test_shards_are_balanced_by_row_count(beside_table):
    pdf = beside_table(queries.hilbert_shards)
    assert list(pdf["size"]) == [len(text.encode()) + 8 for text in pdf.text]
    assert list(pdf.text_crc32) == [crc32(text.encode()) for text in pdf.text]
    counts = pdf.shard.value_counts()
    assert sorted(counts.index) == list(range(24)) and counts.max() - counts.min() <= 1
    assert set(pdf.law) == {"rows"} and pdf.grown_shard.isna().all()


def test_histogram_counts_every_document(rows_of, small_tables):
    num_documents = pq.read_metadata(f"{small_tables}/documents.parquet").num_rows
    assert sum(rows_of(queries.token_lengths)["documents"].to_pylist()) == num_documents


def test_main_text_matches_article_content(beside_table):
    for row in beside_table(queries.main_texts, "pages").itertuples():
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        assert row.n_chars == len(row.text)
