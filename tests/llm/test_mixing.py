"""Test source mixing against hand-computed targets and the invariants of weighted fair queueing."""

from collections import Counter

import pytest

from axlecast.llm.mixing import assign_cyclic_weights, plan_mix
from axlecast.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    random_text,
    run_named_jobs,
    tokenize_words,
)

# Sorted by code point, the sources get weights 5, 2, 1, 5 and 2. The budget is 150% of 20,000 words.
WORDS_PER_SOURCE = {"Z": 1_000, "a": 12_000, "b": 4_000, "é": 0, None: 3_000}
TARGET_WORD_COUNTS = {"Z": 2_000, "a": 44_000 / 3, "b": 22_000 / 3, "é": 0, None: 6_000}
ROWS = [
    (10_000 * source_index + i, random_text(i, [5, 15][i % 2]), "en", source)
    for source_index, (source, num_words) in enumerate(WORDS_PER_SOURCE.items())
    for i in range(num_words // 10)
] + [(-1, None, None, "é")]


@pytest.fixture(scope="module")
def runs(spark):
    def make_mix_job(docs_df, weights=None, budget_share=1.5):
        def run():
            mix = plan_mix(
                docs_df,
                weights or assign_cyclic_weights(docs_df, [5, 2, 1]),
                budget_share,
                max_epochs=2,
            )
            return (
                mix.report().collect(),
                mix.schedule.collect(),
                mix.apply(docs_df).collect(),
            )

        return run

    single_source_weights_df = create_small_dataframe(
        spark, [("a", 1), ("b", 0)], "source string, weight int"
    )
    return run_named_jobs(
        spark,
        plain=make_mix_job(documents(spark, ROWS)),
        shuffled=make_mix_job(documents(spark, ROWS[::-1]).repartition(3)),
        odd=make_mix_job(
            documents(spark, [*EDGE_CASE_ROWS, (1, random_text(1, 100_000))]),
            budget_share=9,
        ),
        one_source=make_mix_job(
            documents(spark, ROWS), single_source_weights_df, budget_share=0.3
        ),
        empty=make_mix_job(documents(spark, [])),
    )


def test_sampled_word_counts_approximate_source_targets(runs):
    report, sampled_words = runs.plain[0], Counter()
    assert {row.source: row.source_size for row in report} == WORDS_PER_SOURCE
    assert {row.source: row.target for row in report} == pytest.approx(
        TARGET_WORD_COUNTS
    )
    for row in report:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(TARGET_WORD_COUNTS, abs=15)
    assert 30_000 - 15 < sampled_words.total() <= 30_000
    assert {row.copies for row in report if row.source == "a"} == {1, 2}


def test_schedule_is_ordered_by_virtual_finish_time(runs):
    schedule = sorted(runs.plain[1], key=lambda entry: entry.mixed_words)
    cumulative_words = Counter()
    for entry in schedule:
        cumulative_words[entry.source] += entry.size
        assert entry.finish == pytest.approx(
            cumulative_words[entry.source] / TARGET_WORD_COUNTS[entry.source]
        )
        assert entry.mixed_words == cumulative_words.total()
    assert [entry.finish for entry in schedule] == sorted(
        entry.finish for entry in schedule
    )
    ids_by_epoch = [
        [
            entry.doc_id
            for entry in schedule
            if (entry.source, entry.epoch) == ("Z", epoch)
        ]
        for epoch in (0, 1)
    ]
    assert (
        ids_by_epoch[0]
        != ids_by_epoch[1]
        != sorted(ids_by_epoch[1])
        == sorted(ids_by_epoch[0])
    )


def test_report_schedule_and_output_are_consistent(runs):
    report, schedule, rows = runs.plain
    copies = Counter({row.doc_id: row.copies for row in report})
    assert (
        Counter(entry.doc_id for entry in schedule)
        == Counter(row.doc_id for row in rows)
        == copies
    )


def test_mix_is_independent_of_row_order_and_partitioning(runs):
    assert list(map(bag, runs.shuffled)) == list(map(bag, runs.plain))


def test_excludes_sources_with_zero_or_missing_weight(runs):
    rows = runs.one_source[2]
    assert {row.source for row in rows} == {"a"} and len(
        {row.doc_id for row in rows}
    ) == len(rows)
    assert 6_000 - 15 < sum(len(tokenize_words(row.text)) for row in rows) <= 6_000


def test_large_budget_includes_all_edge_case_rows(spark, runs):
    input_rows = documents(
        spark, [*EDGE_CASE_ROWS, (1, random_text(1, 100_000))]
    ).collect()
    assert bag(runs.odd[2]) == bag(input_rows * 2)
    sizes = bag((row.doc_id, row.size) for row in runs.odd[0])
    assert sizes == bag(
        (row.doc_id, len(tokenize_words(row.text))) for row in input_rows
    )
    assert runs.empty == ([], [], [])
