"""Test Hilbert curve properties, shard balancing, and data skipping for filters on any clustering dimension."""

from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from axlecast.llm.hilbert import hilbert_index
from axlecast.llm.sharding import assign_shards, compute_shard_bounds, write_shards
from axlecast.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents, run_named_jobs

DIMENSIONS = ["source", "lang", "n_chars"]
_random = Random(0)
ROWS = [
    *(
        (n, "é" * _random.randrange(3_000), f"l{n % 16}", f"s{_random.randrange(16)}")
        for n in range(3_000)
    ),
    *((doc_id, "one crowded cell", "l3", "s3") for doc_id in range(3_000, 4_500)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def runs(spark):
    docs_df = documents(spark, ROWS)
    return run_named_jobs(
        spark,
        rows=lambda: assign_shards(docs_df, DIMENSIONS, 24).collect(),
        shuffled=lambda: assign_shards(
            documents(spark, ROWS[::-1]).repartition(3), DIMENSIONS, 24
        ).collect(),
        bytes=lambda: assign_shards(docs_df, DIMENSIONS, 24, "bytes").collect(),
        few=lambda: assign_shards(
            documents(spark, EDGE_CASE_ROWS), DIMENSIONS, 24
        ).collect(),
        empty=lambda: assign_shards(documents(spark, []), DIMENSIONS, 24).collect(),
        even=lambda: assign_shards(
            documents(spark, ROWS[:3_000]), DIMENSIONS, 64, keep=["doc_id", *DIMENSIONS]
        ),
    )


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    cells_df = create_small_dataframe(
        spark,
        ([list(cell)] for cell in product(range(2**bits), repeat=dimensions)),
        "cell array<int>",
    )
    index_col = hilbert_index([col("cell")[axis] for axis in range(dimensions)], bits)
    indices, path = zip(*sorted(cells_df.select(index_col, "cell").collect()))
    assert indices == tuple(range(2 ** (dimensions * bits)))
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))
    orthants = [tuple(value >> (bits - 1) for value in cell) for cell in path]
    assert (
        sum(previous != current for previous, current in pairwise(orthants))
        == 2**dimensions - 1
    )


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_contiguous_curve_ranges_with_consecutive_slots(runs, balance):
    shards = group_by_shard(getattr(runs, balance))
    assert list(shards) == list(range(24))
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    ordered_rows = [row for rows in shards.values() for row in rows]
    assert all(
        previous.curve_index <= current.curve_index
        for previous, current in pairwise(ordered_rows)
    )
    assert bag((row.doc_id, row.text, row.weight) for row in ordered_rows) == bag(
        (*row[:2], "theirs") for row in ROWS
    )


def test_shards_are_balanced(runs):
    assert {len(rows) for rows in group_by_shard(runs.rows).values()} == {
        len(ROWS) // 24,
        len(ROWS) // 24 + 1,
    }
    row_sizes = [
        [len((row.text or "").encode()) + 8 for row in rows]
        for rows in group_by_shard(runs.bytes).values()
    ]
    target_bytes = sum(map(sum, row_sizes)) / 24
    assert all(
        abs(sum(current) - target_bytes) <= max(previous[-1], current[-1])
        for previous, current in pairwise([[0], *row_sizes])
    )
    assert [len(rows) for rows in group_by_shard(runs.few).values()] == [1] * len(
        EDGE_CASE_ROWS
    )
    assert runs.empty == []


def test_sharding_is_independent_of_row_order_and_partitioning(runs):
    assert bag(runs.shuffled) == bag(runs.rows)


def test_filter_on_any_dimension_skips_most_files(runs, tmp_path):
    write_shards(runs.even, f"{tmp_path}/shards")
    bounds = compute_shard_bounds(runs.even, DIMENSIONS).collect()
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(row_group.num_rows for row_group in row_groups) == 3_000
    for column_index, (name, value) in enumerate(
        {"source": "s7", "lang": "l10", "n_chars": 1_100}.items(), start=1
    ):
        assert sum(shard[name].min <= value <= shard[name].max for shard in bounds) < 32
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            sum(stats.min <= value <= stats.max for stats in column_stats)
            < len(row_groups) / 2
        )
