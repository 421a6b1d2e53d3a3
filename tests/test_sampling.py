"""Stratified splits and folds have exact sizes and are independent of input order and partitioning."""

from collections import Counter
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from axlecast.operators.sampling import allocate_proportionally, compute_class_weights
from axlecast.plans.examples import split_examples
from axlecast.queries import modelling
from axlecast.queries.definitions import load_sql_definition
from axlecast.session import create_small_dataframe
from tests.comparison import assert_same_rows, run_sql


def examples(spark, count=1_000):
    rows = [("month", seq, int(seq < count / 10)) for seq in range(count)]
    return create_small_dataframe(spark, rows, "horizon string, seq bigint, label int")


@given(
    st.dictionaries(st.integers(0, 5), st.integers(1, 10**15), min_size=1),
    st.fractions(0, 1),
)
def test_allocations_sum_to_total_with_rounding_error_below_one(sizes, fraction):
    population = sum(sizes.values())
    total = ceil(population * fraction)
    allocations = allocate_proportionally(total, sizes)
    assert sum(allocations.values()) == total
    assert all(
        abs(allocations[label] * population - total * size) < population
        for label, size in sizes.items()
    )


def test_minority_class_weight_is_sqrt_of_imbalance_ratio():
    assert compute_class_weights({0: 900, 1: 100}) == {0: 1.0, 1: 3.0}


def test_subsets_and_folds_are_stratified_by_label(spark):
    rows = split_examples(examples(spark)).collect()
    assert Counter(row.subset for row in rows) == {
        "train": 800,
        "valid": 160,
        "test": 40,
    }
    assert Counter(row.subset for row in rows if row.label == 1) == {
        "train": 80,
        "valid": 16,
        "test": 4,
    }
    assert Counter(row.fold for row in rows if row.label == 1) == {
        None: 20,
        0: 16,
        1: 16,
        2: 16,
        3: 16,
        4: 16,
    }
    held_out = [row.seq for row in rows if row.fold is None]
    assert sum(held_out) / len(held_out) == pytest.approx(500, abs=60)


def test_split_depends_on_seed_but_not_on_order_or_partitioning(spark, slicing_spark):
    baseline_df = split_examples(examples(spark))
    assert_same_rows(
        split_examples(examples(slicing_spark).orderBy(desc("seq")).repartition(5)),
        baseline_df,
    )
    assert set(split_examples(examples(spark), seed=1).collect()) != set(
        baseline_df.collect()
    )


@pytest.mark.parametrize(
    "count, subsets",
    [(0, {}), (1, {"test": 1}), (6, {"test": 1, "valid": 1, "train": 4})],
)
def test_split_handles_empty_and_tiny_inputs(spark, count, subsets):
    assert (
        Counter(row.subset for row in split_examples(examples(spark, count)).collect())
        == subsets
    )


def test_split_assigns_each_example_once_with_edge_case_labels(
    slicing_spark, odd_tables
):
    folds = modelling.stratified_folds(slicing_spark, odd_tables).toArrow()
    keys = ["horizon", "seq", "label"]
    assert_same_rows(
        folds.select(keys),
        run_sql(load_sql_definition("feature_matrix"), odd_tables).select(keys),
    )
    assert_same_rows(
        modelling.stratified_split(slicing_spark, odd_tables),
        folds.drop_columns("fold"),
    )

    for _, rows in folds.to_pandas().groupby("horizon"):
        held_out_count = ceil(len(rows) / 5)
        assert (
            (rows.subset != "train").sum() == rows.fold.isna().sum() == held_out_count
        )
        assert (rows.subset == "test").sum() == ceil(held_out_count / 5)
        fold_sizes = rows.groupby(["label", "fold"]).size().groupby("label")
        assert (fold_sizes.max() - fold_sizes.min() <= 1).all()
