"""Exact stratified splits, folds and class weights.

A stratum is a class label within a group. Strata are few, so their sizes are collected to the driver;
each stratum may have any number of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from axlecast.functions.checks import first_matching_condition
from axlecast.operators.ordered import with_row_number
from axlecast.session import create_small_dataframe

HOLDOUT_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5
MAX_STRATA = 10_000


def allocate_proportionally(
    total: int, class_sizes: Mapping[int, int]
) -> dict[int, int]:
    """Allocate ``total`` among classes in proportion to their sizes, using the largest remainder method."""
    population_size = sum(class_sizes.values())
    shares = {
        label: divmod(total * size, population_size)
        for label, size in class_sizes.items()
    }
    unallocated = total - sum(quotient for quotient, _ in shares.values())
    rounded_up = sorted(shares, key=lambda label: (-shares[label][1], label))[
        :unallocated
    ]
    return {
        label: quotient + (label in rounded_up)
        for label, (quotient, _) in shares.items()
    }


def stratified_split(
    df: DataFrame,
    *,
    group: str,
    label: str,
    row_id: str,
    seed: int,
    holdout_fraction: Fraction = HOLDOUT_FRACTION,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add ``subset`` (train, valid or test) and, for training rows, ``fold``.

    ``holdout_fraction`` of each group is held out, and the same fraction of the holdout is the test set, both
    rounded up. A stratum's rows are ordered by a hash of their unique id and assigned by row number,
    which gives exact sizes and the same assignment however the input is ordered or partitioned.
    """
    quotas = []
    for group_name, class_sizes in _collect_class_sizes(df, group, label).items():
        holdout_sizes = allocate_proportionally(
            ceil(sum(class_sizes.values()) * holdout_fraction), class_sizes
        )
        test_sizes = allocate_proportionally(
            ceil(sum(holdout_sizes.values()) * holdout_fraction), holdout_sizes
        )
        quotas += [
            (
                group_name,
                label_value,
                holdout_sizes[label_value],
                test_sizes[label_value],
            )
            for label_value in class_sizes
        ]

    hashed = df.withColumn("_draw", xxhash64(lit(seed), group, row_id))
    numbered = with_row_number(hashed, [group, label], ["_draw", row_id], "_place")
    row_number = col("_place")
    holdout_size = col("_held_out")
    subset = first_matching_condition(
        {"test": row_number <= col("_tested"), "valid": row_number <= holdout_size},
        "train",
    )
    fold = when(
        row_number > holdout_size, (row_number - holdout_size - 1) % num_folds
    ).cast("int")
    with_quotas = _join_strata(
        numbered, group, label, quotas, "_held_out bigint, _tested bigint"
    )
    return with_quotas.select(*df.columns, subset.alias("subset"), fold.alias("fold"))


def with_class_weights(df: DataFrame, *, group: str, label: str) -> DataFrame:
    """Add ``class_size`` and ``weight``, applying ``compute_class_weights`` within each group."""
    strata = [
        (group_name, label_value, class_sizes[label_value], weight)
        for group_name, class_sizes in _collect_class_sizes(df, group, label).items()
        for label_value, weight in compute_class_weights(class_sizes).items()
    ]
    weighted = _join_strata(
        df, group, label, strata, "class_size bigint, weight double"
    )
    return weighted.select(*df.columns, "class_size", "weight")


def compute_class_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Weight each class by sqrt(majority class size / class size)."""
    return {
        label: sqrt(max(class_sizes.values()) / size)
        for label, size in class_sizes.items()
    }


def _collect_class_sizes(
    df: DataFrame, group: str, label: str
) -> dict[str, dict[int, int]]:
    stratum_counts = df.groupBy(group, label).count().head(MAX_STRATA + 1)
    if len(stratum_counts) > MAX_STRATA:
        raise ValueError(f"{group} and {label} form more than {MAX_STRATA} strata")
    sizes_by_group: dict[str, dict[int, int]] = defaultdict(dict)
    for group_name, label_value, size in stratum_counts:
        sizes_by_group[group_name][label_value] = size
    return sizes_by_group


def _join_strata(
    df: DataFrame, group: str, label: str, strata: list[tuple], columns_ddl: str
) -> DataFrame:
    dtypes = dict(df.dtypes)
    schema = f"{group} {dtypes[group]}, {label} {dtypes[label]}, {columns_ddl}"
    return df.join(
        broadcast(create_small_dataframe(df.sparkSession, strata, schema)),
        [group, label],
    )
