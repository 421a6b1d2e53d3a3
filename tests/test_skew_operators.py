"""Skew-aware ordered scans, joins and quantiles match reference results and spread hot keys across partitions."""

from collections import Counter
from itertools import groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from axlecast.operators import joins
from axlecast.operators.dedup import keep_latest_per_key
from axlecast.operators.ordered import OrderedGroups, scan
from axlecast.operators.quantiles import exact_median, with_quantile_bucket
from axlecast.operators.skew import find_split_points
from axlecast.session import create_small_dataframe
from tests.comparison import assert_same_rows

SCHEMA = "key string, place bigint, value double"


def make_skewed_rows(count=900):
    """Generate about 1/3 hot-key and 1/3 null-key rows. Non-null values come in short runs, so some slices are all null."""
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"cold{position % 40}"]),
            position,
            float(position % 7) if position % 200 < 25 else None,
        )
        for position in range(count)
    ]
    rng.shuffle(rows)
    return rows


def first_non_null(values, indices):
    return next((values[index] for index in indices if values[index] is not None), None)


def reference_scan(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [value for _, _, value in group]
        for i, row in enumerate(group):
            preceding, following, from_start = (
                range(i - 1, -1, -1),
                range(i + 1, len(group)),
                range(i),
            )
            yield (
                *row,
                i + 1,
                *(
                    first_non_null(values, indices)
                    for indices in (preceding, following, from_start)
                ),
            )


def largest_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture(scope="module")
def fixed_plan_spark(spark):
    """Return a session with AQE partition coalescing and auto-broadcast disabled, to mimic production-scale plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def half_on_one_key(fixed_plan_spark):
    return fixed_plan_spark.range(300_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )


@pytest.mark.parametrize(
    "session, count", [("slicing_spark", 900), ("spark", 900), ("spark", 15_000)]
)
def test_scan_matches_reference_implementation(request, session, count):
    rows = make_skewed_rows(count)
    df = create_small_dataframe(request.getfixturevalue(session), rows, SCHEMA)
    groups = OrderedGroups.measure(df, ["key"], ["place"])
    assert bool(groups.cuts) == (session == "slicing_spark")

    value = col("value")
    scanned_df = groups.scan(
        df,
        totals={"n": lit(1)},
        previous={"before": value},
        following={"after": value},
        earliest={"first": value},
    )
    assert Counter(map(tuple, scanned_df.collect())) == Counter(reference_scan(rows))


def test_uniform_keys_have_no_split_points(spark):
    assert (
        find_split_points(
            spark.range(200_000).withColumn("key", col("id") % 1_000), ["key"], ["id"]
        )
        == []
    )


def test_scan_spreads_hot_key_across_partitions(half_on_one_key):
    assert (
        largest_partition_fraction(
            scan(half_on_one_key, ["key"], ["id"], totals={"n": lit(1)})
        )
        < 0.3
    )


def test_dimension_join_spreads_hot_key_across_partitions(
    fixed_plan_spark, half_on_one_key
):
    dimension = fixed_plan_spark.range(10).select(
        col("id").alias("key"), lit("x").alias("name")
    )
    assert (
        largest_partition_fraction(half_on_one_key.join(dimension, "key", "left")) > 0.5
    )
    assert (
        largest_partition_fraction(
            joins.join_dimension(half_on_one_key, dimension, ["key"])
        )
        < 0.3
    )


def test_dimension_join_spreads_duplicate_rows_across_partitions(fixed_plan_spark):
    ids = fixed_plan_spark.range(300_000, numPartitions=64)
    facts = ids.select(when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key"))
    dimension = fixed_plan_spark.range(10).select(
        col("id").alias("key"), lit("x").alias("name")
    )
    assert (
        largest_partition_fraction(joins.join_dimension(facts, dimension, ["key"]))
        < 0.35
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(slicing_spark, how, null_safe):
    facts = create_small_dataframe(slicing_spark, make_skewed_rows(), SCHEMA)
    dimension = create_small_dataframe(
        slicing_spark,
        [("hot", 1), ("hot", 2), (None, 3), ("cold1", 4)],
        "key string, code int",
    )
    assert joins.estimate_salt_count(facts, ["key"]) is not None

    expected = (
        joins.join_null_safe(facts, dimension, ["key"], how)
        if null_safe
        else facts.join(dimension, "key", how)
    )
    assert_same_rows(
        joins.join_dimension(facts, dimension, ["key"], how, null_safe=null_safe),
        expected,
    )


def test_dimension_is_broadcast_only_within_size_limit(fixed_plan_spark, monkeypatch):
    facts = create_small_dataframe(fixed_plan_spark, make_skewed_rows(), SCHEMA)
    dimension = create_small_dataframe(
        fixed_plan_spark, [("hot", "x" * 500)], "key string, name string"
    )

    def get_join_plan():
        return (
            joins.join_small_dimension(facts, dimension, ["key"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "Broadcast" in get_join_plan()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_join_plan()


def test_deduplication_keeps_latest_row_including_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, "a"), (1, 2, "b"), (2, 3, "c"), (2, 4, None)],
        "key int, seq int, value string",
    )
    assert sorted(keep_latest_per_key(df.repartition(3), ["key"], "seq").collect()) == [
        (1, 2, "b"),
        (2, 4, None),
    ]


def test_exact_median(slicing_spark):
    rows = [
        (key, position, float(position**2 % 97))
        for key, position, _ in make_skewed_rows()
    ]
    expected = {
        key: median(row[2] for row in rows if row[0] == key) for key, _, _ in rows
    }
    assert (
        dict(
            exact_median(
                create_small_dataframe(slicing_spark, rows, SCHEMA), ["key"], "value"
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("count", [3, 95])
def test_quantile_buckets_are_evenly_sized(slicing_spark, count):
    bucketed_df = with_quantile_bucket(slicing_spark.range(count), ["id"], 10, "tile")
    assert dict(bucketed_df.collect()) == {k: 1 + 10 * k // count for k in range(count)}
