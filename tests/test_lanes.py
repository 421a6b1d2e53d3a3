"""Tests that co-partitioned DataFrames are aggregated and joined without an extra shuffle."""

from pyspark.sql.functions import count

from axlecast.operators import skew
from axlecast.operators.lanes import (
    KeyPartitioning,
    join_copartitioned,
    partition_local_keys,
)
from axlecast.session import create_small_dataframe


def test_join_on_superset_of_partition_keys_keeps_all_rows_and_adds_no_shuffle(spark):
    partitioning = KeyPartitioning(("key",), 3)
    schema = "key bigint, day int"
    facts_df = partitioning.deal(
        create_small_dataframe(
            spark, [(1, 1), (1, 1), (1, 2), (-7, 3), (None, 4)], schema
        )
    )
    events_df = partitioning.deal(
        create_small_dataframe(
            spark, [(1, 1), (-7, 3), (-7, 3), (None, 4), (9, 1)], schema
        )
    )
    counts_df = events_df.groupBy(*partition_local_keys(events_df, ["key", "day"])).agg(
        count("*").alias("events")
    )
    joined_df = join_copartitioned(facts_df, counts_df, ["key", "day"])
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )
    assert sorted((row.day, row.events) for row in joined_df.collect()) == [
        (1, 1),
        (1, 1),
        (2, None),
        (3, 2),
        (4, None),
    ]


def test_partition_count_scales_with_row_count(spark):
    assert (
        KeyPartitioning.for_rows(spark, ["key"], 5_000 * skew.TASK_ROWS).number == 5_000
    )
