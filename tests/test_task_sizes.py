"""Partition sizes stay bounded as the input grows, and expensive steps process only the rows that need them."""

from datetime import date

from pyspark.sql.functions import col, spark_partition_id

from axlecast.operators import skew
from axlecast.operators.ordered import with_row_number
from axlecast.plans import panel
from axlecast.session import create_small_dataframe


def max_partition_rows(df):
    return (
        df.withColumn("partition", spark_partition_id())
        .toArrow()
        .to_pandas()
        .partition.value_counts()
        .max()
    )


def make_large_dataframe(spark):
    return spark.range(200_000).withColumn("key", col("id") % 50_000)


def test_with_row_number_limits_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 2_000, raising=False)
    assert (
        max_partition_rows(
            with_row_number(make_large_dataframe(spark), ["key"], ["id"], "place")
        )
        < 4_000
    )


def test_repartition_if_unskewed_limits_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 2_000, raising=False)
    assert (
        max_partition_rows(
            skew.repartition_if_unskewed(make_large_dataframe(spark), ["key"])
        )
        < 4_000
    )


def test_filter_keeps_only_days_with_multiple_enriched_reports(spark):
    """Wagon 1 has one report, wagon 2 has two, and wagon 3 has one that matches two cargo lookup rows."""
    report_rows = [
        (wagnum, date(2023, 1, 1), fr_id)
        for wagnum, fr_id in [(1, 7), (2, 7), (2, 8), (3, None)]
    ]
    reports_df = create_small_dataframe(
        spark, report_rows, "wagnum bigint, repdate date, fr_id bigint"
    )
    cargo_rows = [(7, 1, 0, 0, 0), (None, 1, 0, 0, 0), (None, 2, 0, 0, 0)]
    cargo_df = create_small_dataframe(
        spark,
        cargo_rows,
        "fr_id bigint, fr_class int, skoroport int, naval int, nasip int",
    )
    assert sorted(
        row.wagnum
        for row in panel._filter_multi_report_days(reports_df, cargo_df).collect()
    ) == [2, 2, 3]
