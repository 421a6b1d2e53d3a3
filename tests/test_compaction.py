"""Tests that type downcasting and dictionary encoding preserve values to the precision they guarantee."""

from math import nan

import pytest
from pyspark.sql.functions import lit

from axlecast.operators.compaction import (
    build_dictionary,
    encode,
    narrow,
    infer_narrowest_types,
)
from axlecast.session import create_small_dataframe


def test_downcast_requires_values_strictly_within_type_bounds(spark):
    df = create_small_dataframe(
        spark,
        [
            (-127, 0, -128, 0, 0, None, 0.1, 1e39, "a"),
            (126, 127, 0, 32_767, 2**31 - 1, None, nan, 0.0, None),
        ],
        "a bigint, b bigint, c int, d int, e int, empty int, x double, y double, text string",
    )
    downcast_df = narrow(df, infer_narrowest_types(df))
    dtypes = [dtype for _, dtype in downcast_df.dtypes]
    assert dtypes == [
        "tinyint",
        "smallint",
        "smallint",
        "int",
        "bigint",
        "int",
        "float",
        "double",
        "string",
    ]
    assert downcast_df.drop("x").collect() == df.drop("x").collect()


def test_dictionary_encoding_preserves_order_and_round_trips(slicing_spark):
    rows = [
        (
            n,
            n * 7 % 200 - 50 if n % 9 else None,
            f"design {n % 130}" if n % 11 else None,
        )
        for n in range(400)
    ]
    df = create_small_dataframe(slicing_spark, rows, "seq int, number int, text string")
    dictionary_df = build_dictionary(df, ["number", "text"])
    entries = {
        (row.column_name, row.code): row.value for row in dictionary_df.collect()
    }

    numbers = sorted({number for _, number, _ in rows} - {None})
    assert [int(entries["number", code]) for code in range(len(numbers))] == numbers
    decoded_rows = [
        (
            row.seq,
            None if row.number_code is None else numbers[row.number_code],
            entries.get(("text", row.text_code)),
        )
        for row in encode(df, dictionary_df, ["number", "text"])
        .orderBy("seq")
        .collect()
    ]
    assert decoded_rows == rows


def test_dictionary_encoding_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="only integers and text"):
        build_dictionary(spark.range(1).select(lit(0.5).alias("share")), ["share"])
