"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, tables_dir: str, **table_overrides: pa.Table) -> pa.Table:
    # The SQL fans out on duplicate dates. Disable spilling so that it fails on the memory limit instead of filling the disk.
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "8GB"}
    ) as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            is_overridden = path.stem in table_overrides
            relation = (
                connection.from_arrow(table_overrides[path.stem])
                if is_overridden
                else connection.read_parquet(str(path))
            )
            relation.create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _is_inexact_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by exact-typed columns first so that floating-point rounding cannot change the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(table.schema, key=lambda field: _is_inexact_type(field.type))
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_list(field.type)
        ]
    )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (f.name, pa.list_(f.type.value_type) if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a tolerance; null and NaN differ."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in expected.schema:
        actual_column, expected_column = (
            actual[field.name].combine_chunks(),
            expected[field.name].combine_chunks(),
        )
        if pa.types.is_list(field.type):
            actual_column, expected_column = (
                actual_column.flatten(),
                expected_column.flatten(),
            )
        assert actual_column.is_null().equals(
            expected_column.is_null()
        ), f"The nulls of {field.name} differ"
        if _is_inexact_type(field.type):
            values = (
                column.to_numpy(zero_copy_only=False)
                for column in (actual_column, expected_column)
            )
            np.testing.assert_allclose(
                *values, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_column.equals(expected_column), f"{field.name} differs"
