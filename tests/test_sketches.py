"""Approximate aggregates stay within their stated error bounds of the exact results."""

import numpy as np
import pytest

from axlecast.queries import forecasters, reports
from axlecast.queries.definitions import load_sql_definition
from tests.comparison import run_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def join_with_exact(estimates, exact_sql, tables, join_keys):
    estimates = estimates.toArrow().to_pandas()
    exact = run_sql(exact_sql, tables).to_pandas()
    joined = estimates.merge(exact, on=join_keys)
    assert len(joined) == len(estimates) == len(exact) > 0
    return joined


def test_wagons_per_cargo(spark, tables):
    exact_sql = load_sql_definition("wagons_per_cargo")
    rows = join_with_exact(
        reports.approx_wagons_per_cargo(spark, tables),
        exact_sql,
        tables,
        ["fr_id", "period", "report_count"],
    )
    assert (
        (rows.wagons_estimate - rows.wagons).abs() <= np.maximum(0.05 * rows.wagons, 2)
    ).all()


def test_distance_quantiles(spark, tables):
    exact_sql = load_sql_definition("sorted_distances")
    rows = join_with_exact(
        reports.approx_distance_quantiles(spark, tables),
        exact_sql,
        tables,
        ["rod_id", "month", "moving_days"],
    )
    for row in rows.itertuples():
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            ranks = np.flatnonzero(row.distances == estimate) + 1
            assert (
                np.abs(ranks - quantile * row.moving_days).min()
                <= 0.002 * row.moving_days + 1
            )


def test_average_precision(spark, tables):
    keys = ["model", "horizon", "pair_count", "positives"]
    rows = join_with_exact(
        forecasters.approx_average_precision(spark, tables),
        load_sql_definition("average_precision"),
        tables,
        keys,
    )
    assert (
        (rows.ap_estimate - rows.average_precision).abs()
        <= np.maximum(0.005, 1 / rows.positives)
    ).all()
