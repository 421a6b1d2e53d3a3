"""Run small queries concurrently, since a single one leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


@contextmanager
def run_ahead(
    spark: SparkSession, tables_dir: str, queries: Iterable[Query]
) -> Iterator[Callable[[Query], pa.Table]]:
    """Submit the queries to a thread pool and yield a function that waits for a query's result or raises its error."""

    def run_query(query: Query) -> pa.Table:
        return query(spark, tables_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    futures = {query: pool.submit(run_query, query) for query in queries}
    try:
        yield cache(
            lambda query: (
                run_query(query) if futures[query].cancel() else futures[query].result()
            )
        )
    finally:
        pool.shutdown(cancel_futures=True)
