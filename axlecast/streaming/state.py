"""RocksDB state store configuration, which lets streaming state grow beyond executor memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload a changelog for each micro-batch instead of a full state snapshot.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across an executor's state partitions, and don't preallocate disk space.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
_NO_ROW_TRACKING_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false"
}
_query_start_lock = Lock()


@contextmanager
def disk_backed_state(
    spark: SparkSession, *, count_rows: bool = True
) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the ``with`` block, without overriding existing session settings.

    ``count_rows`` reports the number of state rows in the query progress, at the cost of an extra lookup per write.
    """
    settings = (
        _ROCKSDB_SETTINGS
        if count_rows
        else _ROCKSDB_SETTINGS | _NO_ROW_TRACKING_SETTINGS
    )
    with _query_start_lock:
        added_settings = {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in added_settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in added_settings:
                spark.conf.unset(key)
