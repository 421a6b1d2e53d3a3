"""Small-file utilities built on the Hadoop FileSystem API, so they accept any path that Spark does."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with scheme and authority, as other filesystem libraries require."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under a path and their total size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Return a hash that changes when any data file under a path is added, removed, renamed or rewritten."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def creating(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a file or directory, then atomically rename it to ``path`` on success."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    yield staging_path
    if not fs.rename(_get_filesystem_and_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"Could not create {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    with creating(spark, path) as staging_path:
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/axlecast-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory that is deleted when the ``with`` block exits."""
    path = create_temp_dir(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
