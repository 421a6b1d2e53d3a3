"""Versioned output directories with atomic commits.

Every write goes to a new ``version=N`` subdirectory and becomes visible only once its commit marker
exists in ``_finished``. An interrupted job therefore exposes no partial output, and a rerun replaces
earlier output atomically without deleting files that are being read. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import inf
from typing import NamedTuple

from pyspark.sql import SparkSession

from axlecast import files

# Commit markers are paginated so that finding the current versions doesn't require listing the full history.
MARKERS_PER_PAGE = 100


class Version(NamedTuple):
    """A committed write that supersedes earlier versions numbered ``since`` or higher.

    ``tag`` is an idempotency key that identifies the unit of work, such as a delivery.
    """

    number: int
    since: int
    tag: str
    path: str
    marker: str


class VersionedDirectory:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return sorted(self._newest_first())

    def exists(self) -> bool:
        return any(self._newest_first())

    def has(self, tag: str) -> bool:
        return bool(tag) and any(version.tag == tag for version in self._newest_first())

    def ends_with(self, tag: str) -> bool:
        """Return whether the latest version has the given tag."""
        return (
            bool(tag)
            and next((version.tag for version in self._newest_first()), None) == tag
        )

    def current(self) -> list[Version]:
        """Return the versions that have not been superseded, oldest first."""
        active_versions, superseded_from = [], inf
        for page in self._pages():
            for version in self._listed(page) if page < superseded_from else ():
                if version.number < superseded_from:
                    active_versions.append(version)
                    superseded_from = version.since
        if not active_versions:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return active_versions[::-1]

    def description(self, version: Version) -> str:
        return files.read_text(self.spark, version.marker)

    @contextmanager
    def new_version(
        self, tag: str = "", description: str = "", *, since: int | None = 0
    ) -> Iterator[str]:
        """Yield an unused path to write to, and commit it if the block succeeds.

        By default the new version supersedes all earlier ones. Pass ``since=None`` to append instead.
        """
        if "/" in tag or ":" in tag:
            raise ValueError(f"The tag {tag!r} cannot be part of a file name")
        number = next((version.number for version in self._newest_first()), 0) + 1
        while files.exists(self.spark, f"{self.path}/version={number}"):
            number += 1
        yield f"{self.path}/version={number}"
        page = number - number % MARKERS_PER_PAGE
        since = number if since is None else since
        files.write_text(
            self.spark,
            f"{self.path}/_finished/{page}/{number}-{since}-{tag}",
            description,
        )

    def _newest_first(self) -> Iterator[Version]:
        return (version for page in self._pages() for version in self._listed(page))

    def _pages(self) -> list[int]:
        page_paths = files.glob(self.spark, f"{self.path}/_finished/[0-9]*")
        return sorted(
            (int(page_path.rpartition("/")[2]) for page_path in page_paths),
            reverse=True,
        )

    def _listed(self, page: int) -> list[Version]:
        versions = []
        for marker in files.glob(self.spark, f"{self.path}/_finished/{page}/[0-9]*"):
            number, since, tag = marker.rpartition("/")[2].split("-", 2)
            versions.append(
                Version(
                    int(number),
                    int(since),
                    tag,
                    f"{self.path}/version={number}",
                    marker,
                )
            )
        return sorted(versions, reverse=True)
