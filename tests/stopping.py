"""Fault injection: fail a job after it has written its data but before it writes the commit marker."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from axlecast import files


@contextmanager
def stopped_at(marker_part: str) -> Iterator[None]:
    """Fail the write of any marker whose path contains ``marker_part``, and assert that the block raises."""
    original_write_text = files.write_text

    def write_or_fail(spark, path, text):
        if marker_part in path:
            raise OSError("stopped for the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "write_text", write_or_fail)
        yield
