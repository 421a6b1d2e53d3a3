import pytest

from axlecast.llm.common import ranges


@pytest.fixture(scope="package", autouse=True)
def small_ranges():
    """Lower the minimum range size so that a few thousand rows span multiple range partitions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranges, "MIN_RANGE_ROWS", 2_000)
        yield
