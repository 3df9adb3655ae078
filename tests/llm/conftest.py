from collections.abc import Iterator

import pytest

from forecourt.llm import frames
from tests.support import as_on_a_cluster


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark, monkeypatch) -> Iterator[None]:
    """Run a test with broadcast joins, then with the shuffle joins used when there are too many keys to broadcast."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", -1)
    with as_on_a_cluster(spark):
        yield
