from __future__ import annotations

import pytest

from tillwise.llm import corpus
from tillwise.session import session_settings


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a corpus whose decision tables are too large to broadcast."""
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request):
    """Run a test twice, joining decisions to documents with a broadcast join and then a shuffle join."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
