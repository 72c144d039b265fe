"""Fixtures for the corpus operators."""

import pytest

from tastetrail.operators import skew


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Disable broadcast joins to simulate a large corpus, where no table is small enough to broadcast."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
