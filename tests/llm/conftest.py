import pytest

from learnlake.llm import lookup


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins to exercise the code path for tables above the broadcast threshold."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    """Run a test once with broadcast joins and once with salted joins."""
    if request.param == "salted":
        request.getfixturevalue("no_broadcasts")
