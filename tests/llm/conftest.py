"""Fixture that runs a test with both the default plans and those for large, skewed data."""

import pytest

from quotemill.llm import crowds, decontamination
from quotemill.operators import components, lookup, skew


@pytest.fixture(params=["usual plans", "plans for large data"])
def any_plans(request, monkeypatch):
    if request.param != "usual plans":
        monkeypatch.setattr(lookup, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(skew, "MIN_CROWD", 2)
        monkeypatch.setattr(components, "EDGES_PER_TASK", 200)
        monkeypatch.setattr(decontamination, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(crowds, "TILE_SHINGLES", 8_000)
