"""Shared fixtures for the text operator tests."""

import os

import pytest

from pixelframe.llm import joins
from tests.llm import made_up


@pytest.fixture
def odd_documents(spark):
    return made_up.with_clashing_columns(
        made_up.make_documents(spark, made_up.EDGE_CASE_ROWS)
    )


@pytest.fixture
def no_documents(spark):
    return made_up.make_documents(spark, [])


@pytest.fixture(scope="session")
def corpus():
    """Return the path of a data directory with 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Lower the join thresholds to force salted joins on small tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 4)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
