"""Shared fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def without_broadcasts(setting) -> None:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(autouse=True)
def few_partitions(setting) -> None:
    setting("spark.sql.shuffle.partitions", "3")
