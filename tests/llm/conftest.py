"""Fixtures for the training data operator tests."""

import pytest

from quotelake.operators import joins


@pytest.fixture
def as_if_large(monkeypatch, settings) -> None:
    """Force large-table code paths on small inputs: disable automatic broadcast joins and salt hot keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 4)
    monkeypatch.setattr(joins, "LEAST_BYTES_TO_SALT", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
