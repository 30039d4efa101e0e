"""Helpers for tests of the text corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, n_words string, kept string"


@pytest.fixture
def documents(spark):
    """Makes documents; two more columns have names that operators add."""
    return lambda rows: spark.createDataFrame([(i, text, "a", "b") for i, text in rows], SCHEMA)
