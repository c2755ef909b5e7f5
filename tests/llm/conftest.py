"""Rows that no operator may stumble over, made up for these tests."""

from __future__ import annotations

import pytest

ROWS = [
    (1, "The cat sat on the mat.", "a", "x"), (2, "The  cat sat\ton the mat.", "a", "x"),
    (3, None, None, None), (4, "", "b", "x"), (5, None, "b", "x"),
    (None, "lost words", "a", "x"), (7, "word " * 5000, "a", "x"),
    (1, "The cat sat on the mat.", "a", "x"), (8, "Ünïcödé — 文字 🙂", "c", "x"),
]


@pytest.fixture()
def odd_docs(spark):
    """Nulls in every column, repeated rows, a long text, and columns with clashing names."""
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string, kept string")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.limit(0)
