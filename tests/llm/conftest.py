"""Odd documents, made up for the tests, that every corpus operator must take."""

from __future__ import annotations

import pytest

ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard int, fingerprint string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank, very long and repeated texts, repeated rows, columns with clashing names."""
    long_text = "a long text that goes on and on\n" * 8000
    rows = [(1, None), (2, ""), (3, " \n "), (4, long_text), (5, "One short line."), (5, "One short line."),
            (6, "One short line."), (None, "No id here, but words enough to count as text."), (None, None), (7, "é" * 3000)]
    return spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in rows], ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
