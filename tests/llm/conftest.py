"""Helpers for small tables that the tests build."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "made", len(t or "")) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    return make
