"""Corpus tests build their own small documents; everything in them is made up."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, ids counting from 0."""
    def make(texts, **columns):
        rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return make
