"""Helpers for the tests of the corpus operations."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, (id, text) pairs or whole rows."""

    def build(rows):
        rows = [(i, r) if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        full = [r if len(r) == 5 else (*r, "en", "src", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
