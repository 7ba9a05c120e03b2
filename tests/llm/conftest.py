"""Helpers for the tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Documents from (doc_id, text) pairs, with columns whose names operators might use themselves."""

    def build(rows):
        schema = "doc_id long, text string, lang string, fingerprint string, shard string, row_hash string, ids string, n_chars long"
        return spark.createDataFrame([(i, t, None, "kept", "kept", "kept", "kept", len(t or "")) for i, t in rows], schema)

    return build


@pytest.fixture(scope="session")
def odd_documents(frame):
    """Null, empty, blank, very long and repeated texts, and a null id."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "word " * 60_000), (5, "The same text."), (6, "The same text."),
            (6, "The same text."), (None, "No id."), (8, "日本語 é ß \U0001f600")]
    return frame(rows)
