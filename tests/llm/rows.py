"""Small made-up tables for the tests of the training-text operators."""

from __future__ import annotations

import re

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, ids=None):
    """A documents table of these texts, with ids from 1 unless given."""
    rows = [
        (ids[i] if ids else i + 1, text, "en", sources[i] if sources else "news", None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
