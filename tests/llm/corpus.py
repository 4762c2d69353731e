"""Small corpora with odd rows, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, code long, leaf string, key string"
LONG = "one two three four five six seven eight nine ten " * 4000


def corpus(spark, texts):
    """Documents numbered from 0; a pair gives its own id.  The last columns clash with names used inside the operators."""
    rows = []
    for i, t in enumerate(texts):
        doc_id, text = t if isinstance(t, tuple) else (i, t)
        rows.append((doc_id, text, "en" if i % 2 else None, f"src{i % 3}", "x", 1, "y", None))
    return spark.createDataFrame(rows, SCHEMA)
