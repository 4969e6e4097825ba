"""Small document tables with the odd rows that every corpus operator must take."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, body string, kept string"


def documents(spark, texts, lang=None):
    """Documents 0, 1, ... with these texts and extra columns whose names clash with internal ones."""
    rows = [(i, t, lang, None, None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
