"""Keyword lists read from the lexicon table.

A lexicon is configuration: a few hundred terms at most.  Its lists are pulled to the
driver once (after checking their size) and compiled into literal column expressions,
which Spark evaluates inside generated code on every executor with no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest list compiled into expressions; larger lists are a data error here.
MAX_TERMS = 10_000


def _rows(lexicon: DataFrame, name: str):
    rows = (lexicon.where(F.col("lexicon") == name)
            .select("label", "rank", "term")
            .limit(MAX_TERMS + 1).collect())
    if len(rows) > MAX_TERMS:
        raise ValueError(f"lexicon list {name!r} has more than {MAX_TERMS} terms")
    return rows


def terms(lexicon: DataFrame, name: str) -> list[str]:
    """Lower-cased terms of one list, sorted for a stable plan."""
    return sorted({r["term"].lower() for r in _rows(lexicon, name) if r["term"] is not None})


def labelled_terms(lexicon: DataFrame, name: str) -> list[tuple[str, list[str]]]:
    """(label, terms) of one list, labels in rank order (ties by label)."""
    by_label: dict[str, tuple[int, set[str]]] = {}
    for r in _rows(lexicon, name):
        rank, bucket = by_label.setdefault(r["label"], (r["rank"], set()))
        if r["rank"] < rank:
            by_label[r["label"]] = (r["rank"], bucket)
        bucket.add(r["term"].lower())
    ordered = sorted(by_label.items(), key=lambda kv: (kv[1][0], kv[0]))
    return [(label, sorted(bucket)) for label, (_, bucket) in ordered]
