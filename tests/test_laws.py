"""Queries without reference SQL, checked against brute-force Python on small inputs.

Hand-built rows include the awkward cases: ties, gaps, missing closes, repeated rows,
empty and null texts.  Table-driven checks read the smallest scale of the test tables.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.operators import market as mk
from postimpact.operators import vectors as vc
from postimpact.plans.common import labelled
from postimpact.sources import tables as tb

UTC = dt.timezone.utc


def t(h, m=0):
    return dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(hours=h, minutes=m)


def test_terms_are_unigrams_then_adjacent_pairs(spark):
    df = spark.createDataFrame(
        [(1, "Tax cuts a now!"), (2, ""), (3, "one"), (4, None), (5, "a b"), (6, "x yy zz yy")],
        "post_id long, clean_text string")
    got = {r.post_id: r.terms for r in vc.with_terms(df).collect()}
    assert got[1] == ["tax", "cuts", "now", "tax cuts", "cuts now"]
    assert got[2] == [] and got[3] == ["one"] and got[4] is None and got[5] == []
    assert got[6] == ["yy", "zz", "yy", "yy zz", "zz yy"]


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert "broadcast" in broadcast_if_small(small, 10)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_small(small, 9)._jdf.queryExecution().analyzed().toString().lower()
    wide = broadcast_if_small(small, row_bytes=100, max_bytes=999)
    assert "broadcast" not in wide._jdf.queryExecution().analyzed().toString().lower()


def _brute_asof(bars, posts, tol_hours):
    """Forward as-of join in plain Python: first distinct bar at or after the post."""
    by_ts = {}
    for sym, ts, close in bars:
        c = None if close is None or (isinstance(close, float) and math.isnan(close)) else close
        prev = by_ts.get((sym, ts), "absent")
        by_ts[(sym, ts)] = c if prev == "absent" else (c if prev is None else (prev if c is None else max(prev, c)))
    series = defaultdict(list)
    for (sym, ts), c in sorted(by_ts.items()):
        series[sym].append((ts, c))
    rets = {}
    for sym, rows in series.items():
        fill, prev_fill = None, None
        for i, (ts, c) in enumerate(rows):
            prev_fill = fill
            fill = c if c is not None else fill
            ret = None if i == 0 or fill is None or prev_fill is None or prev_fill == 0 else (fill / prev_fill - 1) * 100
            rets[(sym, ts)] = ret
    out = set()
    for pid, pts in posts:
        for sym, rows in series.items():
            later = [ts for ts, _ in rows if ts >= pts]
            if not later:
                continue
            bts = later[0]
            if bts - pts <= dt.timedelta(hours=tol_hours) and rets[(sym, bts)] is not None:
                out.add((pid, sym, bts, round(rets[(sym, bts)], 9)))
    return out


def test_asof_join_matches_brute_force(spark):
    bars = [
        ("A", t(0), 100.0), ("A", t(1), 101.0), ("A", t(1), 101.0),   # repeated row
        ("A", t(2), None), ("A", t(3), 103.0),                          # missing close
        ("A", t(10), 99.0),                                             # 7-hour gap
        ("A", t(11), float("nan")), ("A", t(12), 98.0),
        ("B", t(0, 30), 50.0), ("B", t(5, 30), 51.0), ("B", t(30), 52.0),
    ]
    posts = [(1, t(0)), (2, t(0, 1)), (3, t(1)), (4, t(2, 59)), (5, t(4)), (6, t(8)),
             (7, t(9, 59)), (8, t(12, 1)), (9, t(-1)), (10, t(11)), (11, t(24)), (12, t(4))]
    bdf = spark.createDataFrame(bars, "symbol string, bar_ts timestamp, close double")
    pdf = spark.createDataFrame(posts, "post_id long, ts timestamp")
    returns = mk.bar_returns_detail(bdf, segment_seconds=3 * 3600)
    got = mk.attach_market_impact(pdf, returns, symbol=None, tolerance_hours=5, bucket_seconds=3600)
    got = {(r.post_id, r.symbol, r.bar_ts.replace(tzinfo=UTC) if r.bar_ts.tzinfo is None else r.bar_ts,
            round(r.impact, 9)) for r in got.collect()}
    want = _brute_asof(bars, posts, 5)
    assert got == want
    assert len({(p, s) for p, s, _, _ in got}) == len(got)  # at most one bar per post and symbol


@pytest.fixture(scope="module")
def small_labelled(spark, data_root):
    return labelled(spark, os.path.join(data_root, "sf0.001")).cache()


def test_stratified_split_quotas_and_folds(small_labelled):
    rows = vc.stratified_split(small_labelled).collect()
    again = {r.post_id: r.is_test for r in vc.stratified_split(small_labelled).collect()}
    assert {r.post_id: r.is_test for r in rows} == again
    per_class = Counter(r.target for r in rows)
    test_per_class = Counter(r.target for r in rows if r.is_test)
    n = sum(per_class.values())
    assert sum(test_per_class.values()) == math.ceil(0.2 * n - 1e-9)
    for c, k in per_class.items():
        assert abs(test_per_class[c] - 0.2 * k) <= 1
    folds = Counter((r.target, r.fold) for r in rows if not r.is_test)
    for c in per_class:
        sizes = [folds[(c, f)] for f in range(3)]
        assert max(sizes) - min(sizes) <= 1
    assert all(r.fold is None for r in rows if r.is_test)


def test_balanced_class_weights(small_labelled):
    counts = Counter(r.target for r in small_labelled.select("target").collect())
    n, k = sum(counts.values()), len(counts)
    got = {r.target: (r.rows, r.weight) for r in vc.class_weights(small_labelled).collect()}
    assert got.keys() == counts.keys()
    for c, rows in counts.items():
        assert got[c][0] == rows
        assert math.isclose(got[c][1], n / (k * rows))


def _brute_terms(text):
    toks = re.findall(r"\w\w+", text.lower())
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def test_tfidf_matches_brute_force(small_labelled):
    posts = {r.post_id: r.clean_text for r in small_labelled.select("post_id", "clean_text").collect()}
    n = len(posts)
    tf = {p: Counter(_brute_terms(txt)) for p, txt in posts.items()}
    total, df = Counter(), Counter()
    for c in tf.values():
        total.update(c)
        df.update(c.keys())
    size = 300
    vocab = sorted(total, key=lambda w: (-total[w], w))[:size]
    idf = {w: math.log((1 + n) / (1 + df[w])) + 1 for w in vocab}
    want = {}
    for p, c in tf.items():
        w = {term: c[term] * idf[term] for term in c if term in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for term, v in w.items():
            want[(p, term)] = v / norm
    got = {(r.post_id, r.term): r.weight for r in vc.tfidf_vectors(small_labelled, size).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_mean_word_vectors_match_brute_force(spark, data_root, small_labelled):
    wv = tb.read_word_vectors(spark, os.path.join(data_root, "sf0.001"))
    table = {r.word: r.vector for r in wv.collect()}
    dim = len(next(iter(table.values())))
    got = {r.post_id: r.vector for r in vc.mean_word_vectors(small_labelled, wv).collect()}
    for r in small_labelled.select("post_id", "clean_text").collect():
        known = [table[w] for w in r.clean_text.lower().split() if w in table]
        want = [sum(v[i] for v in known) / len(known) for i in range(dim)] if known else [0.0] * dim
        assert len(got[r.post_id]) == dim
        assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) for a, b in zip(got[r.post_id], want))


def test_sentence_embeddings_are_unit_vectors(small_labelled):
    rows = vc.sentence_embeddings(small_labelled, dim=16).collect()
    assert len(rows) == small_labelled.count()
    for r in rows:
        norm = math.sqrt(sum(x * x for x in r.embedding))
        assert len(r.embedding) == 16 and (abs(norm - 1) < 1e-5 or norm == 0)


def test_word_vectors_table_has_one_width(spark, data_root):
    wv = tb.read_word_vectors(spark, os.path.join(data_root, "sf0.001"))
    assert wv.select(F.size("vector").alias("d")).distinct().count() == 1


def test_mean_word_vectors_keeps_posts_without_known_words(spark):
    # Made-up posts: known words, only unknown words, and an empty text.
    posts = spark.createDataFrame([(1, "Tax cut tax"), (2, "zzz qqq"), (3, "")], "post_id long, clean_text string")
    wv = spark.createDataFrame([("tax", [1.0, 2.0]), ("cut", [4.0, 8.0])], "word string, vector array<float>")
    got = {r.post_id: r.vector for r in vc.mean_word_vectors(posts, wv).collect()}
    assert got == {1: [2.0, 4.0], 2: [0.0, 0.0], 3: [0.0, 0.0]}
    empty = spark.createDataFrame([], "word string, vector array<float>")
    assert {r.post_id: r.vector for r in vc.mean_word_vectors(posts, empty).collect()} == {1: [], 2: [], 3: []}
