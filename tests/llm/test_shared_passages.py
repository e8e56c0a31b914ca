"""Benchmark passages, conversation openings and whitening against brute force on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from postimpact.llm.contamination import find_contamination
from postimpact.llm.conversations import conversation_trie, numbered_turns
from postimpact.llm.tree import subtree_totals
from postimpact.llm.whitening import count_above, leading_components, whiten

DOCS = "doc_id long, text string, n_words string, key int, items long, row string"
ITEMS = "item_id long, text string, window int, size string"
TURNS = "conv_id long, turn long, role string, text string, position string, a int, depth int"
VECTORS = "vec_id long, embedding array<float>, x int, n string"


def split(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_windows_match_a_scan_of_all_positions(spark):
    rng = random.Random(4)
    text = lambda n: rng.choice([" ", "  ", ", "]).join(rng.choices(["Ab", "b", "ç1", "dé", "漢字", "f"], k=n))
    items = [(i, text(rng.randint(11, 40)), 0, "x") for i in range(12)]
    items += [(20, "ab B", 0, "x"), (21, "rare", 0, "x"), (22, None, 0, "x"), (23, " . ", 0, "x"), items[0], (None, items[1][1], 0, "x")]
    docs = [(i, f"{text(rng.randint(0, 30))} {items[i % 12][1][rng.randint(0, 9):]}-{text(5)}", "x", 0, 1, "x") for i in range(40)]
    docs += [(50, None, "x", 0, 1, "x"), (51, "", "x", 0, 1, "x"), (52, "a rare word", "x", 0, 1, "x"), (None, docs[0][1], "x", 0, 1, "x"),
             docs[1], (53, text(30000) + items[3][1], "x", 0, 1, "x"), (54, "RARE", "x", 0, 1, "x"), (55, "rare1", "x", 0, 1, "x")]
    want = []
    for row in docs:
        words, hit, found = split(row[1]), set(), set()
        for item in items:
            wanted = split(item[1])
            size = min(10, len(wanted))
            windows = {tuple(wanted[k:k + size]) for k in range(len(wanted) - size + 1)} if wanted else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found |= {str(item[0])} - {"None"}
        want.append((row[0], len(words), len(hit), sorted(found)))
    got = find_contamination(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    none = spark.createDataFrame([], ITEMS)
    assert {(r.n_hit, len(r["items"])) for r in find_contamination(spark.createDataFrame(docs, DOCS), none).collect()} == {(0, 0)}
    assert find_contamination(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).count() == 0


def test_totals_of_chains_stars_and_several_roots(spark):
    rng = random.Random(2)
    parent = {0: None, 1000: None, 2000: None}
    parent |= {i: i - 1 for i in range(1, 200)} | {i: 1000 for i in range(1001, 1100)}
    parent |= {i: rng.choice([2000, *range(2001, i)]) for i in range(2001, 2100)}
    depth = lambda i: 0 if parent[i] is None else 1 + depth(parent[i])
    rows = [(i, p, depth(i), i % 7 if i % 5 else None, 1) for i, p in parent.items()]
    want = {i: [0, 0] for i in parent}
    for i, _, _, v, _ in rows:
        at = i
        while at is not None:
            want[at] = [want[at][0] + (v or 0), want[at][1] + 1]
            at = parent[at]
    tree = spark.createDataFrame(rows, "node long, parent long, depth int, v long, one long")
    assert {r.node: [r.v, r.one] for r in subtree_totals(tree, ["v", "one"]).collect()} == want
    assert subtree_totals(tree.limit(0), ["v"]).count() == 0


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_trie_matches_all_prefixes(spark, monkeypatch, part_turns):
    monkeypatch.setattr("postimpact.llm.conversations.PART_TURNS", part_turns)
    monkeypatch.setattr("postimpact.llm.conversations.IDS_A_ROW", part_turns)
    rng = random.Random(3)
    # Chat turns made up for this test.
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é", ""]), "x", 0, 0) for c in range(40) for t in range(rng.randint(1, 6))]
    rows += [(50, t, "user", "hi", "x", 0, 0) for t in range(40)] + [(51, t, "user", "hi", "x", 0, 0) for t in range(38)]
    rows += [(60, None, None, None, "x", 0, 0), (60, 1, "user", "b", "x", 0, 0), (60, 1, "user", "a", "x", 0, 0), rows[0], (None, 1, "user", "hi", "x", 0, 0)]
    talks = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()} | {99: []}
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    want = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        want.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(m[:-1] == node for m in members if len(m) == len(node) + 1), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(node)).encode()).hexdigest()))
    turns = numbered_turns(spark.createDataFrame(rows, TURNS).repartition(3))
    got = conversation_trie(turns, spark.createDataFrame([(99,), (None,)], "conv_id long"))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert conversation_trie(turns.limit(0)).count() == 0


def test_whitened_components_match_a_full_decomposition(spark):
    rng = np.random.RandomState(3)
    made = rng.normal(size=(300, 12)) * np.linspace(0.1, 2, 12) + 50
    rows = [(i, [float(v) for v in x], 0, "x") for i, x in enumerate(made.astype(np.float32))]
    odd = [None, [], [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] * 12, [1.0, 2.0], [1e30] * 12]
    rows += [rows[0]] * 5 + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(None, rows[1][1], 0, "x")]
    got = whiten(spark.createDataFrame(rows, VECTORS)).collect()
    x = np.floor(256 * made.astype(np.float32).astype(float)).astype(int)
    value, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    assert len(got) == 4 * 306 and {r.n for r in got} == {300} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        at = 1 if r.vec_id is None else r.vec_id
        assert r.deviation == int(((300 * x[at] - x.sum(axis=0)) ** 2).sum())
        assert abs(abs(r.whitened) - abs(want[at, r.component - 1])) < 1e-9
        assert abs(r.explained - value[-r.component] / value.sum()) < 1e-12
    assert whiten(spark.createDataFrame(rows[:1] * 3, VECTORS)).count() == 0
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_no_component_of_an_interval_is_missed():
    equal, vectors = leading_components(np.diag([5.0, 5, 5, 5, 5, 1]), 4)
    assert np.allclose(equal, 5) and np.allclose(vectors.T @ vectors, np.eye(4))
    a = np.array([[0.0, 2, 0], [2, 0, 0], [0, 0, 1]])
    assert [count_above(a, s) for s in (-3, 0, 1.5, 3)] == [3, 2, 1, 0]
