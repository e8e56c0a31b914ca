"""Vector operators against all pairs, odd vectors included."""

from __future__ import annotations

import numpy as np
import pytest

from postimpact.llm.embedding_dedup import near_duplicate_vectors
from postimpact.llm.graph_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, slab string, length int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.RandomState(3)
    x = rng.normal(size=(600, 24))
    x[100:180] = x[0] + 0.1 * rng.normal(size=(80, 24))
    x[200:220] = x[1]
    made = [(i, [float(np.float32(c)) for c in v], i % 2 if i >= 200 else 0, "x", 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    return [*made, *((1000 + i, v, 0, "x", 1) for i, v in enumerate(odd)), (2000, made[1][1], None, "x", 1), made[5]]


def test_links_match_all_pairs(spark, rows):
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = np.array([r[1] for r in rows[:600]], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:600]])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    group = np.arange(600)
    for _ in range(600):
        group = np.minimum(group, np.where(linked, group, 600).min(axis=1))
    assert [got[i].n_links for i in range(600)] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(600)] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_nine_in_ten_neighbours(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id % 10 = 0")).collect()
    ids = np.array([*range(600), 2000])
    x = np.array([r[1] for r in rows[:600]] + [rows[1][1]], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    met = {(r.query_id, r.vec_id): r.score for r in found}
    hits = total = 0
    for q in np.flatnonzero(ids % 10 == 0):
        score = np.round(x @ x[q], 12)
        best = [k for k in np.lexsort((ids, -score)) if k != q][:5]
        hits += sum((ids[q], ids[k]) in met for k in best)
        total += 5
        assert all(abs(s - x[np.flatnonzero(ids == v)[0]] @ x[q]) < 1e-9 for (a, v), s in met.items() if a == ids[q])
    assert hits >= 0.9 * total and len(found) == total
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), table.limit(3)).count() == 0
