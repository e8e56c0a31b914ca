"""Approximate nearest neighbours by a robustly pruned directed graph per shard.

A shard's vectors join its graph in batches.  A greedy beam search over the graph so far
proposes neighbours; pruning by relaxed distance drops a proposal that lies much nearer to a
chosen neighbour than to the vector itself, so edges point in many directions.  Every query
searches every shard with the same beam search, and the shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postimpact.llm.vectors import comparable, matrix, unit
from postimpact.session import written

SHARD_ROWS = 4096
QUERY_BLOCK = 2048
EDGES = 40
BUILD_BEAM = 80
SEARCH_BEAM = 160
RELAXED = 1.2
STEP = 4  # beam entries opened at once
CHUNK = 256  # searches done side by side


def beam_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of each query's best ``beam`` vertices met, best first, among the first ``known``."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    starts = np.unique(np.linspace(0, known - 1, min(known, beam // 2)).astype(np.int64))
    ids = np.full((n, beam), -1, dtype=np.int64)
    ids[:, :len(starts)] = starts
    near = np.full((n, beam), -np.inf, dtype=np.float32)
    near[:, :len(starts)] = queries @ x[starts].T
    done = ids < 0
    seen = np.zeros((n, len(x) + 1), dtype=bool)
    seen[:, -1] = True
    seen[:, starts] = True
    order = np.argsort(-near, axis=1)
    ids, near, done = (np.take_along_axis(m, order, 1) for m in (ids, near, done))
    while not done.all():
        opened = np.argsort(done, axis=1, kind="stable")[:, :STEP]
        parents = np.where(np.take_along_axis(done, opened, 1), -1, np.take_along_axis(ids, opened, 1))
        np.put_along_axis(done, opened, True, 1)
        next_ids = np.where(parents[:, :, None] < 0, -1, graph[parents]).reshape(n, -1)
        next_ids = np.sort(next_ids, axis=1)
        next_ids[:, 1:][next_ids[:, 1:] == next_ids[:, :-1]] = -1
        next_ids[seen[rows, next_ids]] = -1
        seen[rows, next_ids] = True
        fresh = next_ids >= 0
        cosine = np.full(next_ids.shape, -np.inf, dtype=np.float32)
        at = np.nonzero(fresh)
        cosine[at] = np.einsum("ij,ij->i", queries[at[0]], x[next_ids[at]])
        ids, near, done = (np.concatenate(m, axis=1) for m in ((ids, next_ids), (near, cosine), (done, ~fresh)))
        best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable"), 1)
        ids, near, done = (np.take_along_axis(m, best, 1) for m in (ids, near, done))
    return ids, near


def prune(x: np.ndarray, owners: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Up to ``EDGES`` of each owner's proposals, nearest first, without those near a chosen one."""
    proposed = np.where(proposed == owners[:, None], -1, proposed)
    cosine = np.where(proposed < 0, -np.inf, np.einsum("ij,ikj->ik", x[owners], x[proposed]))
    order = np.argsort(-cosine, axis=1)
    proposed, cosine = np.take_along_axis(proposed, order, 1), np.take_along_axis(cosine, order, 1)
    points = x[proposed]
    alive, rows = proposed >= 0, np.arange(len(owners))
    chosen = np.full((len(owners), EDGES), -1, dtype=np.int64)
    for k in range(EDGES):
        pick = alive.argmax(axis=1)
        some = alive[rows, pick]
        if not some.any():
            break
        chosen[some, k] = proposed[rows, pick][some]
        between = np.einsum("ij,ikj->ik", points[rows, pick], points)
        alive &= RELAXED ** 2 * (2 - 2 * between) > 2 - 2 * cosine
        alive[rows, pick] = False
    return chosen


def build_graph(x: np.ndarray) -> np.ndarray:
    """Out-edges of each vector (rows of ``x`` in insertion order), -1 where there are fewer."""
    graph = np.full((len(x), EDGES), -1, dtype=np.int64)
    first = min(len(x), EDGES + 1)
    graph[:first] = prune(x, np.arange(first), np.tile(np.arange(first), (first, 1)))
    known = first
    while known < len(x):
        new = np.arange(known, min(len(x), 2 * known, known + CHUNK))
        beam, _ = beam_search(x, graph, x[new], min(BUILD_BEAM, known), known)
        graph[new] = prune(x, new, beam)
        source, slot = np.nonzero(graph[new] >= 0)
        target, source = graph[new][source, slot], new[source]
        order = np.lexsort((-np.einsum("ij,ij->i", x[source], x[target]), target))
        target, source = target[order], source[order]
        touched, begins = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(begins, np.diff(np.append(begins, len(target))))
        back = np.full((len(touched), EDGES), -1, dtype=np.int64)
        kept = place < EDGES
        back[np.searchsorted(touched, target[kept]), place[kept]] = source[kept]
        for part in np.array_split(np.arange(len(touched)), len(touched) // CHUNK + 1):
            graph[touched[part]] = prune(x, touched[part], np.concatenate([graph[touched[part]], back[part]], axis=1))
        known = new[-1] + 1
    return graph


def built_shard(table: pa.Table) -> pa.Table:
    """A shard's ids, vectors and graph in one row; equal vectors are one vertex."""
    ids, vectors = table.column("vec_id").to_numpy(), matrix(table.column("embedding"))
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    _, first, vertex = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    place = np.random.RandomState(1).permutation(len(first))
    graph = build_graph(unit(vectors[first[np.argsort(place)]]).astype(np.float32))
    blobs = [ids, vectors, place[vertex.reshape(-1)].astype(np.int64), graph]
    return pa.table({"shard": table.column("shard")[:1], "length": table.column("length")[:1],
                     **{name: pa.array([b.tobytes()], pa.binary()) for name, b in zip(("ids", "vectors", "vertex", "graph"), blobs)}})


def searched_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of a shard for each query of a block, by exact cosine."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if shard.num_rows and queries.num_rows:
        ids, vectors, vertex, graph = (np.frombuffer(shard.column(name)[0].as_buffer(), dtype=kind) for name, kind in
                                       (("ids", np.int64), ("vectors", np.float64), ("vertex", np.int64), ("graph", np.int64)))
        vectors, graph = unit(vectors.reshape(len(ids), -1)), graph.reshape(-1, EDGES)
        members = np.argsort(vertex, kind="stable")  # ids rise within a vertex
        begins = np.searchsorted(vertex[members], np.arange(len(graph) + 1))
        x = vectors[members[begins[:-1]]].astype(np.float32)
        asked, wanted = queries.column("vec_id").to_numpy(), unit(matrix(queries.column("embedding")))
        for start in range(0, len(asked), CHUNK):
            part = slice(start, start + CHUNK)
            found, _ = beam_search(x, graph, wanted[part].astype(np.float32), min(SEARCH_BEAM, len(x)), len(x))
            for query, vector, met in zip(asked[part], wanted[part], found[:, :2 * k + 2]):
                rows = np.concatenate([members[begins[v]:min(begins[v + 1], begins[v] + k + 1)] for v in met if v >= 0])
                rows = rows[ids[rows] != query]
                score = vectors[rows] @ vector
                best = np.lexsort((ids[rows], -score))[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[rows][best].tolist()
                out["score"] += score[best].tolist()
    return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                     "score": pa.array(out["score"], pa.float64())})


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` nearest found by cosine.

    Ties go to the smaller id; a query never finds its own id.  Vectors that are null, zero or
    hold null or non-finite components take no part, on either side, and vectors of different
    lengths never meet.  Of rows that share an id one is used.  Fewer candidates than ``k``
    give fewer rows.
    """
    valid = comparable(rows).dropDuplicates(["vec_id"]).select("vec_id", "embedding", F.size("embedding").alias("length"))
    shards = max(1, -(-valid.count() // SHARD_ROWS))
    index = written(valid.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
                    .groupBy("shard", "length").applyInArrow(
        built_shard, "shard int, length int, ids binary, vectors binary, vertex binary, graph binary"), "graph")
    asked = written(comparable(queries).dropDuplicates(["vec_id"])
                    .select("vec_id", "embedding", F.size("embedding").alias("length")), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    key = ["shard", "length", "block"]
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = spread.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        lambda shard, part: searched_shard(shard, part, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
