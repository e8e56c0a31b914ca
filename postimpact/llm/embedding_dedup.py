"""Near-duplicate vectors: tiles compared by leading principal components first.

Vectors of a label are turned onto their principal axes.  Two vectors within the threshold
differ by less than a fixed width along the first axis, so slabs of that width meet only
themselves and the next slab.  Slabs are cut into tiles of bounded size.  A pair of tiles sums
products over the leading axes first; the norms of what is left bound the rest, and pairs
that cannot reach the threshold are dropped before the next axes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.llm.components import connected_components
from postimpact.llm.vectors import comparable, matrix, unit
from postimpact.session import written

TILE_ROWS = 1024
AXES = 16


def principal_axes(rows: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """Per vector length, axes by falling variance, fitted on ``sample`` vectors in hash order.

    The axes only order the work: any rotation keeps all products.
    """
    picked = [r.embedding for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()]
    axes = {}
    for length in {len(x) for x in picked}:
        x = unit(np.array([v for v in picked if len(v) == length]))
        axes[length] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return axes


def close_pairs(x: np.ndarray, y: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``x`` and ``y`` with a product of at least ``least``; with ``same``, each pair once."""
    rest = [np.sqrt(np.maximum(1 - np.cumsum(m ** 2, axis=1), 0)) for m in (x, y)]
    width = min(AXES, x.shape[1])
    total = x[:, :width] @ y[:, :width].T
    a, b = np.nonzero(total + np.outer(rest[0][:, width - 1], rest[1][:, width - 1]) >= least - 1e-9)
    if same:
        a, b = a[a < b], b[a < b]
    total = total[a, b]
    while width < x.shape[1]:
        end = min(width + AXES, x.shape[1])
        total = total + np.einsum("ij,ij->i", x[a, width:end], y[b, width:end])
        keep = total + rest[0][a, end - 1] * rest[1][b, end - 1] >= least - 1e-9
        a, b, total, width = a[keep], b[keep], total[keep], end
    return a, b


def tile_links(table: pa.Table, least: float) -> pa.Table:
    """Per linked vector of a pair of tiles: its links, and the smallest id it reaches in them."""
    side = table.column("side").to_numpy()
    same = not side.any()
    ids, original, turned = (table.column("vec_id").to_numpy(), unit(matrix(table.column("embedding"))),
                             matrix(table.column("turned")))
    left = np.flatnonzero(side == 0)
    right = left if same else np.flatnonzero(side == 1)
    pairs = []
    for start in range(0, len(left), 256):
        part = left[start:start + 256]
        a, b = close_pairs(turned[part], turned[right], least, False)
        a, b = part[a], right[b]
        keep = (ids[a] != ids[b]) & ((ids[a] < ids[b]) | (not same))
        a, b = a[keep], b[keep]
        exact = np.einsum("ij,ij->i", original[a], original[b]) >= least
        pairs.append((a[exact], b[exact]))
    a, b = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, int)]) for k in (0, 1))
    links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
    root = ids.copy()
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            break
    linked = links > 0
    return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": root[linked]})


def near_duplicate_vectors(rows: DataFrame, least: float = 0.98, sample: int = 4096) -> DataFrame:
    """One row per row of ``rows``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels are linked when their cosine is at least ``least``.
    ``component_id`` is the smallest id reachable by links, itself included, and the vector
    with that id is kept.  Vectors without a label, with null or non-finite components, of
    zeros only, or of different lengths link with nothing.  Rows that share an id are not
    linked with each other; a row without an id is kept.
    """
    valid = comparable(rows).where("label is not null").dropDuplicates(["vec_id"])
    axes = principal_axes(valid, sample)
    shared = rows.sparkSession.sparkContext.broadcast(axes)
    slab = float(np.sqrt(2 - 2 * least)) + 1e-9

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                x = unit(matrix(part.column(1)))
                x = x @ shared.value[length] if length in shared.value else x
                flat = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * length, x.reshape(-1))
                cells = pa.array(np.floor(x[:, 0] / slab).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, flat, pa.array(np.full(len(x), length, np.int32)), cells],
                                                 names=["vec_id", "embedding", "label", "turned", "length", "slab"])

    label = valid.schema["label"].dataType.simpleString()
    placed = written(valid.select("vec_id", "embedding", "label").mapInArrow(
        turned, f"vec_id long, embedding array<double>, label {label}, turned array<double>, length int, slab int"), "vectors")
    cell = ["label", "length", "slab"]
    counts = written(placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles")), "cells")
    around = (counts.join(counts.select("label", "length", (F.col("slab") + 1).alias("slab"), F.col("tiles").alias("below")), cell, "left")
              .join(counts.select("label", "length", (F.col("slab") - 1).alias("slab"), F.col("tiles").alias("above")), cell, "left"))
    # Tile i of a slab meets each tile j >= i of its own slab, and every tile of the next one.
    sent = (placed.join(broadcast_if_small(around), cell)
            .withColumn("i", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
            .withColumn("to", F.explode(F.expr("""concat(
                transform(sequence(0, tiles - 1), j -> struct(slab as low, false as next, least(i, j) as i, greatest(i, j) as j, int(i > j) as side)),
                if(above is null, array(), transform(sequence(0, above - 1), j -> struct(slab as low, true as next, i as i, j as j, 0 as side))),
                if(below is null, array(), transform(sequence(0, below - 1), j -> struct(slab - 1 as low, true as next, j as i, i as j, 1 as side))))"""))))
    found = written(sent.select("label", "length", "to.*", "vec_id", "embedding", "turned")
                    .groupBy("label", "length", "low", "next", "i", "j")
                    .applyInArrow(lambda table: tile_links(table, least), "vec_id long, links long, root long"), "links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (rows.select(F.col("vec_id").cast("long")).join(links, "vec_id", "left")
            .join(groups.withColumnRenamed("vertex", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
