"""Whitening of vectors: leading principal components by contour integration, scaled to unit variance.

Spark sums the moments of the distinct vectors; only the covariance matrix, whose size depends
on the number of dimensions alone, reaches the driver.  There the eigenvectors of an interval
come from a FEAST iteration: a quadrature of complex shifted solves around the interval
projects a few directions onto its eigenvectors, and a Rayleigh-Ritz step separates them.
Counting the positive pivots of two shifted factorisations tells how many eigenvalues the
interval holds, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact.llm.vectors import matrix
from postimpact.session import written

GRID = 256
LARGEST = float(1 << 40)
QUADRATURE_POINTS = 8
# Eigenvalues below this share of the largest one count as zero: rounding alone makes them.
SMALLEST_SHARE = 1e-12


def count_above(a: np.ndarray, shift: float) -> int:
    """Eigenvalues of the symmetric matrix ``a`` above ``shift``: positive pivots of ``a - shift`` (Sylvester's law)."""
    rest = a - shift * np.eye(len(a))
    tiny = 1e-15 * max(np.abs(a).max(), abs(shift), 1e-300)
    above = 0
    while len(rest):
        k = int(np.abs(np.diag(rest)).argmax())
        off = np.abs(rest - np.diag(np.diag(rest)))
        if abs(rest[k, k]) >= 0.5 * off.max() or len(rest) == 1:
            gone = [k]
            above += int(rest[k, k] > tiny)
        else:  # a pair of rows whose block has one positive and one negative eigenvalue
            gone = list(np.unravel_index(off.argmax(), off.shape))
            above += int((np.linalg.eigvalsh(rest[np.ix_(gone, gone)]) > tiny).sum())
        if np.abs(rest[np.ix_(gone, gone)]).max() <= tiny:
            break
        keep = np.setdiff1d(np.arange(len(rest)), gone)
        side = rest[np.ix_(keep, gone)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(gone, gone)], side.T)
    return above


def interval_below(a: np.ndarray, top: float, wanted: int) -> float:
    """A lower bound above which ``a`` has ``wanted`` eigenvalues, or a few more if they lie too close to part."""
    low, high = SMALLEST_SHARE * top, top
    if count_above(a, low) <= wanted:
        return low
    while high - low > 1e-9 * top:
        middle = (low + high) / 2
        n = count_above(a, middle)
        if n == wanted:
            return middle
        low, high = (middle, high) if n > wanted else (low, middle)
    return low


def leading_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance matrix and their unit eigenvectors, as columns.

    Fewer come back when fewer are positive.  Equal eigenvalues get some orthogonal basis of
    their common eigenvectors, each with its largest entry positive.
    """
    top = float(np.abs(a).sum(axis=1).max(initial=0)) * (1 + 1e-6)
    if top <= 0:
        return np.zeros(0), np.zeros((len(a), 0))
    low = interval_below(a, top, wanted)
    inside = count_above(a, low) - count_above(a, top)
    centre, radius = (top + low) / 2, (top - low) / 2
    node, weight = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    arc = radius * np.exp(0.5j * np.pi * (node + 1))
    space = np.random.RandomState(5).normal(size=(len(a), min(len(a), 2 * inside + 8)))
    best = np.inf
    for _ in range(200):
        image = sum(w / 2 * (z * np.linalg.solve((centre + z) * np.eye(len(a)) - a, space)).real for w, z in zip(weight, arc))
        basis, _ = np.linalg.qr(image)
        value, small = np.linalg.eigh(basis.T @ a @ basis)
        space = basis @ small
        found = np.flatnonzero(value > low)
        error = np.linalg.norm(a @ space[:, found] - space[:, found] * value[found], axis=0).max(initial=0) / top
        if len(found) == inside and error < 1e-13 and error > best / 2:
            break  # as exact as rounding allows: another pass no longer helps
        best = min(best, error)
    else:
        if len(found) != inside or best > 1e-9:
            raise ArithmeticError(f"{len(found)} of {inside} components found, error {best:.1e}")
    order = found[::-1][:wanted]
    vectors = space[:, order]
    return value[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])


class Centre:
    """Exact sums of whole-number vectors, taken off in two steps so that no digits are lost."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums
        self.whole = np.array([s // n for s in sums], dtype=np.int64)
        self.part = np.array([s % n / n for s in sums])

    def off(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over dimensions of ``(n * x - sums) ** 2``; null beyond a long."""
        rough = self.n ** 2 * (self.off(x) ** 2).sum(axis=1)
        if rough.max(initial=0) < 4e18 and self.n * float(np.abs(x).max(initial=0)) < 4e18:
            return ((self.n * x - np.array(self.sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - np.array(self.sums, dtype=object)) ** 2).sum(axis=1)
        return [int(v) if v < 1 << 63 else None for v in exact]


def summed(fit: DataFrame, moment, kind: str) -> DataFrame:
    """Sum over all vectors ``x`` of the matrix that ``moment`` gives for a batch: ``i``, ``j``, ``v``."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + moment(matrix(batch.column(0)))
        if not np.isscalar(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.reshape(-1))], names=["i", "j", "v"])

    return (fit.select("x").mapInArrow(added, f"i long, j long, v {kind}").groupBy("i", "j")
            .agg(F.sum(F.col("v").cast("decimal(38,0)") if kind == "long" else "v").alias("v")))


def as_matrix(cells: DataFrame, size: int) -> np.ndarray:
    found = cells.toArrow()
    out = np.zeros((size, size))
    out[found["i"].to_numpy(), found["j"].to_numpy()] = found["v"].to_numpy()
    return out


def on_grid(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps of 1/256, of all vectors that can be used."""
    rows = (rows.select("vec_id", F.col("embedding").cast("array<double>").alias("c"))
            .where(f"size(c) > 0 and forall(c, v -> v is not null and not isnan(v) and abs(v) < {LARGEST}D)"))
    length = rows.groupBy(F.size("c").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return (rows.where(F.size("c") == (length.n if length else 0))
            .select("vec_id", F.transform("c", lambda v: F.floor(v * GRID).cast("long")).alias("x")))


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """The leading components of every vector, scaled to unit variance over the distinct vectors.

    ``rows`` has ``vec_id`` and ``embedding``.  Vectors are first rounded down to steps of
    1/256; all statistics count each distinct rounded vector once.  Left out are vectors that
    are null or empty, hold null or non-finite entries or ones beyond 2^40, or have another
    length than most.  Repeated rows and ids are kept.

    Returns per vector and ``component`` (from 1, by falling variance): ``n`` distinct vectors,
    ``deviation`` (exact sum over dimensions of ``(n * x - sum) ** 2``, null beyond a long),
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error`` (largest
    entry by which the covariance of ``whitened`` differs from the identity).  Components
    without variance are left out, so equal vectors, or one alone, give no row.
    """
    rows = on_grid(rows)
    fit = written(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = {r.i: int(r.v) for r in summed(fit, lambda x: x.sum(axis=0)[:, None], "long").collect()}
    size = len(sums)
    centre = Centre(max(n, 1), [sums[i] for i in range(size)])

    def spread(x: np.ndarray) -> np.ndarray:
        c = centre.off(x)
        return c.T @ c

    covariance = as_matrix(summed(fit, spread, "double"), size) / max(n, 1)
    value, vectors = leading_components((covariance + covariance.T) / 2, components)
    scaled = vectors / np.sqrt(value)

    def whitened_spread(x: np.ndarray) -> np.ndarray:
        z = centre.off(x) @ scaled
        return z.T @ z

    k = len(value)
    error = float(np.abs(as_matrix(summed(fit, whitened_spread, "double"), k) / n - np.eye(k)).max()) if k else 0.0
    explained = value / np.trace(covariance) if k else value

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if k and len(batch):
                x = matrix(batch.column(1))
                m = len(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                     pa.array(np.full(m * k, n)), pa.array(centre.deviation(x), pa.int64()).take(pa.array(np.repeat(np.arange(m), k))),
                     pa.array((centre.off(x) @ scaled).reshape(-1)), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(projected, f"vec_id {kind}, component int, n long, deviation long, "
                                      "whitened double, explained double, identity_error double")
