"""Toxicity scores from subword embeddings, trained here in NumPy.

A passage is a bag of its words' byte n-grams.  Their embeddings are averaged and fed to a
linear softmax, and both are trained jointly, so a misspelt or inflected insult that no
training text holds still shares most of its n-grams with known ones.  A text is scored by
its even passages of at least ``PASSAGE_WORDS`` words (a shorter text is one), and the most toxic passage decides: a long text
cannot hide one behind pages of harmless prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from postimpact.llm.flat import Piece, Prints, pieces, words

BUCKETS = 1 << 16
SIZES = (4, 5)
PASSAGE_WORDS = 16
DIMENSIONS = 8
# Neutral n-grams added to each average, so that a few words alone decide little.
NEUTRAL = 60


def passages(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of a piece, where each passage's begin, and each passage's text.

    A word's n-grams include the gaps around it, so word starts and ends are features; a word
    repeated at once counts once.
    """
    starts, ends, text = words(piece)
    prints = Prints(piece.data, lower=True).of(starts, ends)
    fresh = np.append(True, (prints[1:] != prints[:-1]) | (text[1:] != text[:-1]))[:len(starts)]
    starts, ends, text = starts[fresh], ends[fresh], text[fresh]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(1, np.int64), text
    length = ends - starts + 2
    at = np.concatenate([[0], np.cumsum(length)])
    padded = np.full(at[-1] + max(SIZES), 32, dtype=np.uint64)
    source = np.arange(at[-1]) + np.repeat(starts - 1 - at[:-1], length)
    inner = np.ones(at[-1], dtype=bool)
    inner[at[:-1]] = inner[at[1:] - 1] = False
    letters = piece.data[source[inner]]
    padded[:at[-1]][inner] = letters + 32 * ((letters >= 65) & (letters <= 90)).astype(np.uint8)
    word = np.repeat(np.arange(len(starts)), length)
    left = at[word + 1] - np.arange(at[-1])
    codes, owners = [], []
    for size in SIZES:
        code = np.zeros(at[-1], dtype=np.uint64)
        for k in range(size):
            code = code * np.uint64(257) + padded[k:k + at[-1]]
        fits = (left >= size) | ((left == length[word]) & (left < size))  # a short word is one n-gram
        codes.append((code[fits] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
        owners.append(word[fits])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    total = np.bincount(text, minlength=piece.n)
    number = np.arange(len(starts)) - (np.cumsum(total) - total)[text]
    passage = number * np.maximum(total // PASSAGE_WORDS, 1)[text] // total[text]
    first = np.flatnonzero((number == 0) | np.append(True, passage[1:] != passage[:-1]))
    begins = np.searchsorted(owner[order], np.append(first, len(starts)))
    return np.concatenate(codes)[order].astype(np.int64), begins, text[first]


@dataclass
class ToxicityModel:
    """``weights``: each n-gram bucket's share of the log-odds, its embedding times the softmax layer."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of each text's most toxic passage; a text without words has the bias alone."""
        out = np.full(len(column), self.bias)
        for piece in pieces(column):
            codes, begins, text = passages(piece)
            if len(text):
                mean = np.add.reduceat(self.weights[codes], begins[:-1]) / (np.diff(begins) + NEUTRAL)
                best = np.full(piece.n, -np.inf)
                np.maximum.at(best, text, mean + self.bias)
                some = np.isfinite(best)
                out[piece.first:piece.first + piece.n][some] = best[some]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(texts: list[str], toxic: np.ndarray, epochs: int = 12, rate: float = 6000.0,
        seed: int = 5) -> ToxicityModel:
    """Train on texts and their labels; without both labels every text gets the one label's score."""
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if len(toxic) and toxic[0] else -4.0)
    parts, rng = [], np.random.RandomState(seed)
    for piece in pieces(pa.array(texts, type=pa.large_string()), 1 << 19):
        codes, begins, text = passages(piece)
        parts.append((codes.astype(np.uint16), np.diff(begins), text + piece.first))
    codes = np.concatenate([p[0] for p in parts])
    sizes, owner = (np.concatenate([p[k] for p in parts]) for k in (1, 2))
    del parts
    begins = np.concatenate([[0], np.cumsum(sizes)])
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    for epoch in range(epochs):
        weights = embedding @ (layer[:, 1] - layer[:, 0])
        means = rng.rand(len(sizes))
        for part in np.array_split(np.arange(len(sizes)), len(sizes) // 4096 + 1) if epoch else []:
            inside = codes[begins[part[0]]:begins[part[-1] + 1]]
            means[part] = np.add.reduceat(weights[inside], begins[part] - begins[part[0]]) / (sizes[part] + NEUTRAL)
        order = np.lexsort((means, owner))  # each text trains by the passage that now decides its score
        last = np.flatnonzero(np.append(owner[order][1:] != owner[order][:-1], True))
        chosen = order[last]
        if epoch:  # and by any other, so that what was learned from earlier ones stays
            first = np.append(0, last[:-1] + 1)
            other = order[first + (rng.rand(len(first)) * (last - first + 1)).astype(np.int64)]
            chosen = np.concatenate([chosen, other[toxic[owner[other]] == 0]])
        chosen = rng.permutation(chosen)
        for batch in np.array_split(chosen, max(1, len(chosen) // 64)):
            ids = np.concatenate([codes[begins[b]:begins[b + 1]] for b in batch])
            cuts = np.append(0, np.cumsum(sizes[batch])[:-1])
            weight = (sizes[batch] + NEUTRAL)[:, None].astype(np.float32)
            hidden = np.add.reduceat(embedding[ids], cuts) / weight
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error = (error / error.sum(1, keepdims=True) - np.eye(2, dtype=np.float32)[toxic[owner[batch]]]) / len(batch)
            back = np.repeat(error @ layer.T / weight, sizes[batch], axis=0)
            order = np.argsort(ids, kind="stable")
            used, cuts = np.unique(ids[order], return_index=True)
            embedding[used] -= rate * np.add.reduceat(back[order], cuts)
            layer -= 0.1 * hidden.T @ error
            bias -= 0.1 * error.sum(0)
    return ToxicityModel(embedding @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = 2000) -> ToxicityModel:
    """Fit on at most ``per_label`` labelled documents of each label among the ``usable`` ones.

    The documents are those with the smallest hash of their id, the same at every run.
    Documents without text and labels other than 0 and 1 teach nothing.
    """
    marked = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(docs.where(usable & F.col("text").isNotNull()).select("doc_id"), "doc_id", "left_semi"))
    chosen = [marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for label in (0, 1)]
    rows = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic").toLocalIterator()
    rows = sorted((row.toxic, row.text) for row in rows if row.text is not None)
    return fit([text for _, text in rows], np.array([toxic for toxic, _ in rows], dtype=np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability that a document is toxic; null and empty texts get the model's base rate.

    An existing column of that name is replaced; all other columns pass through.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    at = [n.lower() for n in names].index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(shared.value.score(batch.column(at)), type=pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*names, column])

    return docs.mapInArrow(scored, StructType(list(docs.schema.fields)).add(column, DoubleType()))
