"""Language of each word, by a linear-chain conditional random field, and of each text.

A word's features are its beginnings, endings, three-byte runs and the word itself; learned
transitions between neighbouring words keep a language going until the words speak for
another.  Forward-backward gives every word's probabilities, also where a text switches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from postimpact.llm.flat import Piece, Prints, pieces, words

BUCKETS = 1 << 16
_TOP = np.uint64(48)


def word_features(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all words that may hold letters, where each word's begin, and each text's word count."""
    starts, ends, text = words(piece)
    letters = np.zeros(len(piece.data) + 1, dtype=np.int64)
    np.cumsum((piece.data >= 128) | ((piece.data | 32) >= 97) & ((piece.data | 32) <= 122), out=letters[1:])
    spoken = letters[ends] > letters[starts]
    starts, ends, text = starts[spoken], ends[spoken], text[spoken]
    prints = Prints(piece.data, lower=True)
    affixes = [prints.of(starts, ends)]
    for size in (1, 2, 3):
        affixes += [prints.of(starts, np.minimum(starts + size, ends)) + np.uint64(size),
                    prints.of(np.maximum(ends - size, starts), ends) + np.uint64(size + 8)]
    runs = np.maximum(ends - starts - 2, 0)
    first = np.cumsum(runs + len(affixes)) - runs - len(affixes)
    features = np.empty(int((runs + len(affixes)).sum()), dtype=np.uint16)
    for k, affix in enumerate(affixes):
        features[first + k] = (affix * np.uint64(0x9E3779B97F4A7C15)) >> _TOP
    at = np.repeat(starts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    data = piece.data.astype(np.uint64)
    code = data[at] + (data[at + 1] << np.uint64(8)) + (data[at + 2] << np.uint64(16))
    place = np.repeat(first + len(affixes) - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    features[place] = (code * np.uint64(0xD1342543DE82EF95)) >> _TOP
    return features, first, np.bincount(text, minlength=piece.n)


def stretches(counts: np.ndarray, most: int = 1000) -> np.ndarray:
    """Word counts of the chains that texts are read in: a longer text makes several of at most ``most`` words."""
    chains = -(-counts // most)
    lengths = np.full(int(chains.sum()), most)
    some = counts > 0
    lengths[np.cumsum(chains)[some] - 1] = (counts - (chains - 1) * most)[some]
    return lengths


def messages(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: each word's own weight, and what comes from before and after it."""
    begins, order = np.cumsum(counts) - counts, np.argsort(-counts, kind="stable")
    going = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")
    here, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
    forward, backward = np.empty_like(here), np.ones_like(here)
    for t, n in enumerate(going):
        rows = begins[order[:n]] + t
        now = here[rows] * (forward[rows - 1] @ step if t else 1)
        forward[rows] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(going) - 1, 0, -1):
        rows = begins[order[:going[t]]] + t
        now = (here[rows] * backward[rows]) @ step.T
        backward[rows - 1] = now / now.sum(axis=1, keepdims=True)
    return here, forward, backward


def chances_of(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Each word's probability of each language."""
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def expected_moves(here: np.ndarray, forward: np.ndarray, backward: np.ndarray, counts: np.ndarray,
                   moves: np.ndarray) -> np.ndarray:
    """How often the model expects each pair of languages on neighbouring words."""
    later = np.ones(len(here), dtype=bool)
    later[(np.cumsum(counts) - counts)[counts > 0]] = False
    later = np.flatnonzero(later)
    step, ahead = np.exp(moves), here[later] * backward[later]
    scale = ((forward[later - 1] @ step) * ahead).sum(axis=1, keepdims=True)
    return step * (forward[later - 1].T @ (ahead / scale))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_probabilities(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of each language, and each text's word count."""
        features, first, counts = word_features(piece)
        if not len(first):
            return np.zeros((0, len(self.languages))), counts
        _, forward, backward = messages(np.add.reduceat(self.weights[features], first), stretches(counts), self.moves)
        return chances_of(forward, backward), counts

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's main language and its share of the words; ``und`` and 0 without letters."""
        names, shares = [], np.zeros(len(column))
        for piece in pieces(column):
            chances, counts = self.word_probabilities(piece)
            total = np.zeros((piece.n, len(self.languages)))
            some = counts > 0
            if some.any():
                total[some] = np.add.reduceat(chances, (np.cumsum(counts) - counts)[some]) / counts[some][:, None]
            plain = np.zeros(len(piece.data) + 1, dtype=np.int64)
            np.cumsum(((piece.data | 32) >= 97) & ((piece.data | 32) <= 122), out=plain[1:])
            lettered = plain[piece.bounds[1:]] > plain[piece.bounds[:-1]]
            for i in range(piece.n):
                if not lettered[i]:
                    text = piece.data[piece.bounds[i]:piece.bounds[i + 1]].tobytes().decode("utf-8", "replace")
                    lettered[i] = any(map(str.isalpha, text))
                best = int(total[i].argmax()) if self.languages else 0
                names.append(self.languages[best] if lettered[i] and self.languages else "und")
                shares[piece.first + i] = min(total[i, best], 1.0) if lettered[i] and self.languages else 0
        return names, shares


def fit(texts: list[str], langs: list[str], epochs: int = 4, stretches: int = 2000, seed: int = 3) -> LanguageModel:
    """Train on texts of one language each, cut into stretches of 16 words that are joined in pairs.

    At most ``stretches`` of each language are used, picked at random over all its texts.

    The joined pairs often change language in the middle, which teaches the transitions.
    """
    languages, rng = sorted(set(langs)), np.random.RandomState(seed)
    weights = np.zeros((BUCKETS, len(languages)), dtype=np.float32)
    moves = np.zeros((len(languages), len(languages)), dtype=np.float32)
    cut = [(" ".join(w[k:k + 16]), languages.index(lang)) for text, lang in zip(texts, langs)
           for w in [text.split()] for k in range(0, len(w), 16)]
    order = rng.permutation(len(cut))
    spoken = np.array([lang for _, lang in cut], dtype=np.int64)[order]
    cut = [cut[i] for i in np.sort(np.concatenate([np.zeros(0, np.int64)] + [
        order[spoken == lang][:stretches] for lang in range(len(languages))]))]
    for _ in range(epochs if len(languages) > 1 else 0):
        order = rng.permutation(len(cut))
        for batch in np.array_split(order, max(1, len(order) // 200)):
            (piece,) = pieces(pa.array([cut[i][0] for i in batch]), 1 << 40)
            features, first, counts = word_features(piece)
            truth = np.repeat([cut[i][1] for i in batch], counts)
            pairs = np.add.reduceat(counts, np.arange(0, len(counts), 2))
            here, forward, backward = messages(np.add.reduceat(weights[features], first), pairs, moves)
            error = (np.eye(len(languages))[truth] - chances_of(forward, backward)).astype(np.float32)
            np.add.at(weights, features, 0.05 * np.repeat(error, np.diff(np.append(first, len(features))), axis=0))
            inner = np.ones(len(truth), dtype=bool)
            inner[(np.cumsum(pairs) - pairs)[pairs > 0]] = False
            inner = np.flatnonzero(inner)
            expected = -expected_moves(here, forward, backward, pairs, moves)
            np.add.at(expected, (truth[inner - 1], truth[inner]), 1)
            moves += (0.5 * expected / len(truth)).astype(np.float32)
    return LanguageModel(languages, weights, moves)


def train_language(docs: DataFrame, usable: Column, per_language: int = 500) -> LanguageModel:
    """Fit on up to ``per_language`` usable documents of each language, so that rare ones are learned too.

    They are those with the smallest hash of their id, the same at every run.  ``fit`` then takes
    at most 2,000 stretches of 16 words of each language from them.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("doc_id").distinct())
    rows = docs.where(usable & F.col("lang").isNotNull()).join(F.broadcast(picked), "doc_id").select("lang", "text")
    rows = sorted((r.lang, r.text) for r in rows.toLocalIterator() if r.text is not None)
    return fit([text for _, text in rows], [lang for lang, _ in rows])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, replacing columns of those names.

    Null texts and texts without letters are ``und`` with a score of 0.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    at = [n.lower() for n in names].index("text")

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, share = shared.value.predict(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(share)],
                                             names=[*names, "lang_pred", "lang_score"])

    schema = StructType(list(docs.schema.fields)).add("lang_pred", StringType()).add("lang_score", DoubleType())
    return docs.mapInArrow(named, schema)
