"""Benchmark passages in documents, found by a prefix-filtered join of windows and verified word by word.

Every run of ten words of a benchmark item is a window, and a document holds a window only if
it holds each of the window's five-word shingles.  So it is enough to look for one of them:
the shingle that is rarest in the documents.  Among equally rare ones the smallest
fingerprint counts, so neighbouring windows look for the same shingle.

One pass counts the items' shingles in the documents, which drops the windows with a shingle
that never occurs.  A second pass gives each place that holds a wanted shingle, with the words
around it.  A join on the shingle proposes windows for the place; a window must fit between
the ends of the text and match all its words.

Both passes skip other shingles by a bit table of fixed size (4 MB), whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.llm.flat import Piece, Prints, pieces, words
from postimpact.session import written

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
FILTER_BITS = 25
PLACES_A_BATCH = 50_000

# ASCII letters in lower case, digits and all bytes of other characters; anything else separates words.
_WORD_BYTES = np.full(256, ord(" "), dtype=np.uint8)
_WORD_BYTES[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_WORD_BYTES[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_WORD_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_WORD_BYTES[128:] = np.arange(128, 256)


class Words:
    """The words of a piece's texts, one space apart, with fingerprints of any run of them."""

    def __init__(self, piece: Piece):
        data = _WORD_BYTES[piece.data]
        keep = data != ord(" ")
        keep[1:] |= keep[:-1].copy()
        at = np.append(0, np.cumsum(keep))
        plain = Piece(piece.first, data[keep], at[piece.bounds])
        self.data = plain.data
        self.starts, self.ends, self.text = words(plain)
        self.total = np.bincount(self.text, minlength=piece.n)
        self.first = np.cumsum(self.total) - self.total
        self.prints = Prints(plain.data)

    def shingles(self, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each run of one of the given lengths within a text."""
        at = [np.flatnonzero(self.text[:len(self.text) - size + 1] == self.text[size - 1:]) for size in sizes
              if len(self.text) >= size]
        keys = [self.prints.of(self.starts[a], self.ends[a + size - 1])
                for a, size in zip(at, [s for s in sizes if len(self.text) >= s])]
        return (np.concatenate(at), np.concatenate(keys)) if at else (np.zeros(0, int), np.zeros(0, np.uint64))

    def strings(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The words from ``first`` to ``last`` of each run, one space apart."""
        start, length = self.starts[first], self.ends[last] - self.starts[first]
        bounds = np.append(0, np.cumsum(length))
        data = self.data[np.repeat(start - bounds[:-1], length) + np.arange(bounds[-1])]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Every window of every item with its shingles' fingerprints; a shorter item is one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                found = Words(piece)
                length = np.minimum(found.total, window_words)
                for size in np.unique(length[length > 0]):
                    at = np.concatenate([np.arange(found.first[i], found.first[i] + found.total[i] - size + 1)
                                         for i in np.flatnonzero(length == size)])
                    part = min(SHINGLE_WORDS, size)
                    inner = at[:, None] + np.arange(size - part + 1)
                    keys = found.prints.of(found.starts[inner], found.ends[inner + part - 1]).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(piece.first + found.text[at])), found.strings(at, at + size - 1),
                         pa.array(np.full(len(at), size, dtype=np.int32)),
                         pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * keys.shape[1], keys.reshape(-1))],
                        names=["item_id", "window", "size", "keys"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item_id string, window string, size int, keys array<long>")


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each cell that the upper bits of a ``key`` name."""
    cells = keys.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("cell"))
    found = cells.groupBy((F.col("cell") / 32).cast("long").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, int(cell % 32)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return bits


def wanted(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    cell = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[(cell >> np.uint64(5)).astype(np.int64)] >> (cell & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def count_shingles(docs: DataFrame, keys: DataFrame, sizes: list[int]) -> DataFrame:
    """How often shingles with one of the ``keys`` occur in the documents; some others may come along."""
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(keys))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                _, found = Words(piece).shingles(sizes)
                found, n = np.unique(found[wanted(found, bits.value)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.select("text").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def places(reach: int, sizes: list[int], bits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text a row with its number of words, and a row per place of a wanted shingle with the words around it."""
    names = ["row", "doc_id", "n_words", "word", "key", "before", "around"]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(2)):
                found = Words(piece)
                heads = [c.slice(piece.first, piece.n) for c in batch.columns[:2]]
                none = [pa.nulls(piece.n, t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.string())]
                yield pa.RecordBatch.from_arrays([*heads, pa.array(found.total.astype(np.int64)), *none], names=names)
                at, keys = found.shingles(sizes)
                hit = np.flatnonzero(wanted(keys, bits.value))
                for part in np.split(hit, range(PLACES_A_BATCH, len(hit), PLACES_A_BATCH)):
                    word, text = at[part], found.text[at[part]]
                    first = np.maximum(word - reach, found.first[text])
                    last = np.minimum(word + reach, found.first[text] + found.total[text] - 1)
                    yield pa.RecordBatch.from_arrays(
                        [*(h.take(pa.array(text)) for h in heads), pa.nulls(len(part), pa.int64()),
                         pa.array((word - found.first[text]).astype(np.int64)), pa.array(keys[part].view(np.int64)),
                         pa.array((word - first).astype(np.int32)), found.strings(first, last)], names=names)

    return searched


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: which of its words lie in a window of ``items``, and the items they come from.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a window) and
    ``items``, the sorted ids, as text, of the items with an occurring window.  Windows are
    ``window_words`` consecutive words of an item, or all words of a shorter one.  Words are runs
    of ASCII letters in any case, digits and characters beyond ASCII.  A null or wordless text
    has no words and no hits; a null or wordless item has no window.  Rows that share a
    ``doc_id`` are judged each on its own; items that share an id count once.  An item without
    an id marks words but is not listed.
    """
    windows = written(item_windows(items, window_words), "windows")
    distinct = written(windows.select("window", "size", "keys").dropDuplicates(["window"])
                       .withColumn("window_id", F.monotonically_increasing_id()), "distinct-windows")
    sizes = sorted({min(r.size, SHINGLE_WORDS) for r in distinct.select("size").distinct().collect()})
    shingles = distinct.select("window_id", "size", "window", F.size("keys").alias("n_keys"), F.posexplode("keys").alias("offset", "key"))
    counts = count_shingles(docs, shingles, sizes)
    rarest = written(shingles.join(counts, "key").groupBy("window_id")
                     .agg(F.first("window").alias("window"), F.first("size").alias("size"), F.first("n_keys").alias("n_keys"),
                          F.count("*").alias("n_found"), F.min(F.struct("n", "key", "offset")).alias("rarest"))
                     .where("n_found = n_keys").select("window_id", "window", "size", "rarest.key", "rarest.offset"), "prefixes")
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(rarest))
    found = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        places(window_words - 1, sizes, bits),
        f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word long, key long, before int, around string"),
        "places")
    matches = written(
        found.where("key is not null").join(broadcast_if_small(rarest, row_bytes=400), "key")
        .where("before >= offset and slice(split(around, ' '), before - offset + 1, size) = split(window, ' ')")
        .select("row", (F.col("word") - F.col("offset")).alias("start"), "size", "window_id"), "matches")
    return (found.where("n_words is not null").select("row", "doc_id", "n_words")
            .join(covered_words(matches), "row", "left")
            .join(found_items(matches, windows, rarest), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def covered_words(matches: DataFrame) -> DataFrame:
    """Per ``row``: how many words lie in at least one match."""
    spans = matches.groupBy("row", "start").agg((F.col("start") + F.max("size")).alias("end"))
    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), "start"))
    return spans.select("row", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))


def found_items(matches: DataFrame, windows: DataFrame, rarest: DataFrame) -> DataFrame:
    """Per ``row``: the sorted distinct ids of the items with a matching window."""
    owners = windows.select("item_id", "window").distinct().join(rarest.select("window_id", "window"), "window")
    return (matches.select("row", "window_id").distinct()
            .join(broadcast_if_small(owners.select("window_id", "item_id"), row_bytes=100), "window_id")
            .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
