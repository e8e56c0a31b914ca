"""Remove long byte strings that occur more than once, by refining buckets of sampled suffixes.

Sorting every suffix of a corpus is out of reach, but a repeated string of ``length`` bytes
also repeats what lies at any place chosen by content alone.  So each start of such a string
is represented by an anchor: the place with the smallest hash of 16 bytes among the next
``reach`` ones.  Equal strings have their anchors in the same place.

Suffixes are then put into buckets in three steps: by the bytes right after the anchor that all
its strings share, then by everything around it, and where that is still open, by each whole
string.  A bucket's identifier is a fingerprint of its bytes, so it is known without sorting,
and only suffixes that share a bucket with another go on to the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.llm.flat import Piece, Prints, pieces
from postimpact.session import written

GRAM = 16


def anchors(piece: Piece, length: int, reach: int) -> tuple[np.ndarray, ...]:
    """Text, first start, last start and anchor of each run of starts with the same anchor."""
    starts = np.maximum(np.diff(piece.bounds) - length + 1, 0)
    text = np.repeat(np.arange(piece.n), starts)
    at = np.arange(len(text)) + np.repeat(piece.bounds[:-1] - (np.cumsum(starts) - starts), starts)
    if not len(at):
        return (at,) * 4
    places = np.arange(len(piece.data) - GRAM + 1)
    hashes = Prints(piece.data).of(places, places + GRAM)
    least = (hashes & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64)  # ties go to the first place
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    last = np.append(first[1:], len(at)) - 1
    return text[first], at[first], at[last], anchor[first]


def suffix_buckets(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Per anchor: its text's key, its starts ``low`` to ``high``, and its first two bucket identifiers.

    ``core`` covers the bytes that all strings with this anchor share, ``around`` those of any of them.
    """
    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for piece in pieces(batch.column(1)):
                text, low, high, anchor = anchors(piece, length, reach)
                if len(text):
                    prints, origin = Prints(piece.data), piece.bounds[text]
                    around = prints.of(low, high + length) + (anchor - low).astype(np.uint64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (keys[piece.first + text], low - origin, high - origin,
                                               prints.of(anchor, anchor + length - reach + 1).view(np.int64),
                                               around.view(np.int64))], names=["text_key", "low", "high", "core", "around"])

    return texts.select("text_key", "text").mapInArrow(bucketed, "text_key long, low long, high long, core long, around long")


def string_buckets(texts: DataFrame, length: int) -> DataFrame:
    """Identifier of the string at each start in a text's ``runs``."""
    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs = batch.column(0).to_numpy(), batch.column(2)
            for piece in pieces(batch.column(1)):
                prints, part = Prints(piece.data), runs.slice(piece.first, piece.n)
                flat = part.flatten()
                text = np.repeat(np.arange(piece.n), part.value_lengths().to_numpy())
                low, high = (flat.field(k).to_numpy() for k in (0, 1))
                size = high - low + 1
                at = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
                text = np.repeat(text, size)
                start = at + piece.bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (prints.of(start, start + length).view(np.int64), keys[piece.first + text], at)],
                    names=["string", "text_key", "low"])

    return texts.select("text_key", "text", "runs").mapInArrow(bucketed, "string long, text_key long, low long")


def cut(texts: DataFrame) -> DataFrame:
    """Remove the union of a text's ``found`` ranges; ``spans`` are its maximal runs."""
    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                ranges = found.values
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(edges, ranges.field(0).to_numpy(), 1)
                np.add.at(edges, ranges.field(1).to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept.append(data[~gone].tobytes())
                steps = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                spans.append([{"start": int(a), "end": int(b)} for a, b in steps.reshape(-1, 2)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             names=["doc_id", "spans", "kept"])

    return texts.select("doc_id", "text", "found").mapInArrow(
        removed, "doc_id long, spans array<struct<start: bigint, end: bigint>>, kept binary")


def remove_repeats(docs: DataFrame, length: int = 400, reach: int = 128) -> DataFrame:
    """``doc_id``, ``spans`` and ``kept``: each text's repeated byte ranges, and its other bytes joined.

    A byte is removed when a string of ``length`` bytes that covers it also starts anywhere
    else, in the same text or another; all copies go.  Strings never cross texts and are judged
    on the input.  Null and empty texts have no spans and keep nothing; rows that repeat are
    copies of each other.  ``reach`` (at most ``length`` - 16) trades the number of sampled
    suffixes against the strings that need a closer look.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.xxhash64("text").alias("text_key"))
    suffixes = suffix_buckets(docs, length, reach)
    shared = suffixes.groupBy("core").count().where("count > 1")
    open_suffixes = written(suffixes.join(shared, "core", "left_semi"), "suffixes")
    buckets = written(open_suffixes.groupBy("core", "around")
                      .agg(F.count("*").alias("n"), F.min(F.struct("text_key", "low", "high")).alias("one")), "buckets")
    full = open_suffixes.join(buckets.where("n > 1").select("core", "around"), ["core", "around"], "left_semi")

    # A suffix alone in its second bucket may still share some of its strings with the core's other buckets.
    mixed = buckets.groupBy("core").count().where("count > 1")
    runs = written(buckets.join(mixed, "core", "left_semi").select("one.*").groupBy("text_key")
                   .agg(F.collect_set(F.struct("low", "high")).alias("runs")), "runs")
    texts = (docs.join(broadcast_if_small(runs.select("text_key")), "text_key", "left_semi")
             .groupBy("text_key").agg(F.first("text").alias("text")).join(runs, "text_key"))
    strings = string_buckets(texts, length)
    again = strings.join(strings.groupBy("string").count().where("count > 1"), "string", "left_semi")

    ranges = full.select("text_key", F.col("low").alias("start"), (F.col("high") + length).alias("end")).union(
        again.select("text_key", "low", F.col("low") + length))
    found = written(ranges.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("found")), "ranges")
    touched = broadcast_if_small(found.select("text_key"))
    whole = docs.join(touched, "text_key", "left_anti").select(
        "doc_id", F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.col("text").cast("binary").alias("kept"))
    return whole.unionByName(cut(docs.join(touched, "text_key", "left_semi").join(found, "text_key")))
