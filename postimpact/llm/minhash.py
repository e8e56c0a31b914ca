"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

SuperMinHash gives each shingle one random rank in every signature place, through a random
permutation that is drawn step by step.  The ranks of step ``j`` lie between ``j`` and
``j + 1``, so a document is done as soon as every place holds a rank of an earlier step: a
long document after a step or two.

Documents that share a band of their signatures are compared by their full shingle sets,
each with the most central document of the bucket only: a bucket of any size costs one
comparison a member, not all pairs.  Members that are not linked with it are compared with
the next most central document, until a round finds no new link.

Members that no round compared with each other may still be in different groups.  They then get
every pair that can reach the threshold.  With
each set's shingles sorted from rare to common, such a pair has its first common shingle near
the start of both, and in the smaller set within the share that two sets of equal size may
differ by.  So pages of one template that lie just under the threshold meet in no shingle of
the template, and cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.llm.components import connected_components
from postimpact.llm.flat import Piece, Prints, mix, pieces, words
from postimpact.session import written

BANDS, BAND_ROWS = 25, 5
PLACES = BANDS * BAND_ROWS
COUNT_BITS = 20


def shingle_sets(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, as 64-bit fingerprints end to end, and each text's count.

    Words are runs other than ASCII white space with A-Z in lower case.  A text with fewer
    than ``size`` words is one shingle; a text without words has none.
    """
    starts, ends, text = words(piece)
    word = Prints(piece.data, lower=True).of(starts, ends)
    total = np.bincount(text, minlength=piece.n)
    first = np.cumsum(total) - total
    count = np.where(total >= size, total - size + 1, np.minimum(total, 1))
    at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    width = np.repeat(np.minimum(total, size), count)
    shingle = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        there = width > k
        shingle[there] = mix(shingle[there] + word[at[there] + k] + np.uint64(k + 1))
    bounds = np.append(0, np.cumsum(count))
    for i in np.flatnonzero(count > 1):
        shingle[bounds[i]:bounds[i + 1]].sort()
    owner = np.repeat(np.arange(piece.n), count)
    fresh = np.append(True, (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1]))[:len(shingle)]
    return shingle[fresh], np.bincount(owner[fresh], minlength=piece.n)


def signatures(shingles: np.ndarray, sizes: np.ndarray, places: int = PLACES) -> np.ndarray:
    """SuperMinHash of each set: rank ``j + r`` as a whole number with ``r`` in its lower 32 bits."""
    top = np.iinfo(np.int64).max
    signature = np.full((len(sizes), places), top, dtype=np.int64)
    flat = signature.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shuffled = None
    steps = mix(np.arange(1, places + 1, dtype=np.uint64))
    for j in range(places):
        if not len(shingles):
            break
        draw = mix(shingles + steps[j])
        other = j + (((draw >> np.uint64(32)) * np.uint64(places - j)) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(shingles))
        if shuffled is None:
            place = other
        else:
            place = shuffled[rows, other].astype(np.int64)
            shuffled[rows, other] = shuffled[:, j]
        rank = (np.int64(j) << np.int64(32)) | (draw & np.uint64(0xFFFFFFFF)).astype(np.int64)
        np.minimum.at(flat, owner * places + place, rank)
        going = (signature.max(axis=1) == top)[owner]
        if shuffled is None:
            first = other[going]
            shuffled = np.tile(np.arange(places, dtype=np.uint8 if places < 256 else np.int32), (len(first), 1))
            shuffled[np.arange(len(first)), first] = 0
        elif not going.all():
            shuffled = shuffled[going]
        shingles, owner = shingles[going], owner[going]
    return signature


def set_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, the same for equal sets whatever text they come from."""
    ends = np.cumsum(sizes)
    sums = [np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(salt)))) for salt in (11, 23)]
    first, second = (s[ends] - s[ends - sizes] for s in sums)
    return mix(first + mix(second + sizes.astype(np.uint64))).view(np.int64)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per row: its id, shingle count, the key of its shingle set, its band keys and a key of the row itself."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = mix(np.arange(PLACES, dtype=np.uint64)) | np.uint64(1)
        salt = mix(np.arange(BANDS, dtype=np.uint64))
        for batch in batches:
            for piece in pieces(batch.column(1)):
                shingles, sizes = shingle_sets(piece, size)
                ranks = mix(signatures(shingles, sizes).view(np.uint64)) * odd
                bands = mix(ranks.reshape(piece.n, BANDS, BAND_ROWS).sum(axis=2, dtype=np.uint64) + salt)
                lists = pa.ListArray.from_arrays(np.arange(piece.n + 1, dtype=np.int32) * BANDS,
                                                 bands.view(np.int64).reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.n), pa.array(sizes.astype(np.int64)),
                     pa.array(set_keys(shingles, sizes)), lists, batch.column(2).slice(piece.first, piece.n)],
                    names=["doc_id", "n_shingles", "key", "bands", "row_key"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInArrow(
        sketched, "doc_id long, n_shingles long, key long, bands array<long>, row_key long")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """The shingle set of each text as bytes, under the set's key."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                shingles, sizes = shingle_sets(piece, size)
                cuts = np.split(shingles, np.cumsum(sizes)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_keys(shingles, sizes)), pa.array([c.tobytes() for c in cuts], pa.binary())],
                    names=["key", "shingles"])

    return docs.select("text").mapInArrow(gathered, "key long, shingles binary")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` of set keys that share at least ``percent`` hundredths of their union."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                both = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    # Only the sets that a pair names are shuffled, and those of the first documents once each.
    pairs = broadcast_if_small(written(pairs, "pairs"))
    firsts = broadcast_if_small(pairs.select("a").distinct())
    rows = sets.toDF("b", "right").join(pairs, "b").join(sets.toDF("a", "left").join(firsts, "a", "left_semi"), "a")
    return rows.select("a", "b", "left", "right").mapInArrow(checked, "a long, b long")


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles occur, by their upper bits: never less than any single one of them does."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                cells = np.frombuffer(value.as_buffer(), dtype=np.uint64) >> np.uint64(64 - COUNT_BITS)
                np.add.at(total, cells.astype(np.int64), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    found = sets.select("shingles").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def possible_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of different groups that may share ``percent`` hundredths of their union."""
    counts = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, kept = [], [], []
            for value in batch.column(2):
                shingles = np.frombuffer(value.as_buffer(), dtype=np.uint64)
                n = len(shingles)
                often = counts.value[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                order = np.lexsort((shingles, often))[:n * (100 - percent) // 100 + 1]
                at = np.flatnonzero(often[order] > 1)
                found.append((shingles[order[at]].view(np.int64), n - at))
                sizes.append(n)
                kept.append(len(at))
            if found:
                columns = [*map(np.concatenate, zip(*found)),
                           *(np.repeat(x, kept) for x in (batch.column(0).to_numpy(), batch.column(1).to_numpy(), sizes))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["shingle", "rest", "key", "group", "n"])

    starts = written(sets.select("key", "group", "shingles").mapInArrow(
        started, "shingle long, rest long, key long, group long, n long"), "starts")
    small = starts.where(f"rest * (100 + {percent}) >= 2 * {percent} * n").toDF("shingle", "rest_a", "a", "group_a", "n_a")
    large = starts.toDF("shingle", "rest_b", "b", "group_b", "n_b")
    return (small.join(large, "shingle")
            .where("group_a <> group_b and (n_a < n_b or n_a = n_b and a < b)")
            .where(f"least(rest_a, rest_b) * (100 + {percent}) >= {percent} * (n_a + n_b)")
            .select("a", "b").distinct())


def linked_sets(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame | None:
    """``vertex``, ``component``: the groups of linked set keys, without sets that have no link."""
    entries = classes.select("key", "row_key", "n_shingles", F.explode("bands").alias("band"))
    crowds = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    entries = written(entries.join(crowds, "band"), "buckets")
    # The number of documents that share its bands tells how central a document is among copies.
    central = entries.groupBy("key").agg(F.sum("n").alias("weight"))
    entries = buckets = written(entries.drop("n").join(central, "key"), "buckets")
    wanted = entries.select("row_key").distinct()
    texts = docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(broadcast_if_small(wanted), "row_key", "left_semi")
    sets = written(full_sets(texts, size)
                   .join(entries.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]), "sets")
    entries = entries.select("band", "key", "weight", "n_shingles", F.col("key").alias("group"),
                             F.lit(False).alias("closed"))
    links = groups = None
    compared = []
    while True:
        hubs = written(entries.where("not closed").groupBy("band")
                       .agg(F.max(F.struct("weight", "key", "n_shingles", "group")).alias("hub")), "hubs")
        compared.append(hubs.select("band", F.col("hub.key").alias("key")))
        met = entries.join(hubs, "band")
        pairs = (met.where("group <> hub.group")
                 .where(100 * F.least("n_shingles", "hub.n_shingles")
                        >= percent * F.greatest("n_shingles", "hub.n_shingles"))
                 .select(F.col("hub.key").alias("a"), F.col("key").alias("b")).distinct())
        found = written(verified(pairs, sets, percent), "links")
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        near = broadcast_if_small(groups)
        hub_groups = near.select(F.col("vertex").alias("hub_key"), F.col("component").alias("hub_group"))
        entries = written(
            met.select("band", "key", "weight", "n_shingles", "closed", F.col("hub.key").alias("hub_key"))
            .join(near.select(F.col("vertex").alias("key"), F.col("component").alias("group")), "key", "left")
            .join(hub_groups, "hub_key", "left")
            .select("band", "key", "weight", "n_shingles", F.coalesce("group", "key").alias("group"),
                    (F.col("closed") | (F.coalesce("group", "key") == F.coalesce("hub_group", "hub_key")))
                    .alias("closed")), "buckets")
    # Buckets without an open member have left ``entries``, but two of their members may never have met.
    unmet = buckets.select("band", "key").join(reduce(DataFrame.union, compared), ["band", "key"], "left_anti")
    if groups is not None:
        unmet = unmet.join(broadcast_if_small(groups.withColumnRenamed("vertex", "key")), "key", "left")
    unmet = written(unmet.withColumn("group", F.coalesce("component", "key") if groups is not None else F.col("key")), "unmet")
    mixed = unmet.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    still_open = written(unmet.join(mixed, "band", "left_semi").select("key", "group").distinct(), "open")
    pairs = possible_pairs(sets.join(broadcast_if_small(still_open), "key"), percent)
    found = written(verified(pairs, sets, percent), "links")
    if found.isEmpty():
        return groups
    return connected_components(found if links is None else links.union(found))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * shared >= percent * union`` holds for their distinct
    shingles; ``component_id`` is the smallest id reachable by links, itself included, and
    the document with that id is kept.  Documents with equal sets are linked without a
    comparison.  Texts that are null, empty or blank have no shingles and stay alone.  A row
    without an id is compared like any other; it has a null ``component_id`` when no linked
    document has an id, and is kept then.  Rows that repeat an id are judged by their own texts.
    """
    alone = F.col("n_shingles") == 0
    return (grouped_rows(docs, shingle_words, percent)
            .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def grouped_rows(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id``, ``row_key`` of id and text, ``n_shingles``, its group's smallest id and ``component``.

    ``component`` tells groups apart also where texts share an id; it is null without shingles.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = written(sketch(docs, shingle_words), "sketches")
    classes = written(rows.where("n_shingles > 0").groupBy("key")
                      .agg(F.min("doc_id").alias("member"), F.first("n_shingles").alias("n_shingles"),
                           F.first("bands").alias("bands"), F.min("row_key").alias("row_key")), "classes")
    groups = linked_sets(classes, docs, shingle_words, percent)
    members = classes.select("key", "member")
    if groups is None:
        found = members.select("key", F.col("member").alias("component_id"), F.col("key").alias("component"))
    else:
        grouped = (members.join(groups.withColumnRenamed("vertex", "key"), "key", "left")
                   .select("key", "member", F.coalesce("component", "key").alias("component")))
        least = grouped.groupBy("component").agg(F.min("member").alias("component_id"))
        found = grouped.join(least, "component").select("key", "component_id", "component")
    return rows.drop("bands").join(found, "key", "left").drop("key")
