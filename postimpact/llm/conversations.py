"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for one opening: the first turns, with role and text, of at least one
conversation.  Turns are numbered and openings fingerprinted in parts, so that a
conversation of any length spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.llm.tree import subtree_totals
from postimpact.session import written

PART_TURNS = 4096
IDS_A_ROW = 4096


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 0), ``role`` and ``text`` of every turn.

    Turns are ordered by ``turn``, null first; turns with the same number by role, then text.
    A null role or text becomes empty.  Rows without ``conv_id`` belong to no conversation and
    are left out; repeated rows are turns of their own.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # Ids rise along the sorted rows and are consecutive within a part, so no window over a conversation is needed.
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at"))
                   .withColumn("part", F.shiftright("at", 33)), "turns")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .select("conv_id", "part", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("first")))
    return rows.join(runs, ["conv_id", "part"]).select("conv_id", (F.col("at") - F.col("first")).alias("position"), "role", "text")


def openings(turns: DataFrame) -> DataFrame:
    """Per turn: ``a`` and ``b``, a fingerprint of the conversation up to it, and ``parent_a``, ``parent_b`` before it."""
    keyed = turns.select("conv_id", "position", F.octet_length("text").cast("long").alias("size"),
                         (F.col("position") / PART_TURNS).cast("long").alias("part"),
                         F.xxhash64("position", "role", "text").alias("own_a"),
                         F.xxhash64(F.lit("opening"), "text", "position", "role").alias("own_b"))
    within = Window.partitionBy("conv_id", "part").orderBy("position")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    long = keyed.groupBy("conv_id", "part").agg(F.bit_xor("own_a").alias("own_a"), F.bit_xor("own_b").alias("own_b"))
    carried = long.select("conv_id", "part", *(F.bit_xor(f"own_{c}").over(before).alias(f"carried_{c}") for c in "ab")).where("part > 0")
    mixed = {c: F.bit_xor(f"own_{c}").over(within) for c in "ab"}
    found = keyed.select("*", *(mixed[c].alias(c) for c in "ab")).join(broadcast_if_small(carried), ["conv_id", "part"], "left")
    whole = {c: F.col(c).bitwiseXOR(F.coalesce(f"carried_{c}", F.lit(0).cast("long"))) for c in "ab"}
    return found.select("conv_id", (F.col("position") + 1).alias("depth"), "size", *(whole[c].alias(c) for c in "ab"),
                        *(whole[c].bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in "ab"))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per opening ``a``, ``b``: SHA-256 of the ids of the conversations that end there, ascending, comma-joined.

    Ids are joined in rows of up to 4,096 first; each digest then reads its rows in order, one at a time.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (a, b) == key:
                    digest.update(b",")
                else:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield rows(done)
        if key:
            yield rows([(*key, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), d)) for d in done],
                                          pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

    joined = (ends.groupBy("a", "b", F.floor(F.col("conv_id") / IDS_A_ROW).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (joined.repartition("a", "b").sortWithinPartitions("a", "b", "block")
            .mapInArrow(digested, "a long, b long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (``depth`` 0) down.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text`` as ``numbered_turns`` gives
    them.  ``conversations`` may name more ids in ``conv_id``: conversations without a turn, which
    belong to the empty opening alone.  Without any conversation the result is empty.

    Returns ``conv_id`` (smallest conversation that starts so), ``depth`` in turns,
    ``parent_conv_id`` (null for the empty opening), ``n_convs``, ``n_children``, ``n_leaves``
    (openings below, or this one, that no conversation goes on from), ``saved_tokens`` (bytes of
    text below, or here, that need not be stored again for a second conversation) and
    ``ends_sha256`` of the ids of the conversations that end here.
    """
    found = written(openings(turns), "openings")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    last = found.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = (ids.distinct().join(last, "conv_id", "left").join(found, ["conv_id", "depth"], "left")
            .select("conv_id", *(F.coalesce(c, zero).alias(c) for c in "ab")))
    members = found.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.max(c).alias(c) for c in ("depth", "size", "parent_a", "parent_b")))
    start = (ids.distinct().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
             .select(zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("depth"), zero.alias("size"),
                     *(F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b"))))
    nodes = written(members.unionByName(start).withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = written(nodes.join(parents, ["parent_a", "parent_b"], "left"), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)), "nodes")
    totals = subtree_totals(nodes.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")),
                            ["n_leaves", "saved_tokens"])
    return (nodes.join(totals, "node").join(id_digests(ends), ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
