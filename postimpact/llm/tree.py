"""Totals over every subtree of a forest, by parallel tree contraction in join rounds.

Each round takes away the leaves, whose totals are known and go to their parents (rake), and
every other node of each chain of only children (compress), whose child moves up to the
grandparent.  The number of rounds grows with the logarithm of the depth, also for a chain
of a million nodes.  The nodes that were taken out of chains then get their totals from the
child they had, the last ones first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact.session import written


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Per ``node``: the sums of the long columns ``values`` over the node and all nodes below it.

    ``tree`` has one row per node: long ``node`` and ``parent`` (null for a root) and ``depth``,
    a number that grows by one from parent to child.  Null values count as 0.
    """
    nodes = written(tree.select("node", "parent", F.col("depth").cast("long"), F.lit(False).alias("done"),
                                *(F.coalesce(F.col(v).cast("long"), F.lit(0)).alias(v) for v in values),
                                *(F.lit(0).cast("long").alias(f"up_{v}") for v in values)), "tree")
    digits = max(1, int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    totals, taken, turn = [], [], 0
    while not nodes.where("not done").isEmpty():
        # With one open child, a sum or an exclusive or over the open children is that child's own value.
        below = (nodes.where("parent is not null").groupBy(F.col("parent").alias("node"))
                 .agg(F.count_if(~F.col("done")).alias("n_open"),
                      F.bit_xor(F.when(~F.col("done"), F.col("node"))).alias("child"),
                      F.sum(F.when(~F.col("done"), F.col("depth"))).alias("child_depth"),
                      *(F.sum(F.when(F.col("done"), F.col(v) + F.col(f"up_{v}"))).alias(f"raked_{v}") for v in values),
                      *(F.sum(F.when(~F.col("done"), F.col(f"up_{v}"))).alias(f"child_up_{v}") for v in values)))
        odd = [F.getbit(F.col(c), F.lit(turn % digits)) == 1 for c in ("depth", "child_depth")]
        step = written(
            nodes.where("not done").join(below, "node", "left")
            .select("node", "parent", "depth", "child", (F.coalesce("n_open", F.lit(0)) == 0).alias("done"),
                    F.coalesce((F.col("n_open") == 1) & F.col("parent").isNotNull() & odd[0] & ~odd[1], F.lit(False)).alias("out"),
                    *((F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values),
                    *(f"up_{v}" for v in values), *(f"child_up_{v}" for v in values)), "contracted")
        totals.append(step.where("done").select("node", *values))
        out = step.where("out")
        taken.append(out.select("node", "child", *((F.col(v) + F.col(f"child_up_{v}")).alias(v) for v in values)))
        moved = out.select(F.col("child").alias("node"), F.col("parent").alias("new_parent"),
                           *((F.col(v) + F.col(f"up_{v}")).alias(f"more_{v}") for v in values))
        nodes = written(
            step.where("not out").join(moved, "node", "left")
            .select("node", F.coalesce("new_parent", "parent").alias("parent"), "depth", "done", *values,
                    *((F.col(f"up_{v}") + F.coalesce(f"more_{v}", F.lit(0))).alias(f"up_{v}") for v in values)), "tree")
        turn += 1
    return expanded(totals, taken, values, tree)


def expanded(totals: list[DataFrame], taken: list[DataFrame], values: list[str], tree: DataFrame) -> DataFrame:
    """Add the totals of the nodes that were ``taken`` out of chains, from the last round to the first."""
    known = tree.select(F.col("node"), *(F.lit(0).cast("long").alias(v) for v in values)).limit(0)
    for part in totals:
        known = known.union(part)
    for part in reversed(taken):
        if not part.isEmpty():
            child = known.select(F.col("node").alias("child"), *(F.col(v).alias(f"child_{v}") for v in values))
            known = known.union(written(part.join(child, "child").select(
                "node", *((F.col(v) + F.col(f"child_{v}")).alias(v) for v in values)), "expanded"))
    return known
