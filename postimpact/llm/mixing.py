"""Mix text sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash.  Sizes are summed by source and the leading bits of the
hash; the bucket in which a source's budget runs out is refined by the next bits, and so on.
What remains is one threshold per source, and a filter on the hash takes the documents.  A
smaller budget takes a subset of what a larger one takes, and reruns take the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.session import written

BITS, LEVELS = 12, 3
SIZE = r"regexp_count(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+')"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's target in words, from one row per source with its ``total``.

    Sources by code point (null last) take the weights in turn and split ``share`` times all
    words by them.  A target stops at ``most`` times its source; the rest is split again.  With
    the sources ordered by ``most * total / weight``, those that stop come first, and the
    split of what they leave is one running sum.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy("cap_rate", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight).withColumn("cap", most * F.col("total"))
            .withColumn("cap_rate", F.col("cap") / F.col("weight"))
            .withColumn("left_words", share * F.sum("total").over(everything)
                        - (F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")))
            .withColumn("rate", F.col("left_words")
                        / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("rate", F.max(F.when(F.col("rate") < F.col("cap_rate"), F.col("rate"))).over(everything))
            .select("source", "total", F.least("cap", F.coalesce(F.col("rate") * F.col("weight"), "cap")).alias("target")))


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash prefix below which its documents come nearest to its ``budget``."""
    edges = budgets.select(F.col("source").alias("from_source"), F.lit(0).cast("long").alias("prefix"),
                           F.col("budget").alias("room"))
    for level in range(LEVELS):
        cell = F.shiftrightunsigned("pick", 64 - BITS * (level + 1))
        inside = F.shiftrightunsigned(F.shiftrightunsigned("pick", 1), 63 - BITS * level) == F.col("prefix")
        cells = (rows.join(broadcast_if_small(edges), F.col("source").eqNullSafe(F.col("from_source")) & inside)
                 .groupBy("from_source", "room", cell.alias("cell")).agg(F.sum("size").alias("words")))
        order = Window.partitionBy("from_source").orderBy("cell")
        filled = cells.withColumn("upto", F.sum("words").over(order))
        edges = written(filled.where("upto > room").groupBy("from_source")
                        .agg(F.min(F.struct("cell", "upto", "words", "room")).alias("c"))
                        .selectExpr("from_source", "c.cell as prefix", "c.room - (c.upto - c.words) as room",
                                    "c.words as words"), "edges")
    return edges.select("from_source", (F.col("prefix") + (2 * F.col("room") >= F.col("words")).cast("long"))
                        .alias("threshold"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` added.

    ``size`` counts a text's words; the mix takes each document ``copies`` times, ``taken``
    words in all.  A source whose target exceeds its size takes every document once (or
    ``most`` times) and the rest by hash.  Null and empty texts have size 0.  A null source is
    a source of its own.  Columns of these names in ``docs`` are replaced; rows that repeat an
    id and text are taken together.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    sized = docs.withColumn("size", F.expr(SIZE).cast("long"))
    pick = F.xxhash64("doc_id", "text")
    rows = written(sized.select("source", "size", pick.alias("pick")), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("total")), weights, share, most)
    plan = written(targets.withColumn("whole", F.when(F.col("total") > 0, F.floor(F.col("target") / F.col("total")))
                                      .otherwise(0)).withColumn("budget", F.col("target") - F.col("whole") * F.col("total")),
                   "targets")
    plan = plan.join(thresholds(rows, plan), F.col("source").eqNullSafe(F.col("from_source")), "left")
    plan = written(plan.selectExpr("source as from_source", "total as source_size", "target", "whole",
                                   "coalesce(threshold, 0) as threshold"), "mix")
    extra = (F.shiftrightunsigned(pick, 64 - BITS * LEVELS) < F.col("threshold")).cast("int")
    return (sized.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("from_source")))
            .withColumn("copies", (F.col("whole") + extra).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*docs.columns, "size", "source_size", "target", "copies", "taken"))
