"""Remove passages that repeat across documents, by content-defined chunks and neighbouring lines.

A text is cut after each line where a rolling hash over the last two lines falls on a chosen
value.  The cuts depend on the lines around them only, so a passage copied into another text
is cut in the same places wherever it begins, and its inner chunks are found whole.  What lies
between its edges and the first and last cut is found by every two neighbouring lines, and by
every line of more than 50 words.  Matches that continue each other form one passage, which is
compared with the earlier occurrence, byte by byte, before it goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.session import written

# Lines that hold more than white space; blank ones are not compared.
SOLID = r"filter(split(coalesce(text, ''), '\n', -1), x -> x rlike '[^\\s]')"
LONG_LINE = r"^\\s*+(?:[^\\s]++\\s++){50}[^\\s]"


def seed_column(mean_lines: int) -> F.Column:
    """Stretches of a text by which copies are found: first line ``at``, ``n`` lines and their ``mark``."""
    # A transform over an array of one element names a step's result, so it is worked out once.
    return F.expr(f"""
        flatten(transform(array({SOLID}), solid ->
        flatten(transform(array(transform(solid, x -> xxhash64(x))), marks ->
        flatten(transform(array(filter(transform(marks, (m, i) -> i + 1), i -> i = size(marks) or
                pmod(xxhash64(marks[i - 1], if(i > 1, marks[i - 2], 0L)), {mean_lines}) = 0)), ends ->
            transform(concat(
                filter(transform(ends, (e, k) -> struct(if(k = 0, 0, ends[k - 1]) as at,
                                                        e - if(k = 0, 0, ends[k - 1]) as n)), c -> c.n > 2),
                transform(slice(marks, 2, size(marks)), (m, i) -> struct(i as at, 2 as n)),
                filter(transform(solid, (x, i) -> struct(i as at, if(x rlike '{LONG_LINE}', 1, 0) as n)), c -> c.n = 1)),
            s -> struct(s.at as at, s.n as n, xxhash64(slice(marks, s.at + 1, s.n)) as mark))))))))""")


def copied_runs(docs: DataFrame, mean_lines: int) -> DataFrame:
    """Runs of ``n`` lines from ``at`` in text ``row_key`` that stand earlier, from ``from_at`` in ``from_key``."""
    seeds = written(docs.select("doc_id", "row_key", F.explode(seed_column(mean_lines)).alias("s"))
                    .select("doc_id", "row_key", "s.*"), "seeds")
    place = F.struct("doc_id", "row_key", "at")
    repeated = (seeds.groupBy("mark").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first <> last").selectExpr("mark", "first.row_key as from_key", "first.at as from_at"))
    # A stretch that overlaps its own first occurrence is part of it, not a copy.
    lines = (seeds.join(repeated, "mark").where("row_key <> from_key or at >= from_at + n")
             .select("row_key", "n", "from_key", "at", "from_at", F.explode(F.expr("sequence(0, n - 1)")).alias("i"))
             .groupBy("row_key", (F.col("at") + F.col("i")).alias("at"))
             .agg(F.max(F.struct("n", "from_key", (F.col("from_at") + F.col("i")).alias("from_at"))).alias("best"))
             .selectExpr("row_key", "at", "best.from_key", "best.from_at - at as shift"))
    order = F.row_number().over(Window.partitionBy("row_key", "from_key", "shift").orderBy("at"))
    return written(lines.withColumn("run", F.col("at") - order).groupBy("row_key", "from_key", "shift", "run")
                   .agg(F.min("at").alias("at"), F.count("*").cast("int").alias("n"))
                   .selectExpr("row_key", "at", "n", "from_key", "at + shift as from_at"), "runs")


def dedup_lines(docs: DataFrame, mean_lines: int = 3) -> DataFrame:
    """``docs`` without repeated passages, with ``n_lines`` and ``n_removed`` (lines) added.

    A passage is two lines or more, or one line of more than 50 words.  The first occurrence
    stays: the one in the smallest document id, then the earliest; so each removed line is
    still in an earlier place.  Blank lines are not compared, and go with the line before them.
    ``n_chars`` is counted anew where it exists.  A null text stays null; a text of which all
    goes becomes empty.  Rows that repeat an id and text count as one document and keep the
    same lines.
    """
    docs = docs.drop("n_lines", "n_removed")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    runs = copied_runs(keyed, mean_lines)
    wanted = (runs.groupBy(F.col("from_key").alias("row_key"))
              .agg(F.collect_set(F.struct("from_at", "n")).alias("wanted")))
    sources = keyed.join(broadcast_if_small(runs.select(F.col("from_key").alias("row_key")).distinct()), "row_key", "left_semi")
    passages = (sources.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["row_key"])
                .select(F.col("row_key").alias("from_key"), F.explode(F.expr(
                    f"flatten(transform(array({SOLID}), solid -> transform(wanted, w -> struct("
                    "w.from_at as from_at, w.n as n, array_join(slice(solid, w.from_at + 1, w.n), '\n') as passage))))"))
                    .alias("p")).select("from_key", "p.*"))
    copies = (runs.join(passages, ["from_key", "from_at", "n"])
              .groupBy("row_key").agg(F.collect_list(F.struct("at", "n", "passage")).alias("copies")))
    touched = broadcast_if_small(runs.select("row_key").distinct())
    gone = F.expr(f"""
        flatten(transform(array(split(text, '\n', -1)), lines ->
        flatten(transform(array(filter(transform(lines, (x, i) -> i), i -> lines[i] rlike '[^\\\\s]')), places ->
        flatten(transform(filter(copies, c -> c.passage =
                array_join(transform(slice(places, c.at + 1, c.n), i -> lines[i]), '\n')), c ->
            sequence(places[c.at], if(c.at + c.n < size(places), places[c.at + c.n], size(lines)) - 1)))))))""")
    left = F.expr("array_join(transform(array(split(text, '\n', -1)), lines -> array_join(transform("
                  "array_except(transform(lines, (x, i) -> i), gone), i -> lines[i]), '\n')), '')")
    cut = (keyed.join(touched, "row_key", "left_semi").join(copies, "row_key")
           .withColumn("gone", gone).withColumn("left", left))
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).alias("n_lines")
    columns = [F.col("left").alias(n) if n.lower() == "text" else
               F.char_length("left").cast(docs.schema[n].dataType).alias(n) if n.lower() == "n_chars" else F.col(n)
               for n in docs.columns]
    whole = [F.char_length("text").cast(docs.schema[n].dataType).alias(n) if n.lower() == "n_chars" else F.col(n)
             for n in docs.columns]
    return (keyed.join(touched, "row_key", "left_anti").select(*whole, lines, F.lit(0).alias("n_removed"))
            .unionByName(cut.select(*columns, lines, F.size("gone").alias("n_removed"))))
