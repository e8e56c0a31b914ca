"""Removing deleted posts from stored tables for good, and keeping them out.

Stored tables are cut into parts by a hash of post_id, so a deletion reads and rewrites only the
parts that its posts can be in.  Deleted ids are kept in a ledger; ``accepted`` checks every later
delivery against it.  The ledger is written first and the tables are changed part by part, so a run
that was cut off can be repeated whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.session import written
from postimpact.streaming.sinks import read_keyed_table

PART = "part"
# Parts of a stored table; a deletion of few posts rewrites about as many parts as it has posts.
PARTS = 32
REMOVED = "stored_table string, post_id long, rows long"


def _part(parts: int):
    return F.pmod(F.xxhash64("post_id"), F.lit(parts)).cast("int")


def add_rows(rows: DataFrame, table: str, parts: int = PARTS) -> None:
    """Append ``rows`` (with post_id) to a stored table, which is created if need be."""
    (rows.withColumn(PART, _part(parts)).hint("rebalance", PART)
     .write.partitionBy(PART).mode("append").parquet(table))


def stored_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop(PART)


def accepted(rows: DataFrame, ledger: str) -> DataFrame:
    """The delivered ``rows`` whose posts were never deleted."""
    deleted = read_keyed_table(rows.sparkSession, ledger)
    return rows if deleted is None else rows.join(broadcast_if_small(deleted.select("post_id").distinct()), "post_id", "left_anti")


def remove_posts(tables: dict[str, str], deletions: DataFrame, ledger: str, parts: int = PARTS) -> DataFrame:
    """Remove the posts of ``deletions`` (post_id) from every stored table and enter them in the ledger.

    ``tables`` maps names to paths.  Returns stored_table, post_id and rows, the number of rows
    removed there, repeated deliveries included; posts that a table did not hold have no row.
    """
    spark = deletions.sparkSession
    ids = written(deletions.select("post_id").where("post_id is not null").distinct().withColumn(PART, _part(parts)), "deletions")
    accepted(ids.select("post_id"), ledger).write.mode("append").parquet(ledger)
    touched = [r[PART] for r in ids.select(PART).distinct().collect()]
    small = broadcast_if_small(ids.select("post_id"))
    removed = []
    for name, table in tables.items():
        candidates = spark.read.parquet(table).where(F.col(PART).isin(touched))
        gone = written(candidates.join(small, "post_id", "left_semi").groupBy("post_id", PART).agg(F.count("*").alias("rows")), "removed")
        hit = [r[PART] for r in gone.select(PART).distinct().collect()]
        if hit:
            _replace_parts(table, candidates.where(F.col(PART).isin(hit)).join(small, "post_id", "left_anti"), hit, gone)
        removed.append(gone.select(F.lit(name).alias("stored_table"), "post_id", "rows"))
    return reduce(DataFrame.unionByName, removed, spark.createDataFrame([], REMOVED))


def _replace_parts(table: str, kept: DataFrame, parts: list[int], removed: DataFrame) -> None:
    """Put ``kept`` in the place of the named parts of the table, which lose the ``removed`` rows (part, rows).

    The rows lie in their parts already, so each is written once and none is shuffled.  Spark moves the
    new parts into place when all of them are written, so they may come from the table itself.
    """
    spark = kept.sparkSession
    stored = spark.read.parquet(table)
    held = {r[PART]: r["count"] for r in stored.where(F.col(PART).isin(parts)).groupBy(PART).count().collect()}
    lost = {r[PART]: r["n"] for r in removed.groupBy(PART).agg(F.sum("rows").alias("n")).collect()}
    kept.select(*stored.columns).write.partitionBy(PART).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
    # A part that has lost all its rows has nothing to replace the old one with.
    for part in (p for p in parts if lost[p] == held[p]):
        spark.createDataFrame([], stored.drop(PART).schema).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{PART}={part}")
