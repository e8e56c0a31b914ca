"""Corrected bar closes, carried into a dataset table by rewriting only the days they reach.

A close that was missing changes the returns of its own bar and of later ones, until the next
bar with a close of its own.  Only posts matched to a bar with a changed return get another
impact, enter the dataset or leave it, and only their days' parts of the table are written again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact import config
from postimpact.functions.time import utc_date
from postimpact.operators.cleaning import clean_posts
from postimpact.operators.dataset import DATASET_COLUMNS, tagged_posts
from postimpact.operators.market import attach_market_impact, bar_returns_detail, changed_bars
from postimpact.session import written
from postimpact.sources.tables import missing_to_null

DAY = "day"


def write_daily(dataset: DataFrame, table: str) -> None:
    """Write the dataset with one part per UTC day of posting."""
    (dataset.select(*DATASET_COLUMNS, utc_date("ts").alias(DAY)).write.partitionBy(DAY)
     .mode("overwrite").parquet(table))


def with_closes(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """symbol, bar_ts, old_close, close: bars with the closes that ``corrections`` holds (symbol, bar_ts, close).

    A missing corrected close changes nothing; of several for one bar the largest counts.
    """
    fixes = corrections.groupBy("symbol", "bar_ts").agg(F.max(missing_to_null("close")).alias("new_close"))
    old = missing_to_null("close")
    return (bars.join(fixes, ["symbol", "bar_ts"], "left")
            .select("symbol", "bar_ts", old.alias("old_close"), F.coalesce("new_close", old).alias("close")))


def apply_corrections(table: str, posts: DataFrame, bars: DataFrame, corrections: DataFrame, lexicon: DataFrame,
                      corrected_path: str, symbol: str = config.MAIN_SYMBOL, start: _dt.datetime = config.START,
                      tolerance_hours: float = config.TOLERANCE_HOURS) -> DataFrame:
    """Bring the daily dataset ``table`` up to date; return the posts whose impact changed.

    ``bars`` are the bars that the table was built from, with earlier corrections in place.
    Returns post_id, bar_ts, old_impact and new_impact, null where the post is not in the
    dataset.  Bars with another close are written to ``corrected_path`` (symbol, bar_ts,
    old_close, new_close), last, so that a run that was cut off can be repeated whole.
    """
    spark = posts.sparkSession
    known = written(with_closes(bars.where(F.col("symbol") == symbol), corrections), "bars")
    old = bar_returns_detail(known.select("symbol", "bar_ts", F.col("old_close").alias("close")))
    reached = written(changed_bars(old, bar_returns_detail(known)), "changed-bars")
    # Rows of the table count as they are, also those that an earlier, unfinished run has brought up to date.
    owned = reached.withColumn("ret", F.coalesce("old_ret", "ret", F.lit(0.0)))

    def matched(rows: DataFrame, returns: DataFrame) -> DataFrame:
        return attach_market_impact(rows, returns, symbol, tolerance_hours)

    dataset = spark.read.parquet(table)
    fresh = written(tagged_posts(matched(clean_posts(posts, start), reached), lexicon).select(*DATASET_COLUMNS, "bar_ts"), "fresh")
    stale = matched(dataset.select("post_id", "ts", F.col("impact").alias("stored")), owned)
    changes = written(
        stale.select("post_id", "ts", "bar_ts", F.col("stored").alias("old_impact"))
        .join(fresh.select("post_id", F.col("ts").alias("new_ts"), F.col("bar_ts").alias("new_bar_ts"),
                           F.col("impact").alias("new_impact")), "post_id", "full")
        .where(~F.col("old_impact").eqNullSafe(F.col("new_impact")))
        .select("post_id", F.coalesce("bar_ts", "new_bar_ts").alias("bar_ts"), "old_impact", "new_impact",
                utc_date(F.coalesce("ts", "new_ts")).alias(DAY)), "changes")
    days = [r[DAY] for r in changes.select(DAY).distinct().collect()]
    if days:
        kept = dataset.where(F.col(DAY).isin(days)).join(changes.select("post_id"), "post_id", "left_anti")
        parts = written(kept.select(*DATASET_COLUMNS, DAY).unionByName(
            fresh.join(changes.select("post_id"), "post_id", "left_semi")
            .select(*DATASET_COLUMNS, utc_date("ts").alias(DAY))), "parts")
        (parts.write.partitionBy(DAY).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table))
        # A day that has lost all its posts has no part to replace the old one with.
        for day in set(days) - {r[DAY] for r in parts.select(DAY).distinct().collect()}:
            parts.limit(0).drop(DAY).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{DAY}={day}")
    (known.where(~F.col("old_close").eqNullSafe(F.col("close")))
     .select("symbol", "bar_ts", "old_close", F.col("close").alias("new_close")).write.mode("overwrite").parquet(corrected_path))
    return changes.drop(DAY)
