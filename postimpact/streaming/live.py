"""Live matching: posts and price bars arrive as streams, and each post waits for the bar that measures it.

One query reads both streams, so one checkpoint holds the progress of both.  Each micro-batch
stores its posts and bars, finds the bars whose previous bar or return it changed, and decides
again every post in their time range, as well as the new posts.  Usually those are the posts
since the last bar; a bar that arrives late also moves the posts that an earlier batch had
matched past it.  So the result depends on what arrived, not on when.

Decisions are kept per batch and the last one counts.  A batch that runs again after a failure
replaces its own folders, and a post that is delivered twice gets the same decision twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postimpact import config
from postimpact.operators.cleaning import clean_rows
from postimpact.operators.market import bar_returns_detail, changed_bars, impact_status
from postimpact.sources import tables as tb
from postimpact.streaming.sinks import BATCH_COL, read_keyed_table

STATUS_COLUMNS = ["post_id", "ts", "status", "bar_ts", "impact"]


def read_bar_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Price bars arriving as Parquet files under ``source`` (searched recursively)."""
    reader = spark.readStream.schema(tb.BARS_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def start_impact_tracking(posts: DataFrame, bars: DataFrame, table: str, checkpoint: str,
                          symbol: str = config.MAIN_SYMBOL, start: _dt.datetime = config.START,
                          tolerance_hours: float = config.TOLERANCE_HOURS, available_now: bool = True) -> StreamingQuery:
    """Keep the match of every clean post to the bars of ``symbol`` current in ``table``."""
    clean = clean_rows(posts, start).select("post_id", "ts")
    wanted = bars.where(F.col("symbol") == symbol).select("symbol", "bar_ts", "close")
    events = (clean.select(F.struct("post_id", "ts").alias("post"))
              .unionByName(wanted.select(F.struct("symbol", "bar_ts", "close").alias("bar")), allowMissingColumns=True))

    def sink(batch: DataFrame, batch_id: int) -> None:
        track_batch(batch, batch_id, table, tolerance_hours)

    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def track_batch(batch: DataFrame, batch_id: int, table: str, tolerance_hours: float) -> None:
    """Store the arrivals of one micro-batch and write the decisions that they make or change."""
    spark, folder = batch.sparkSession, f"{BATCH_COL}={batch_id}"
    batch.persist()
    for name in ("post", "bar"):
        batch.where(F.col(name).isNotNull()).select(f"{name}.*").distinct().write.mode("overwrite").parquet(f"{table}/{name}s/{folder}")
    batch.unpersist()
    bars = read_keyed_table(spark, f"{table}/bars")
    returns = bar_returns_detail(bars).persist()
    changed = changed_bars(bar_returns_detail(bars.where(F.col(BATCH_COL) < batch_id)), returns)
    span = changed.agg(F.min(F.coalesce(F.unix_micros("prev_ts"), F.lit(-1 << 62))).alias("lo"),
                       F.max(F.unix_micros("bar_ts")).alias("hi")).first()
    due = F.col(BATCH_COL) == batch_id
    if span["hi"] is not None:
        # Bounds on the column itself let the scan skip files of other times.
        reached = F.col("ts") <= F.timestamp_micros(F.lit(span["hi"]))
        if span["lo"] > -1 << 62:
            reached = reached & (F.col("ts") > F.timestamp_micros(F.lit(span["lo"])))
        due = due | reached
    posts = read_keyed_table(spark, f"{table}/posts").where(due).select("post_id", "ts").distinct()
    impact_status(posts, returns, tolerance_hours).select(*STATUS_COLUMNS).write.mode("overwrite").parquet(f"{table}/decisions/{folder}")
    returns.unpersist()


def tracked_impact(spark: SparkSession, table: str) -> DataFrame:
    """post_id, ts, status, bar_ts, impact: the last decision on every post."""
    decisions = spark.read.parquet(f"{table}/decisions")
    last = F.max_by(F.struct(*STATUS_COLUMNS), F.col(BATCH_COL)).alias("last")
    return decisions.groupBy("post_id").agg(last).select("last.*")
