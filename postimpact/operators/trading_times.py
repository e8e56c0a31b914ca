"""Jobs that follow bars over successive trading times: missing bars, and moves around posts.

Both number the bar times of the whole market once.  That table has one row per distinct bar time,
however many instruments and posts there are, so bars and posts are joined to it and never to
each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postimpact import config
from postimpact.functions.sizing import broadcast_if_small
from postimpact.operators.dataset import TOPIC_ENTRIES_CTE
from postimpact.operators.market import MATCHED_POSTS_CTE, SEGMENT_SECONDS, attach_market_impact, bar_returns_detail
from postimpact.operators.topics import topic_entries
from postimpact.session import written


def with_totals(times: DataFrame, *columns: str) -> DataFrame:
    """Adds ``<column>_so_far``: each column summed over all rows up to this row's bar_ts.

    The sums run within time segments; only one row per segment enters the window over all.
    """
    rows = times.withColumn("seg", F.floor(F.unix_seconds("bar_ts") / F.lit(SEGMENT_SECONDS)))
    upto = Window.partitionBy("seg").orderBy("bar_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("seg").agg(*(F.sum(c).alias(c) for c in columns))
               .select("seg", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns)))
    return (rows.join(F.broadcast(carried), "seg")
            .select(*times.columns, *((F.col(f"{c}_before") + F.sum(c).over(upto)).alias(f"{c}_so_far") for c in columns)))


def _previous_times(bars: DataFrame) -> DataFrame:
    """symbol, bar_ts and prev_ts, the time of the symbol's bar before it."""
    return bar_returns_detail(bars.select("symbol", "bar_ts", F.lit(None).cast("double").alias("close"))).select("symbol", "bar_ts", "prev_ts")


def price_bar_gaps(bars: DataFrame, posts: DataFrame) -> DataFrame:
    """symbol, gap_start, gap_end, missing_bars, posts: runs of trading times without a bar of the symbol.

    A trading time is one at which more than half of all symbols have a bar.  A symbol is expected
    at all of them from its first to its last bar, unless it has bars at fewer than half of those.
    ``posts`` (post_id, ts) count where their first trading time at or after ts lies in the gap.

    Gaps show as jumps between a symbol's successive bars in the numbering of trading times, so
    the expected bars are never listed.
    """
    bars = written(bars.select("symbol", "bar_ts").distinct(), "bar-times")
    symbols = bars.select("symbol").distinct().count()
    times = written(bars.groupBy("bar_ts").agg((F.count("*") * 2 > symbols).cast("int").alias("open")), "times")
    market = times.where("open = 1").select(F.lit("").alias("symbol"), "bar_ts")
    opened = written(_previous_times(market).withColumn("ret", F.lit(0.0)), "trading-times")
    span = opened.agg(F.min("bar_ts").alias("first"), F.max(F.unix_micros("bar_ts") - F.unix_micros("prev_ts")).alias("longest")).first()
    # Posts from before the first trading time wait for it as well.
    waiting = posts.select("post_id", F.greatest("ts", F.lit(span["first"]).cast("timestamp")).alias("ts"))
    found = (attach_market_impact(waiting, opened, symbol=None, tolerance_hours=(span["longest"] or 0) // 3_600_000_000 + 1)
             .groupBy("bar_ts").agg(F.count("*").alias("posts")))
    times = written(with_totals(times.join(found, "bar_ts", "left").fillna(0, ["posts"]), "open", "posts"), "numbered-times")

    placed = bars.join(broadcast_if_small(times), "bar_ts")
    expected = (placed.groupBy("symbol")
                .agg(F.min("bar_ts").alias("first_bar"), F.max("bar_ts").alias("last_bar"), F.sum("open").alias("present"),
                     (F.max("open_so_far") - F.min(F.col("open_so_far") - F.col("open"))).alias("due"))
                .where("present * 2 >= due"))
    # Bars at other hours end no gap, but the first and the last bar bound what is expected.
    steps = _previous_times(placed.join(broadcast_if_small(expected), "symbol").where("open = 1 or bar_ts in (first_bar, last_bar)"))
    before = times.select(F.col("bar_ts").alias("prev_ts"), (F.col("open_so_far") + 1).alias("from"))
    after = times.select("bar_ts", (F.col("open_so_far") - F.col("open")).alias("to"))
    gaps = (steps.join(broadcast_if_small(before), "prev_ts").join(broadcast_if_small(after), "bar_ts")
            .where(F.col("from") <= F.col("to")).select("symbol", "from", "to"))
    ends = times.where("open = 1")
    starts = ends.select(F.col("open_so_far").alias("from"), F.col("bar_ts").alias("gap_start"),
                         (F.col("posts_so_far") - F.col("posts")).alias("posts_before"))
    stops = ends.select(F.col("open_so_far").alias("to"), F.col("bar_ts").alias("gap_end"), "posts_so_far")
    return (gaps.join(broadcast_if_small(starts), "from").join(broadcast_if_small(stops), "to")
            .select("symbol", "gap_start", "gap_end", (F.col("to") - F.col("from") + 1).alias("missing_bars"),
                    (F.col("posts_so_far") - F.col("posts_before")).alias("posts")))


def abnormal_moves(returns: DataFrame, index: str = config.MAIN_SYMBOL, bars: int = config.EVENT_BARS) -> DataFrame:
    """symbol, bar_ts, before, at_bar, after: moves of every other symbol that the index does not explain.

    ``returns`` comes from ``bar_returns_detail``.  At each bar of the index a symbol's price is that
    of its latest bar; its move since the index's previous bar is fitted to the index's return by
    least squares, and what the fit leaves is abnormal.  before and after are sums over ``bars``
    bars; rows in which one of these is missing are left out, as are symbols without two
    different returns to fit.  A symbol has at most one row per bar of the index, which bounds
    the windows.
    """
    is_index = F.col("symbol") == index
    times = written(with_totals(
        returns.groupBy("bar_ts").agg(F.max(is_index.cast("int")).alias("index_bar"), F.max(F.when(is_index, F.col("ret"))).alias("ret")),
        "index_bar"), "index-times")
    last = times.agg(F.coalesce(F.max("index_bar_so_far"), F.lit(0))).first()[0]
    seats = times.select("bar_ts", (F.col("index_bar_so_far") + 1 - F.col("index_bar")).alias("seat"))
    by_symbol = Window.partitionBy("symbol").orderBy("seat")
    prices = (returns.where(~is_index).join(broadcast_if_small(seats), "bar_ts").where(F.col("seat") <= last)
              .groupBy("symbol", "seat").agg(F.max_by("close_filled", "bar_ts").alias("price"))
              .withColumn("until", F.coalesce(F.lead("seat").over(by_symbol), F.lit(last + 1)) - 1)
              .select("symbol", "price", F.explode(F.sequence("seat", "until")).alias("seat")))
    index_bars = times.where("index_bar = 1").select(F.col("index_bar_so_far").alias("seat"), "bar_ts", "ret")
    move = (F.try_divide(F.col("price"), F.lag("price").over(by_symbol)) - 1) * 100
    moves = prices.join(broadcast_if_small(index_bars), "seat").withColumn("move", move)
    both = F.col("move").isNotNull() & F.col("ret").isNotNull()
    whole = Window.partitionBy("symbol")
    x, y = F.when(both, F.col("ret")), F.when(both, F.col("move"))
    moves = (moves.withColumn("x", x - F.avg(x).over(whole)).withColumn("y", y - F.avg(y).over(whole))
             .withColumn("varied", F.min(x).over(whole) < F.max(x).over(whole)).where("varied"))
    slope = F.try_divide(F.sum(F.col("x") * F.col("y")).over(whole), F.sum(F.col("x") * F.col("x")).over(whole))
    rest = moves.withColumn("at_bar", F.col("y") - slope * F.col("x"))
    sides = {"before": by_symbol.rowsBetween(-bars, -1), "after": by_symbol.rowsBetween(1, bars)}
    for name, side in sides.items():
        rest = rest.withColumn(name, F.when(F.count("at_bar").over(side) == bars, F.sum("at_bar").over(side)))
    return rest.select("symbol", "bar_ts", "before", "at_bar", "after").dropna()


def event_study(matched: DataFrame, moves: DataFrame) -> DataFrame:
    """topic, symbol, posts, before, at_bar, after: mean abnormal moves around the posts on each topic.

    ``matched`` has topics and bar_ts of each post, ``moves`` comes from ``abnormal_moves``.  Posts are
    counted per topic and bar first, so they are never multiplied by the symbols.
    """
    counts = (matched.select("bar_ts", F.explode(topic_entries()).alias("topic"))
              .groupBy("topic", "bar_ts").agg(F.count("*").alias("n")))
    n = F.sum("n")
    return (moves.join(broadcast_if_small(written(counts, "topic-bars")), "bar_ts").groupBy("topic", "symbol")
            .agg(n.alias("posts"), *((F.sum(F.col("n") * F.col(c)) / n).alias(c) for c in ("before", "at_bar", "after"))))


# Reference SQL (DuckDB): lists every expected bar of every symbol.
PRICE_BAR_GAPS_SQL = f"""WITH {MATCHED_POSTS_CTE},
times AS (
  SELECT bar_ts, row_number() OVER (ORDER BY bar_ts) AS k FROM bar_rows GROUP BY bar_ts
  HAVING count(*) * 2 > (SELECT count(DISTINCT symbol) FROM bar_rows)
),
lives AS (SELECT symbol, min(bar_ts) AS lo, max(bar_ts) AS hi FROM bar_rows GROUP BY symbol),
due AS (
  SELECT l.symbol, t.bar_ts, t.k, b.symbol IS NOT NULL AS present
  FROM lives l JOIN times t ON t.bar_ts BETWEEN l.lo AND l.hi
  LEFT JOIN bar_rows b ON b.symbol = l.symbol AND b.bar_ts = t.bar_ts
),
regular AS (SELECT symbol FROM due GROUP BY symbol HAVING count(*) FILTER (WHERE present) * 2 >= count(*)),
runs AS (
  SELECT symbol, bar_ts, k - row_number() OVER (PARTITION BY symbol ORDER BY k) AS run
  FROM due WHERE NOT present AND symbol IN (SELECT symbol FROM regular)
),
waits AS (SELECT t.bar_ts, count(*) AS posts FROM clean_posts c ASOF JOIN times t ON c.ts <= t.bar_ts GROUP BY t.bar_ts)
SELECT symbol, min(r.bar_ts) AS gap_start, max(r.bar_ts) AS gap_end, count(*) AS missing_bars,
  CAST(coalesce(sum(posts), 0) AS BIGINT) AS posts
FROM runs r LEFT JOIN waits w ON w.bar_ts = r.bar_ts GROUP BY symbol, run"""

# Reference SQL (DuckDB): pairs every post with every symbol.
EVENT_STUDY_SQL = f"""WITH {TOPIC_ENTRIES_CTE},
index_bars_in_order AS (SELECT bar_ts, ret FROM bar_returns WHERE symbol = '{config.MAIN_SYMBOL}'),
prices AS (
  SELECT i.symbol, i.bar_ts, i.ret, r.close_filled AS price
  FROM (SELECT s.symbol, b.bar_ts, b.ret FROM index_bars_in_order b,
          (SELECT DISTINCT symbol FROM bar_returns WHERE symbol <> '{config.MAIN_SYMBOL}') s) i
  ASOF LEFT JOIN bar_returns r ON r.symbol = i.symbol AND i.bar_ts >= r.bar_ts
),
moves AS (
  SELECT *, (price / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY bar_ts), 0) - 1) * 100 AS move FROM prices
),
fits AS (
  SELECT symbol, regr_slope(move, ret) AS b, regr_intercept(move, ret) AS a FROM moves
  WHERE move IS NOT NULL AND ret IS NOT NULL GROUP BY symbol HAVING count(DISTINCT ret) > 1
),
rest AS (SELECT symbol, bar_ts, move - (a + b * ret) AS x FROM moves JOIN fits USING (symbol)),
sides AS (
  SELECT symbol, bar_ts, x, sum(x) OVER p AS before, count(x) OVER p AS n_before, sum(x) OVER f AS after, count(x) OVER f AS n_after
  FROM rest WINDOW p AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN {config.EVENT_BARS} PRECEDING AND 1 PRECEDING),
                   f AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 1 FOLLOWING AND {config.EVENT_BARS} FOLLOWING)
)
SELECT e.topic, s.symbol, count(*) AS posts, avg(s.before) AS before, avg(s.x) AS at_bar, avg(s.after) AS after
FROM entries e JOIN matched_posts m USING (post_id) JOIN sides s ON s.bar_ts = m.bar_ts
WHERE x IS NOT NULL AND n_before = {config.EVENT_BARS} AND n_after = {config.EVENT_BARS} GROUP BY e.topic, s.symbol"""
