"""What posts and calls are worth: moves of bars with posts against bars without, and calls held as trades."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact import config
from postimpact.functions.sizing import broadcast_if_small
from postimpact.operators.evaluation import DECIDE_DIRECTION_SQL
from postimpact.operators.market import MATCHED_POSTS_CTE, next_bar_returns


def author_effect_test(matched: DataFrame, returns: DataFrame, start: _dt.datetime = config.START) -> DataFrame:
    """Per author: does the index move more in bars after their posts than in the other bars?

    ``matched`` has author, bar_ts and impact of each matched post, ``returns`` bar_ts and ret of
    the same symbol.  Returns author, posted_bars, quiet_bars, posted_move, quiet_move (means of
    |ret|) and Welch's t, null when a group has fewer than two bars or no spread.

    Only the bars with posts are counted per author.  The quiet ones are all bars less those, by
    their sums, so authors and bars are never paired.  Sums are taken around the mean of all bars,
    which keeps the digits of their difference.
    """
    bars = (returns.where(F.col("ret").isNotNull() & (F.unix_micros("bar_ts") >= int(start.timestamp() * 1_000_000)))
            .select(F.abs("ret").alias("move")))
    mean = bars.agg(F.coalesce(F.avg("move"), F.lit(0.0))).first()[0]

    def sums(move: str) -> list:
        off = F.col(move) - F.lit(mean)
        return [F.count("*").alias("n"), F.sum(off).alias("s"), F.sum(off * off).alias("q")]

    whole = bars.agg(*sums("move")).first()
    posted = (matched.select("author", "bar_ts", F.abs("impact").alias("move")).distinct()
              .groupBy("author").agg(*sums("move")))
    quiet = [F.lit(whole[c] or 0) - F.col(c) for c in ("n", "s", "q")]

    def spread(n, s, q):
        return F.greatest(F.try_divide(q - F.try_divide(s * s, n), n - 1), F.lit(0.0))

    groups = posted.select("author", "n", "s", "q", *(c.alias(f"quiet_{k}") for c, k in zip(quiet, "nsq")))
    error = F.sqrt(spread(F.col("n"), F.col("s"), F.col("q")) / F.col("n")
                   + F.try_divide(spread(*(F.col(f"quiet_{k}") for k in "nsq")), F.col("quiet_n")))
    move, quiet_move = (F.try_divide(F.col(s), F.col(n)) + F.lit(mean) for s, n in (("s", "n"), ("quiet_s", "quiet_n")))
    return groups.select("author", F.col("n").alias("posted_bars"), F.col("quiet_n").alias("quiet_bars"),
                         move.alias("posted_move"), quiet_move.alias("quiet_move"),
                         F.when((F.col("n") > 1) & (F.col("quiet_n") > 1), F.try_divide(move - quiet_move, error)).alias("t"))


def backtest_calls(calls: DataFrame, matched: DataFrame, returns: DataFrame) -> DataFrame:
    """Per model: its calls as trades on the next bar, against holding the index over the same bars.

    ``calls`` has model, post_id and call; ``matched`` post_id and bar_ts; ``returns`` comes from
    ``bar_returns_detail`` for the same symbol.  All calls on one bar make one decision: buy when
    'bullish' outnumbers 'bearish', sell when it is outnumbered, else nothing.  The trade runs from
    that bar's close to the next one's.  Returns model, bars, trades, hits, mean_return, hold_return.
    """
    side = F.when(F.col("call") == "bullish", 1).when(F.col("call") == "bearish", -1).otherwise(0)
    decisions = (calls.join(matched.select("post_id", "bar_ts"), "post_id")
                 .groupBy("model", "bar_ts").agg(F.signum(F.sum(side)).alias("side")))
    following = next_bar_returns(returns).select("bar_ts", "next_ret")
    trades = decisions.join(broadcast_if_small(following), "bar_ts", "left")
    traded = (F.col("side") != 0) & F.col("next_ret").isNotNull()
    gain = F.when(traded, F.col("side") * F.col("next_ret"))
    results = trades.groupBy("model").agg(
        F.count("*").alias("bars"), F.count(gain).alias("trades"), F.count_if(gain > 0).alias("hits"),
        F.avg(gain).alias("mean_return"), F.avg(F.when(traded, F.col("next_ret"))).alias("hold_return"))
    none = F.lit(0).cast("long")
    return (calls.select("model").distinct().join(results, "model", "left")
            .select("model", *(F.coalesce(c, none).alias(c) for c in ("bars", "trades", "hits")), "mean_return", "hold_return"))


# Reference SQL (DuckDB): every author is paired with every bar here.
AUTHOR_EFFECT_TEST_SQL = f"""WITH {MATCHED_POSTS_CTE},
moves AS (SELECT bar_ts, abs(ret) AS move FROM bar_returns
          WHERE symbol = '{config.MAIN_SYMBOL}' AND bar_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ret IS NOT NULL),
posted AS (SELECT DISTINCT author, bar_ts, true AS posted FROM matched_posts),
pairs AS (
  SELECT a.author, move, coalesce(posted, false) AS posted
  FROM (SELECT DISTINCT author FROM posted) a CROSS JOIN moves LEFT JOIN posted USING (author, bar_ts)
),
groups AS (
  SELECT author, count(*) FILTER (WHERE posted) AS posted_bars, count(*) FILTER (WHERE NOT posted) AS quiet_bars,
    avg(move) FILTER (WHERE posted) AS posted_move, avg(move) FILTER (WHERE NOT posted) AS quiet_move,
    var_samp(move) FILTER (WHERE posted) AS vp, var_samp(move) FILTER (WHERE NOT posted) AS vq
  FROM pairs GROUP BY author
)
SELECT author, posted_bars, quiet_bars, posted_move, quiet_move,
  CASE WHEN posted_bars > 1 AND quiet_bars > 1
       THEN (posted_move - quiet_move) / nullif(sqrt(vp / posted_bars + vq / quiet_bars), 0) END AS t
FROM groups"""

BACKTEST_CALLS_SQL = f"""WITH {MATCHED_POSTS_CTE},
following AS (
  SELECT bar_ts, lead(ret) OVER (ORDER BY bar_ts) AS next_ret FROM bar_returns WHERE symbol = '{config.MAIN_SYMBOL}'
),
calls AS ({DECIDE_DIRECTION_SQL}),
decisions AS (
  SELECT model, bar_ts, sign(count(*) FILTER (WHERE call = 'bullish') - count(*) FILTER (WHERE call = 'bearish')) AS side
  FROM calls JOIN matched_posts USING (post_id) GROUP BY model, bar_ts
),
trades AS (SELECT *, CASE WHEN side <> 0 AND next_ret IS NOT NULL THEN side * next_ret END AS gain
           FROM decisions LEFT JOIN following USING (bar_ts))
SELECT m.model, count(t.bar_ts) AS bars, count(gain) AS trades, count(*) FILTER (WHERE gain > 0) AS hits,
  avg(gain) AS mean_return, avg(next_ret) FILTER (WHERE gain IS NOT NULL) AS hold_return
FROM (SELECT DISTINCT model FROM model_outputs) m LEFT JOIN trades t USING (model) GROUP BY m.model"""
