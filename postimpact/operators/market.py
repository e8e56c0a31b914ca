"""Bar returns, the forward as-of join of posts to bars, market context and bar checks.

Bar returns are a running computation per symbol.  Instead of one window over a whole
symbol (one task per symbol, however many bars it has), bars are cut into time
segments: windows run per (symbol, segment), and a small per-segment summary carries
the last close and bar time across segment borders.  A symbol with a third of all bars
is then spread over as many tasks as it has segments.

The as-of join gives each post the first bar at or after its time.  Each bar owns the
interval (previous bar, bar], clipped to the tolerance; intervals are disjoint, so a
post matches at most one bar per symbol and nothing needs ranking.  Intervals are
exploded into the fixed-width time buckets they touch, which turns the join into an
equi-join on (bucket) plus range predicates.  Posts are never exploded and never enter
a window.  The bar side is broadcast when its size is proven small, else both sides
shuffle on the bucket and adaptive execution splits hot buckets.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postimpact import config
from postimpact.operators.cleaning import CLEAN_POSTS_CTE as _CLEAN_POSTS_CTE
from postimpact.functions.sizing import broadcast_if_small
from postimpact.functions.time import utc_day_start
from postimpact.sources.tables import missing_to_null

SEGMENT_SECONDS = 30 * 86_400


def _dedup_bars(bars: DataFrame, segment_seconds: int) -> DataFrame:
    seg = F.floor(F.unix_seconds("bar_ts") / F.lit(segment_seconds))
    return (bars.select("symbol", "bar_ts", missing_to_null("close").alias("close"))
            .withColumn("seg", seg)
            .repartition("symbol", "seg")
            .groupBy("symbol", "seg", "bar_ts")
            .agg(F.max("close").alias("close")))


def bar_returns_detail(bars: DataFrame, segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """symbol, bar_ts, close, close_filled, prev_ts, ret for every distinct bar.

    close_filled is close, or the last earlier non-missing close of the symbol.
    ret = (close_filled / previous bar's close_filled - 1) * 100, null on the first bar.
    prev_ts is the previous bar's time (null on the first bar).
    """
    b = _dedup_bars(bars, segment_seconds)
    w = Window.partitionBy("symbol", "seg").orderBy("bar_ts")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = (b.withColumn("local_fill", F.last("close", ignorenulls=True).over(running))
         .withColumn("local_prev_fill", F.lag("local_fill").over(w))
         .withColumn("local_prev_ts", F.lag("bar_ts").over(w)))
    summary = (b.groupBy("symbol", "seg")
               .agg(F.max_by("local_fill", "bar_ts").alias("seg_fill"),
                    F.max("bar_ts").alias("seg_last_ts")))
    ws = Window.partitionBy("symbol").orderBy("seg")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "symbol", "seg",
        F.last("seg_fill", ignorenulls=True).over(before).alias("carry_fill"),
        F.lag("seg_last_ts").over(ws).alias("carry_ts"))
    b = b.join(broadcast_if_small(carry), ["symbol", "seg"], "left")
    close_filled = F.coalesce("local_fill", "carry_fill")
    prev_fill = F.coalesce("local_prev_fill", "carry_fill")
    ret = (F.try_divide(close_filled, prev_fill) - F.lit(1.0)) * F.lit(100.0)
    return b.select("symbol", "bar_ts", "close", close_filled.alias("close_filled"),
                    F.coalesce("local_prev_ts", "carry_ts").alias("prev_ts"),
                    ret.alias("ret"))


def bar_returns(bars: DataFrame, segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """symbol, bar_ts, close_filled, ret: percent return of every bar."""
    return bar_returns_detail(bars, segment_seconds).select("symbol", "bar_ts", "close_filled", "ret")


def _bucket(ts_micros, bucket_seconds: int):
    return F.floor(ts_micros / F.lit(bucket_seconds * 1_000_000)).cast("long")


def bar_intervals(returns: DataFrame, tolerance_hours: float = config.TOLERANCE_HOURS,
                  bucket_seconds: int = config.BUCKET_SECONDS) -> DataFrame:
    """One row per (bar, bucket) the bar's matching interval touches.

    A post at ``ts`` matches a bar when prev_ts < ts <= bar_ts and bar_ts - ts <= tolerance.
    """
    tol = int(tolerance_hours * 3600 * 1_000_000)
    hi = F.unix_micros("bar_ts")
    lo = F.greatest(F.coalesce(F.unix_micros("prev_ts") + 1, hi - tol), hi - tol)
    return (returns
            .select("symbol", "bar_ts", "prev_ts", "ret",
                    F.explode(F.sequence(_bucket(lo, bucket_seconds),
                                         _bucket(hi, bucket_seconds))).alias("bucket")))


def attach_market_impact(posts: DataFrame, returns: DataFrame, symbol: str | None = config.MAIN_SYMBOL,
                         tolerance_hours: float = config.TOLERANCE_HOURS,
                         bucket_seconds: int = config.BUCKET_SECONDS) -> DataFrame:
    """Posts (post_id, ts, ...) joined to the first bar at or after ts within the tolerance.

    Adds symbol, bar_ts and impact (that bar's return).  With ``symbol`` None every
    symbol is matched and a post gets one row per symbol that has a matching bar.
    Posts without a later bar, with a longer gap, or whose bar has a null return are
    left out.  Such bars go after the intervals are fixed, so their posts do not move on.
    """
    if symbol is not None:
        returns = returns.where(F.col("symbol") == symbol)
    return _first_bars(posts, returns.where(F.col("ret").isNotNull()), tolerance_hours, bucket_seconds, "inner")


def impact_status(posts: DataFrame, returns: DataFrame, tolerance_hours: float = config.TOLERANCE_HOURS,
                  bucket_seconds: int = config.BUCKET_SECONDS) -> DataFrame:
    """Posts (post_id, ts, ...) with the state of their match to the bars of one symbol.

    status is 'waiting' without a bar at or after ts, 'expired' when the first one lies beyond
    the tolerance, 'no_return' when it has no return, else 'matched'; bar_ts and impact are
    filled for 'matched' only.
    """
    last = returns.agg(F.max(F.unix_micros("bar_ts"))).first()[0]
    found = _first_bars(posts, returns, tolerance_hours, bucket_seconds, "left")
    seen = F.lit(last is not None) & (F.unix_micros("ts") <= F.lit(last or 0))
    status = (F.when(F.col("impact").isNotNull(), "matched").when(F.col("bar_ts").isNotNull(), "no_return")
              .when(seen, "expired").otherwise("waiting"))
    return found.select(*posts.columns, status.alias("status"),
                        F.when(F.col("impact").isNotNull(), F.col("bar_ts")).alias("bar_ts"), "impact")


def changed_bars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bars of ``new`` returns whose previous bar or return is not the same in ``old``: those whose posts change."""
    same = ["symbol", "bar_ts", "prev_ts", "ret"]
    before = old.select(*same, F.lit(True).alias("known")).toDF("o_symbol", "o_bar_ts", "o_prev_ts", "o_ret", "known")
    return (new.join(before, (F.col("symbol") == F.col("o_symbol")) & (F.col("bar_ts") == F.col("o_bar_ts")), "left")
            .where(F.col("known").isNull() | ~F.col("prev_ts").eqNullSafe(F.col("o_prev_ts"))
                   | ~F.col("ret").eqNullSafe(F.col("o_ret")))
            .select(*new.columns, F.col("o_ret").alias("old_ret")))


def _first_bars(posts: DataFrame, returns: DataFrame, tolerance_hours: float, bucket_seconds: int, how: str) -> DataFrame:
    tol = int(tolerance_hours * 3600 * 1_000_000)
    intervals = bar_intervals(returns, tolerance_hours, bucket_seconds)
    intervals = broadcast_if_small(intervals).alias("b")
    p = posts.withColumn("bucket", _bucket(F.unix_micros("ts"), bucket_seconds)).alias("p")
    cond = ((F.col("p.bucket") == F.col("b.bucket"))
            & (F.col("p.ts") <= F.col("b.bar_ts"))
            & (F.unix_micros(F.col("p.ts")) >= F.unix_micros(F.col("b.bar_ts")) - F.lit(tol))
            & (F.col("b.prev_ts").isNull() | (F.col("p.ts") > F.col("b.prev_ts"))))
    post_cols = [F.col(f"p.{c}") for c in posts.columns]
    return (p.join(intervals, cond, how)
            .select(*post_cols, F.col("b.symbol").alias("symbol"), F.col("b.bar_ts").alias("bar_ts"),
                    F.col("b.ret").alias("impact")))


def next_bar_returns(returns: DataFrame) -> DataFrame:
    """symbol, bar_ts, next_ret: the return of the bar that follows each bar.

    A bar's successor is the bar whose previous bar it is, so this is an equi-join key
    (prev_ts) rather than a window: no ordering of a whole symbol in one task.
    """
    return (returns.where(F.col("prev_ts").isNotNull())
            .select("symbol", F.col("prev_ts").alias("bar_ts"), F.col("ret").alias("next_ret")))


def context_window(dataset: DataFrame, padding_days: int = config.CONTEXT_PADDING_DAYS):
    """(start, end): midnight UTC of date(min ts - pad) and of date(max ts + pad), in microseconds.

    They are numbers, so the clock of the machine that asks does not matter.  Returns None for an empty dataset.  One aggregate row reaches the driver.
    """
    pad = F.expr(f"INTERVAL {int(padding_days)} DAYS")
    row = dataset.agg(F.unix_micros(utc_day_start(F.min("ts") - pad)).alias("lo"),
                      F.unix_micros(utc_day_start(F.max("ts") + pad)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def market_context(bars: DataFrame, window, symbol: str = config.MAIN_SYMBOL) -> DataFrame:
    """bar_ts, close, ret: the symbol's bars inside ``window``, returns computed in the window.

    The window bounds are literals, so the time filter reaches the Parquet scan.
    """
    if window is None:
        return bars.where(F.lit(False)).select("bar_ts", "close", F.lit(None).cast("double").alias("ret"))
    lo, hi = window
    sel = bars.where((F.col("symbol") == symbol)
                     & (F.col("bar_ts") >= F.timestamp_micros(F.lit(lo))) & (F.col("bar_ts") < F.timestamp_micros(F.lit(hi))))
    return bar_returns_detail(sel).select("bar_ts", "close", "ret")


def market_shocks(context: DataFrame, threshold: float = config.SHOCK_THRESHOLD) -> DataFrame:
    """bar_ts, close, ret, kind: context bars with ret <= -threshold ('drop') or >= threshold ('gain')."""
    kind = F.when(F.col("ret") <= -threshold, "drop").when(F.col("ret") >= threshold, "gain")
    return (context.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("bar_ts", "close", "ret", "kind"))


def shock_counts(context: DataFrame, threshold: float = config.SHOCK_THRESHOLD) -> DataFrame:
    """bars, drops, gains of the market context."""
    return context.agg(F.count(F.lit(1)).alias("bars"),
                       F.count_if(F.col("ret") <= -threshold).alias("drops"),
                       F.count_if(F.col("ret") >= threshold).alias("gains"))


def validate_price_bars(bars: DataFrame) -> DataFrame:
    """symbol, bar_ts, check, rows: one row per bar and failed check.

    Checks: missing_close (a null or NaN close), nonpositive_close (close <= 0),
    duplicate_bar (two or more rows share symbol and bar_ts).
    """
    grouped = bars.groupBy("symbol", "bar_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("close").isNull() | F.isnan("close")).cast("int")).alias("missing"),
        F.max(F.coalesce((~F.isnan("close") & (F.col("close") <= 0)).cast("int"), F.lit(0))).alias("nonpos"))
    checks = F.filter(F.array(
        F.when(F.col("missing") == 1, F.lit("missing_close")),
        F.when(F.col("nonpos") == 1, F.lit("nonpositive_close")),
        F.when(F.col("rows") > 1, F.lit("duplicate_bar"))), lambda c: c.isNotNull())
    return grouped.select("symbol", "bar_ts", F.explode(checks).alias("check"), "rows")


def check_counts(problems: DataFrame) -> DataFrame:
    """symbol, check, bars: how many bars fail each check per symbol."""
    return problems.groupBy("symbol", "check").agg(F.count(F.lit(1)).alias("bars"))


# Reference SQL (DuckDB).  Bars are price_bars and index_bars together.
BAR_RETURNS_CTE = """bar_rows AS (
  SELECT symbol, bar_ts, max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close
  FROM (SELECT symbol, bar_ts, close FROM price_bars UNION ALL SELECT symbol, bar_ts, close FROM index_bars)
  GROUP BY symbol, bar_ts
),
bar_filled AS (
  SELECT symbol, bar_ts, close,
    last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
  FROM bar_rows
),
bar_returns AS (
  SELECT symbol, bar_ts, close, close_filled,
    (close_filled / lag(close_filled) OVER (PARTITION BY symbol ORDER BY bar_ts) - 1) * 100 AS ret
  FROM bar_filled
)"""

BAR_RETURNS_SQL = f"WITH {BAR_RETURNS_CTE} SELECT symbol, bar_ts, close_filled, ret FROM bar_returns"

VALIDATE_PRICE_BARS_SQL = """WITH b AS (
  SELECT symbol, bar_ts, count(*) AS n,
    bool_or(close IS NULL OR isnan(close)) AS missing,
    bool_or(close <= 0 AND NOT isnan(close)) AS nonpos
  FROM (SELECT symbol, bar_ts, close FROM price_bars UNION ALL SELECT symbol, bar_ts, close FROM index_bars)
  GROUP BY symbol, bar_ts)
SELECT symbol, bar_ts, 'missing_close' AS "check", n AS rows FROM b WHERE missing
UNION ALL SELECT symbol, bar_ts, 'nonpositive_close', n FROM b WHERE coalesce(nonpos, false)
UNION ALL SELECT symbol, bar_ts, 'duplicate_bar', n FROM b WHERE n > 1"""

# Forward as-of match of clean posts to the main symbol, tolerance 96 hours.

MATCHED_POSTS_CTE = f"""{_CLEAN_POSTS_CTE},
{BAR_RETURNS_CTE},
matched_posts AS (
  SELECT c.post_id, c.author, c.ts, c.text, r.bar_ts, r.ret AS impact
  FROM clean_posts c ASOF JOIN (SELECT * FROM bar_returns WHERE symbol = 'IDXA') r ON c.ts <= r.bar_ts
  WHERE r.bar_ts - c.ts <= INTERVAL 96 HOURS AND r.ret IS NOT NULL
)"""

ATTACH_MARKET_IMPACT_SQL = f"WITH {MATCHED_POSTS_CTE} SELECT post_id, ts, bar_ts, impact FROM matched_posts"

MULTI_SYMBOL_IMPACT_SQL = f"""WITH {_CLEAN_POSTS_CTE},
{BAR_RETURNS_CTE},
per_symbol AS (SELECT c.post_id, c.ts, s.symbol FROM clean_posts c CROSS JOIN (SELECT DISTINCT symbol FROM bar_returns) s)
SELECT p.post_id, p.symbol, r.bar_ts, r.ret AS impact
FROM per_symbol p ASOF JOIN bar_returns r ON p.symbol = r.symbol AND p.ts <= r.bar_ts
WHERE r.bar_ts - p.ts <= INTERVAL 96 HOURS AND r.ret IS NOT NULL"""
