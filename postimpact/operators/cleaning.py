"""Post cleaning: time parsing, start date, reposts, links, short texts, deduplication.

Every rule is a row-local expression, so cleaning runs inside one stage with the scan.
Repeated deliveries of a post are identical rows; they are collapsed once, after the
row filters have shrunk the data.  Because copies are identical, ``distinct`` over the
projected columns is exact; it plans as a hash aggregate with map-side partial
aggregation, so a post delivered many times reaches a reducer at most once per map
task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact import config
from postimpact.functions import text as tx
from postimpact.functions.time import parse_post_time

# Reasons a raw post is left out, in the order the rules are applied.
REJECTION_REASONS = ["bad_timestamp", "before_start", "no_text", "repost", "too_short"]
MIN_CHARS_EXCLUSIVE = 10


def _start_lit(start: _dt.datetime):
    if start.tzinfo is None:
        start = start.replace(tzinfo=_dt.timezone.utc)
    micros = int(start.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def is_repost(text_col="text", author_col="author"):
    """Text starts with 'RT @' (exact case, no trimming) but not with 'RT @' + own author."""
    t = F.col(text_col)
    own = F.concat(F.lit("RT @"), F.col(author_col))
    return t.startswith("RT @") & ~F.coalesce(t.startswith(own), F.lit(False))


def parse_timestamps(posts: DataFrame) -> DataFrame:
    """post_id, ts: rows whose raw time parses; one row per post_id."""
    return (posts.select("post_id", parse_post_time("raw_ts").alias("ts"))
            .where(F.col("ts").isNotNull())
            .distinct())


def posts_since(parsed: DataFrame, start: _dt.datetime = config.START) -> DataFrame:
    """Parsed posts dated at or after ``start``."""
    return parsed.where(F.col("ts") >= _start_lit(start))


def drop_reposts(posts: DataFrame) -> DataFrame:
    """post_id, author, text: non-null texts that are not reposts of other accounts."""
    return (posts.where(F.col("text").isNotNull() & ~is_repost())
            .select("post_id", "author", "text")
            .distinct())


def strip_urls(posts: DataFrame) -> DataFrame:
    """post_id, clean: text with links removed and ends stripped."""
    return (posts.where(F.col("text").isNotNull())
            .select("post_id", tx.strip_urls("text").alias("clean"))
            .distinct())


def drop_short_posts(stripped: DataFrame) -> DataFrame:
    """Rows of strip_urls whose clean text has more than ten characters."""
    return stripped.where(F.length("clean") > MIN_CHARS_EXCLUSIVE)


def classify_posts(posts: DataFrame, start: _dt.datetime = config.START) -> DataFrame:
    """Raw posts with ``ts``, ``stripped`` text and the first failed rule in ``reason``.

    ``reason`` is null for posts that pass every rule.  Rows are not deduplicated.
    """
    ts = parse_post_time("raw_ts")
    stripped = tx.strip_urls("text")
    reason = (F.when(F.col("ts").isNull(), "bad_timestamp")
              .when(F.col("ts") < _start_lit(start), "before_start")
              .when(F.col("text").isNull(), "no_text")
              .when(is_repost(), "repost")
              .when(F.length("stripped") <= MIN_CHARS_EXCLUSIVE, "too_short"))
    return (posts.withColumn("ts", ts)
            .withColumn("stripped", stripped)
            .withColumn("reason", reason))


def clean_rows(posts: DataFrame, start: _dt.datetime = config.START) -> DataFrame:
    """post_id, author, ts, text of every delivered row that passes cleaning (copies kept).

    Stateless, so it also runs on a stream.  The rules on raw columns go first; the time is
    parsed and links are stripped once, for the rows that are left.
    """
    dated = (posts.where(F.col("text").isNotNull() & ~is_repost())
             .select("post_id", "author", parse_post_time("raw_ts").alias("ts"), tx.strip_urls("text").alias("text")))
    return tx.keep_where(dated, ["ts", "text"],
                         lambda p: (p["ts"] >= _start_lit(start)) & (F.length(p["text"]) > MIN_CHARS_EXCLUSIVE))


def clean_posts(posts: DataFrame, start: _dt.datetime = config.START) -> DataFrame:
    """post_id, author, ts, text: dated original posts since ``start``, links removed,
    longer than ten characters, one row per post_id."""
    return clean_rows(posts, start).distinct()


def post_rejections(posts: DataFrame, start: _dt.datetime = config.START) -> DataFrame:
    """post_id, author, raw_ts, text, reason: every distinct post that cleaning leaves out."""
    return (classify_posts(posts.select("post_id", "author", "raw_ts", "text"), start)
            .where(F.col("reason").isNotNull())
            .select("post_id", "author", "raw_ts", "text", "reason")
            .distinct())


def rejection_counts(rejections: DataFrame) -> DataFrame:
    """reason, posts: how many posts each rule removed."""
    return rejections.groupBy("reason").agg(F.count(F.lit(1)).alias("posts"))


def normalize_text(clean: DataFrame) -> DataFrame:
    """post_id, clean_text: ASCII letters, digits, white space and . , ! ? only."""
    return clean.select("post_id", tx.normalize_text("text").alias("clean_text"))


# Reference SQL (DuckDB) for the cleaning queries, over tables registered under their
# own names.  The start date is the default 2025-01-01 UTC.
_MONTHS_RE = "january|february|march|april|may|june|july|august|september|october|november|december"

PARSED_POSTS_CTE = rf"""parsed_posts AS (
  SELECT *, coalesce(
    CASE WHEN regexp_full_match(s, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
         THEN timezone('UTC', try_strptime(s, '%Y-%m-%d %H:%M:%S')) END,
    CASE WHEN regexp_full_match(s, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})')
         THEN try_cast(s AS TIMESTAMPTZ) END,
    CASE WHEN regexp_full_match(lower(s), '({_MONTHS_RE}) \d{{1,2}}, \d{{4}} \d{{2}}:\d{{2}}')
         THEN timezone('UTC', try_strptime(s, '%B %d, %Y %H:%M')) END) AS ts
  FROM (SELECT *, regexp_replace(raw_ts, '\A{tx.WS}+|{tx.WS}+\z', '', 'g') AS s FROM posts)
)"""

STRIP_URLS_EXPR_SQL = (rf"regexp_replace(regexp_replace(text, 'http{tx.NON_WS}+', '', 'g'), "
                       rf"'\A{tx.WS}+|{tx.WS}+\z', '', 'g')")

REPOST_SQL = "(starts_with(text, 'RT @') AND NOT coalesce(starts_with(text, 'RT @' || author), false))"

CLASSIFIED_POSTS_CTE = rf"""{PARSED_POSTS_CTE},
classified_posts AS (
  SELECT post_id, author, raw_ts, text, ts, stripped,
    CASE WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'before_start'
         WHEN text IS NULL THEN 'no_text'
         WHEN {REPOST_SQL} THEN 'repost'
         WHEN length(stripped) <= 10 THEN 'too_short' END AS reason
  FROM (SELECT *, {STRIP_URLS_EXPR_SQL} AS stripped FROM parsed_posts)
)"""

CLEAN_POSTS_CTE = rf"""{CLASSIFIED_POSTS_CTE},
clean_posts AS (
  SELECT DISTINCT post_id, author, ts, stripped AS text FROM classified_posts WHERE reason IS NULL
)"""

PARSE_TIMESTAMPS_SQL = f"WITH {PARSED_POSTS_CTE} SELECT DISTINCT post_id, ts FROM parsed_posts WHERE ts IS NOT NULL"

POSTS_SINCE_SQL = (f"WITH {PARSED_POSTS_CTE} SELECT DISTINCT post_id, ts FROM parsed_posts "
                   f"WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00'")

DROP_REPOSTS_SQL = (f"SELECT DISTINCT post_id, author, text FROM posts "
                    f"WHERE text IS NOT NULL AND NOT {REPOST_SQL}")

STRIP_URLS_SQL = f"SELECT DISTINCT post_id, {STRIP_URLS_EXPR_SQL} AS clean FROM posts WHERE text IS NOT NULL"

DROP_SHORT_POSTS_SQL = f"SELECT * FROM ({STRIP_URLS_SQL}) WHERE length(clean) > 10"

CLEAN_POSTS_SQL = f"WITH {CLEAN_POSTS_CTE} SELECT post_id, author, ts, text FROM clean_posts"

POST_REJECTIONS_SQL = (f"WITH {CLASSIFIED_POSTS_CTE} SELECT DISTINCT post_id, author, raw_ts, text, reason "
                       f"FROM classified_posts WHERE reason IS NOT NULL")

NORMALIZE_EXPR_SQL = (rf"regexp_replace(regexp_replace(text, '[^A-Za-z0-9.,!?{tx.WS_CHARS}]', '', 'g'), "
                      rf"'\A{tx.WS}+|{tx.WS}+\z', '', 'g')")

NORMALIZE_TEXT_SQL = f"WITH {CLEAN_POSTS_CTE} SELECT post_id, {NORMALIZE_EXPR_SQL} AS clean_text FROM clean_posts"
