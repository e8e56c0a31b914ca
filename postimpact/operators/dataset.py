"""The post dataset: cleaned, market-matched, topic-tagged posts.

One lazy plan: scan posts (four columns) -> row filters -> deduplicate by post_id
(one shuffle) -> broadcast as-of join to the main symbol's bars -> topic tags and
normalised text.  The bar side is a few thousand rows per symbol and per year.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postimpact import config
from postimpact.functions.text import WS
from postimpact.functions import text as tx
from postimpact.operators.cleaning import NORMALIZE_EXPR_SQL, clean_posts, clean_rows
from postimpact.operators.market import MATCHED_POSTS_CTE, attach_market_impact, bar_returns_detail
from postimpact.operators.topics import TAGGED_CTE, with_topics

DATASET_COLUMNS = ["post_id", "author", "ts", "text", "clean_text", "topics", "is_noise", "impact"]

DATASET_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("is_noise", T.IntegerType()),
    T.StructField("impact", T.DoubleType()),
])


def matched_posts(posts: DataFrame, bars: DataFrame, symbol: str | None = config.MAIN_SYMBOL,
                  start: _dt.datetime = config.START,
                  tolerance_hours: float = config.TOLERANCE_HOURS,
                  bucket_seconds: int = config.BUCKET_SECONDS, dedupe: bool = True) -> DataFrame:
    """Clean posts with symbol, bar_ts and impact of their matched bar.

    With ``dedupe`` False repeated deliveries are kept, which keeps the plan stateless
    for streams (deduplication then happens at the sink).
    """
    clean = clean_posts(posts, start) if dedupe else clean_rows(posts, start)
    if symbol is not None:
        bars = bars.where(F.col("symbol") == symbol)
    returns = bar_returns_detail(bars)
    return attach_market_impact(clean, returns, symbol, tolerance_hours, bucket_seconds)


def build_dataset(posts: DataFrame, bars: DataFrame, lexicon: DataFrame,
                  symbol: str = config.MAIN_SYMBOL, start: _dt.datetime = config.START,
                  tolerance_hours: float = config.TOLERANCE_HOURS,
                  bucket_seconds: int = config.BUCKET_SECONDS, dedupe: bool = True) -> DataFrame:
    """The eight dataset columns for every clean post matched to a bar of ``symbol``."""
    matched = matched_posts(posts, bars, symbol, start, tolerance_hours, bucket_seconds, dedupe)
    return tagged_posts(matched, lexicon).select(*DATASET_COLUMNS)


def tagged_posts(matched: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Matched posts with topics, noise flag and normalised text."""
    return with_topics(matched, lexicon).withColumn("clean_text", tx.normalize_text("text"))


# Keeps microseconds, which Spark's own CSV format cuts to milliseconds.
CSV_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_dataset(dataset: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the dataset table (eight columns, fixed order).

    Parquet keeps the topics array; CSV joins it with ',' and quotes text fields.
    """
    out = dataset.select(*DATASET_COLUMNS)
    if fmt == "csv":
        (out.withColumn("topics", F.array_join("topics", ","))
         .write.mode("overwrite").option("header", True).option("escape", '"')
         .option("timestampFormat", CSV_TIMES).csv(path))
    else:
        out.write.mode("overwrite").parquet(path)


def read_dataset(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a dataset table back with explicit column types; a missing path raises."""
    if fmt == "csv":
        csv_schema = T.StructType([f if f.name != "topics" else T.StructField("topics", T.StringType())
                                   for f in DATASET_SCHEMA.fields])
        df = (spark.read.schema(csv_schema).option("header", True).option("multiLine", True)
              .option("escape", '"').option("timestampFormat", CSV_TIMES).csv(path))
        return df.withColumn("topics", F.split("topics", ","))
    return spark.read.schema(DATASET_SCHEMA).parquet(path)


def noise_share(dataset: DataFrame) -> DataFrame:
    """kind ('noise' / 'signal'), posts, pct of all rows (0 when there are none)."""
    agg = dataset.agg(F.count_if(F.col("is_noise") == 1).alias("noise"),
                      F.count_if(F.col("is_noise") == 0).alias("signal"),
                      F.count(F.lit(1)).alias("n"))
    rows = F.explode(F.array(
        F.struct(F.lit("noise").alias("kind"), F.col("noise").alias("posts")),
        F.struct(F.lit("signal").alias("kind"), F.col("signal").alias("posts"))))
    return (agg.select(rows.alias("r"), "n")
            .select("r.kind", "r.posts",
                    F.coalesce(F.try_divide(F.col("r.posts") * 100.0, F.col("n")), F.lit(0.0)).alias("pct")))


def topic_cooccurrence(dataset: DataFrame) -> DataFrame:
    """topic_a, topic_b, posts, mean_abs_impact: every pair of topics that posts have together.

    topic_a is the one that sorts first.  Pairs come from each post's own short list, so posts
    are never joined with each other.
    """
    listed = dataset.select(F.abs("impact").alias("move"), F.array_sort(F.array_distinct("topics")).alias("t"))
    pairs = F.expr("flatten(transform(t, (a, i) -> transform(slice(t, i + 2, size(t)), b -> struct(a, b))))")
    return (listed.select("move", F.explode(pairs).alias("pair"))
            .groupBy(F.col("pair.a").alias("topic_a"), F.col("pair.b").alias("topic_b"))
            .agg(F.count("*").alias("posts"), F.avg("move").alias("mean_abs_impact")))


# Reference SQL (DuckDB) for the dataset and the queries derived from it.

DATASET_CTE = f"""{MATCHED_POSTS_CTE},
tag_input AS (SELECT post_id, text FROM matched_posts),
{TAGGED_CTE},
dataset AS (
  SELECT post_id, author, ts, text, {NORMALIZE_EXPR_SQL} AS clean_text, topics, is_noise, impact
  FROM matched_posts JOIN tagged USING (post_id)
)"""

BUILD_POST_DATASET_SQL = f"WITH {DATASET_CTE} SELECT * FROM dataset"

NOISE_SHARE_SQL = f"""WITH {DATASET_CTE},
k AS (SELECT 'noise' AS kind, 1 AS flag UNION ALL SELECT 'signal', 0)
SELECT k.kind, count(d.post_id) AS posts,
  coalesce(100.0 * count(d.post_id) / nullif((SELECT count(*) FROM dataset), 0), 0.0) AS pct
FROM k LEFT JOIN dataset d ON d.is_noise = k.flag GROUP BY k.kind"""

COMPLETE_CTE = f"""{DATASET_CTE},
complete AS (
  SELECT post_id, ts, clean_text, topics, is_noise, impact FROM dataset
  WHERE clean_text IS NOT NULL AND clean_text <> '' AND impact IS NOT NULL AND NOT isnan(impact)
),
labelled AS (
  SELECT *, CAST(CASE WHEN is_noise = 1 THEN 0 WHEN impact > 0 THEN 1 ELSE -1 END AS INTEGER) AS target
  FROM complete
)"""

DROP_INCOMPLETE_SQL = f"WITH {COMPLETE_CTE} SELECT * FROM complete"

LABEL_DIRECTION_SQL = f"WITH {COMPLETE_CTE} SELECT * FROM labelled"

CLASS_DISTRIBUTION_SQL = f"""WITH {COMPLETE_CTE}
SELECT target, CASE target WHEN -1 THEN 'Drop' WHEN 0 THEN 'Noise' ELSE 'Rise' END AS name,
  count(*) AS posts, 100.0 * count(*) / (SELECT count(*) FROM labelled) AS pct
FROM labelled GROUP BY target"""

# Topic entries of each post, trimmed, once per post.
TOPIC_ENTRIES_CTE = rf"""{DATASET_CTE},
entries AS (
  SELECT DISTINCT d.post_id, d.author, d.ts, d.impact,
    regexp_replace(e.topic, '\A{WS}+|{WS}+\z', '', 'g') AS topic
  FROM dataset d, unnest(d.topics) AS e(topic)
)"""

TOPIC_RANKING_SQL = f"""WITH {TOPIC_ENTRIES_CTE}
SELECT topic, count(*) AS posts,
  CAST(row_number() OVER (ORDER BY count(*) DESC, topic ASC NULLS FIRST) AS INTEGER) AS rank
FROM entries WHERE abs(impact) >= {config.RANKING_THRESHOLD} GROUP BY topic"""

AUTHOR_TOPIC_RANKING_SQL = f"""WITH {TOPIC_ENTRIES_CTE}
SELECT author, topic, count(*) AS posts,
  CAST(row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, topic ASC NULLS FIRST) AS INTEGER) AS rank
FROM entries WHERE abs(impact) >= {config.RANKING_THRESHOLD} GROUP BY author, topic"""

DAILY_TOPIC_IMPACT_SQL = f"""WITH {TOPIC_ENTRIES_CTE}
SELECT CAST(ts AS DATE) AS day, topic, count(*) AS posts, avg(impact) AS mean_impact,
  avg(abs(impact)) AS mean_abs_impact
FROM entries GROUP BY CAST(ts AS DATE), topic"""

TOPIC_IMPACT_LIFT_SQL = f"""WITH {TOPIC_ENTRIES_CTE},
overall AS (SELECT avg(abs(impact)) AS m FROM dataset)
SELECT topic, count(*) AS posts, avg(abs(impact)) AS mean_abs_impact,
  any_value(o.m) AS overall_mean_abs_impact,
  CASE WHEN any_value(o.m) > 0 THEN avg(abs(impact)) / any_value(o.m) END AS lift
FROM entries, overall o GROUP BY topic"""

TOPIC_COOCCURRENCE_SQL = f"""WITH {TOPIC_ENTRIES_CTE}
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS posts, avg(abs(a.impact)) AS mean_abs_impact
FROM entries a JOIN entries b ON a.post_id = b.post_id AND a.topic < b.topic GROUP BY a.topic, b.topic"""
