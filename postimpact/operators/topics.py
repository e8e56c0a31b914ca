"""Noise phrases, topic tags, topic flags and topic rankings.

Keywords match as lower-case substrings, inside words too.  Keyword lists come from the
lexicon table and compile into literal expressions (see ``functions.lexicon``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postimpact import config
from postimpact.operators.cleaning import CLEAN_POSTS_CTE
from postimpact.functions import text as tx
from postimpact.functions.lexicon import labelled_terms, terms
from postimpact.functions.time import utc_date


def noise_flag(text_col, noise_terms: list[str]) -> Column:
    return tx.lists_hit(F.lower(tx.col_of(text_col)), [noise_terms])[0]


def topics_expr(text_col, noise_terms: list[str], topic_terms: list[tuple[str, list[str]]]) -> Column:
    """Array of hit topics in rank order, or ['OTHER'] for noise or no hit."""
    def tags(hit: Column) -> Column:
        found = [F.when(hit[i], F.lit(label)) for i, (label, _) in enumerate(topic_terms, 1)]
        hits = F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")
        return F.when(hit[0] | (F.size(hits) == 0), F.array(F.lit("OTHER"))).otherwise(hits)

    return tx.with_value(tx.lists_hit(F.lower(tx.col_of(text_col)), [noise_terms, *(kws for _, kws in topic_terms)]), tags)


def flag_noise_phrases(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """post_id, has_noise_phrase."""
    return clean.select("post_id", noise_flag("text", terms(lexicon, "noise")).alias("has_noise_phrase"))


def with_topics(clean: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds topics (array<string>) and is_noise (1 when topics = ['OTHER'])."""
    topics = topics_expr(text_col, terms(lexicon, "noise"), labelled_terms(lexicon, "topic"))
    out = clean.withColumn("topics", topics)
    is_other = (F.size("topics") == 1) & (F.element_at("topics", 1) == "OTHER")
    return out.withColumn("is_noise", is_other.cast("int"))


def tag_topics(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """post_id, topics, is_noise."""
    return with_topics(clean, lexicon).select("post_id", "topics", "is_noise")


def topic_flags(dataset: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """post_id, is_noise, impact, five is_<flag> columns and two news interactions.

    A flag is 1 when its topic name is a substring of the topics joined with ','.
    """
    names = dict(config.TOPIC_FLAG_NAMES if names is None else names)
    joined = F.coalesce(F.array_join("topics", ","), F.lit(""))
    flags = {f"is_{k}": F.coalesce(joined.contains(v).cast("int"), F.lit(0))
             for k, v in names.items()}
    out = dataset.select("post_id", "is_noise", "impact", *[c.alias(n) for n, c in flags.items()])
    not_noise = F.col("is_noise") == 0
    return (out.withColumn("is_news_politics", (not_noise & (F.col("is_politics") == 1)).cast("int"))
            .withColumn("is_news_trade", (not_noise & (F.col("is_trade") == 1)).cast("int")))


def topic_entries(topics="topics") -> Column:
    """A post's distinct topic entries, white space stripped: each counts once per post."""
    return F.array_distinct(F.transform(tx.col_of(topics), lambda t: tx.strip_ws(t)))


def _exploded_topics(dataset: DataFrame, threshold: float | None) -> DataFrame:
    rows = dataset
    if threshold is not None:
        rows = rows.where(F.abs("impact") >= threshold)
    return rows.select("*", F.explode(topic_entries()).alias("topic"))


def topic_impact_lift(dataset: DataFrame) -> DataFrame:
    """topic, posts, mean_abs_impact, overall_mean_abs_impact, lift.

    lift is the mean |impact| of a topic's posts over the mean |impact| of all posts,
    so topics are ranked by how large the moves after them are, not by how often they
    occur; null when the overall mean is 0.  One aggregation: every post contributes
    each of its distinct topics plus one entry flagged as the whole, so the overall
    mean is computed beside the topic means without a second pass.
    """
    keyed = F.concat(F.transform(topic_entries(), lambda t: F.struct(F.lit(False).alias("whole"), t.alias("topic"))),
                     F.array(F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("topic"))))
    groups = (dataset.select(F.abs("impact").alias("a"), F.explode(keyed).alias("k"))
              .groupBy("k.whole", "k.topic")
              .agg(F.count(F.lit(1)).alias("posts"), F.avg("a").alias("mean_abs_impact")))
    # One row per topic plus the whole: a handful of rows in one window partition.
    overall = F.max(F.when(F.col("whole"), F.col("mean_abs_impact"))).over(Window.partitionBy(F.lit(1)))
    return (groups.withColumn("overall_mean_abs_impact", overall)
            .where(~F.col("whole"))
            .select("topic", "posts", "mean_abs_impact", "overall_mean_abs_impact",
                    F.when(F.col("overall_mean_abs_impact") > 0,
                           F.col("mean_abs_impact") / F.col("overall_mean_abs_impact")).alias("lift")))


def topic_ranking(dataset: DataFrame, threshold: float = config.RANKING_THRESHOLD) -> DataFrame:
    """topic, posts, rank among posts with |impact| >= threshold."""
    counts = _exploded_topics(dataset, threshold).groupBy("topic").agg(F.count(F.lit(1)).alias("posts"))
    # The ranking has one row per topic: a handful of rows in one window partition.
    w = Window.orderBy(F.desc("posts"), F.asc("topic"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def author_topic_ranking(dataset: DataFrame, threshold: float = config.RANKING_THRESHOLD) -> DataFrame:
    """author, topic, posts, rank within the author."""
    counts = (_exploded_topics(dataset, threshold)
              .groupBy("author", "topic").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("author").orderBy(F.desc("posts"), F.asc("topic"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def daily_topic_impact(dataset: DataFrame) -> DataFrame:
    """day, topic, posts, mean_impact, mean_abs_impact per UTC day and topic."""
    return (_exploded_topics(dataset, None)
            .groupBy(utc_date("ts").alias("day"), "topic")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg("impact").alias("mean_impact"),
                 F.avg(F.abs("impact")).alias("mean_abs_impact")))


# Reference SQL (DuckDB): topic tags of the posts in a relation named ``tag_input``
# (post_id, text), with the lexicon table.
TAGGED_CTE = """noise_hits AS (
  SELECT DISTINCT i.post_id FROM tag_input i
  JOIN lexicon l ON l.lexicon = 'noise' AND contains(lower(i.text), lower(l.term))
),
topic_hits AS (
  SELECT i.post_id, l.label, min(l.rank) AS rnk FROM tag_input i
  JOIN lexicon l ON l.lexicon = 'topic' AND contains(lower(i.text), lower(l.term))
  GROUP BY i.post_id, l.label
),
topic_lists AS (
  SELECT post_id, list(label ORDER BY rnk, label) AS labels FROM topic_hits GROUP BY post_id
),
tagged AS (
  SELECT i.post_id,
    CASE WHEN n.post_id IS NOT NULL OR t.labels IS NULL THEN ['OTHER'] ELSE t.labels END AS topics,
    CASE WHEN n.post_id IS NOT NULL OR t.labels IS NULL THEN 1 ELSE 0 END AS is_noise,
    n.post_id IS NOT NULL AS has_noise_phrase
  FROM tag_input i LEFT JOIN noise_hits n ON n.post_id = i.post_id
  LEFT JOIN topic_lists t ON t.post_id = i.post_id
)"""

TAGGED_POSTS_CTE = f"""{CLEAN_POSTS_CTE},
tag_input AS (SELECT post_id, text FROM clean_posts),
{TAGGED_CTE}"""

TAG_TOPICS_SQL = f"WITH {TAGGED_POSTS_CTE} SELECT post_id, topics, is_noise FROM tagged"

FLAG_NOISE_PHRASES_SQL = f"WITH {TAGGED_POSTS_CTE} SELECT post_id, has_noise_phrase FROM tagged"
