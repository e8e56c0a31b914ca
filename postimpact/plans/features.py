"""Jobs that compute per-post features, the feature table and scoring-time features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postimpact.functions import text as tx
from postimpact.operators import features as ft
from postimpact.operators import stats as st
from postimpact.operators.drift import feature_drift as drift
from postimpact.plans.common import labelled, labelled_table
from postimpact.session import new_work_dir
from postimpact.sources import tables as tb


def length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.length_features(labelled(spark, data_dir))


def keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.keyword_features(labelled(spark, data_dir), tb.read_lexicon(spark, data_dir))


def capitalization_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.capitalization_features(labelled(spark, data_dir))


def punctuation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.punctuation_features(labelled(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.calendar_features(labelled(spark, data_dir))


def top_topic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.top_topic_labels(labelled(spark, data_dir))


def sentiment_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.sentiment_scores(labelled(spark, data_dir), tb.read_polarity(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """(features, fitted flag model, output folder): the feature table written with its
    fitted top-topic list saved beside it."""
    rows = labelled_table(spark, data_dir)
    model = ft.TopTopicFlags().fit(rows)
    out = out_dir or new_work_dir(spark, "features")
    model.write().overwrite().save(f"{out}/top_topics")
    ft.build_feature_table(rows, tb.read_lexicon(spark, data_dir), model).write.mode("overwrite").parquet(
        f"{out}/table")
    return spark.read.parquet(f"{out}/table"), model, out


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(spark, data_dir)[0]


def select_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_table(spark, data_dir)
    model = ft.TopTopicFlags().fit(rows)
    table = ft.build_feature_table(rows, tb.read_lexicon(spark, data_dir), model)
    return ft.select_feature_columns(table, model.flag_names())


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric feature-table columns plus impact and is_noise."""
    rows = labelled_table(spark, data_dir)
    model = ft.TopTopicFlags().fit(rows)
    table = ft.build_feature_table(rows, tb.read_lexicon(spark, data_dir), model)
    joined = table.join(rows.select("post_id", "impact", "is_noise"), "post_id")
    return st.correlation_pairs(joined, st.numeric_columns(joined, exclude=("post_id",)))


def letters_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.letters_only_features(tb.read_score_requests(spark, data_dir))


def token_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.token_keyword_counts(tb.read_score_requests(spark, data_dir), tb.read_lexicon(spark, data_dir))


def topic_mention_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.topic_mention_flags(tb.read_score_requests(spark, data_dir), tb.read_lexicon(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the texts sent for scoring have moved from the training posts, feature by feature.

    Requests get the training features: text features on the cleaned text, calendar features on
    the time of the request.  Requests without text left after cleaning are left out.
    """
    columns = {n: c.alias(n) for n, c in ft.engineered_columns(tb.read_lexicon(spark, data_dir)).items()}
    requests = (ft.distinct_requests(tb.read_score_requests(spark, data_dir))
                .select(tx.normalize_text(tx.strip_urls("text")).alias("clean_text"), F.col("requested_at").alias("ts"))
                .where("clean_text <> ''"))
    return (drift(labelled(spark, data_dir).select(*columns.values()), requests.select(*columns.values()), list(columns))
            .withColumnsRenamed({"known_mean": "training_mean", "new_mean": "request_mean"}))
