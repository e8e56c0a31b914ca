"""Parquet tables with explicit schemas.

Each reader names its columns and types instead of inferring them, so a renamed or
retyped column fails at read time, and a missing path raises instead of giving an
empty table.  Readers select only what the jobs use; Spark prunes the Parquet scan to
those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("raw_ts", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BARS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("lexicon", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

WORD_VECTORS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

POLARITY_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("text", T.StringType()),
])

MODEL_OUTPUTS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probabilities", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "price_bars": BARS_SCHEMA,
    "index_bars": BARS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "polarity_lexicon": POLARITY_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "model_outputs": MODEL_OUTPUTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; a missing path raises."""
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "posts")


def read_bars(spark: SparkSession, data_dir: str,
              tables: tuple[str, ...] = ("price_bars", "index_bars")) -> DataFrame:
    """All bar tables taken together as one set of bars: symbol, bar_ts, close."""
    frames = [read_named(spark, data_dir, t).select("symbol", "bar_ts", "close") for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "lexicon")


def read_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "word_vectors")


def read_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "polarity_lexicon")


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "score_requests")


def read_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "model_outputs")


def missing_to_null(col):
    """NaN and null both mean 'missing'; Spark treats NaN as a value (NaN > 0 is true)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def read_raw_export(spark: SparkSession, path: str, separator: str = "|") -> tuple[DataFrame, DataFrame]:
    """Posts of a text export, and the lines that are not posts.

    A line is post_id, author, raw_ts and text, without quoting or escaping; only a line feed
    ends it.  An empty field is null, everything else stays as it is.  Lines with another number
    of fields, or whose id is not a whole number, come back in the second table: line, reason.
    A missing path raises.
    """
    lines = spark.read.schema("line string").option("lineSep", "\n").text(path)
    fields = F.split("line", f"\\Q{separator}\\E", -1)
    names = ["post_id", "author", "raw_ts", "text"]
    post_id = F.get("fields", F.lit(0)).try_cast("long")
    reason = F.when(F.size("fields") != len(names), "fields").when(post_id.isNull(), "post_id")
    parsed = lines.select("line", fields.alias("fields")).withColumn("reason", reason)
    posts = parsed.where("reason is null").select(
        post_id.alias("post_id"), *(F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(names[i]) for i in (1, 2, 3)))
    return posts, parsed.where("reason is not null").select("line", "reason")
