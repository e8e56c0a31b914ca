"""Splits, class weights and text vectors.

The split ranks posts by a seeded hash inside (class, hash bucket) windows and adds
cumulative bucket offsets from a small per-bucket count table, so no single task holds
a whole class.  Per-class test quotas come from three counts on the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postimpact import config
from postimpact.functions import text as tx
from postimpact.functions.sizing import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from postimpact.operators.dataset import COMPLETE_CTE
from postimpact.session import new_work_dir, written

# Hash buckets per class in the split.  Each (class, bucket) is one window partition,
# so with 4096 buckets a class of ten billion posts ranks about 2.5 million rows per
# window; the offset table stays at classes x buckets rows.
SPLIT_BUCKETS = 4096
TOKEN_PATTERN = r"\w\w+"


def class_quotas(counts: dict[int, int], share: float) -> dict[int, int]:
    """Test rows per class: total ceil(share * n), each class within 1 of share * its count
    (largest remainders get the extra rows, ties by class)."""
    n = sum(counts.values())
    total = math.ceil(share * n - 1e-9)
    base = {c: math.floor(share * k) for c, k in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(share * counts[c] - base[c]), c))
    for c in order[:max(rest, 0)]:
        base[c] += 1
    return base


def stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int = 42,
                     folds: int = 3, buckets: int = SPLIT_BUCKETS) -> DataFrame:
    """post_id, target, is_test, fold: exact stratified split and stratified folds.

    Within each class posts are ordered by a seeded hash of post_id; the first quota
    rows are test rows.  Training rows get fold = rank mod ``folds``, which keeps class
    shares in every fold.  The same input and seed give the same split.
    """
    h = F.xxhash64(F.lit(seed), F.col("post_id"))
    rows = labelled.select("post_id", "target").withColumn("h", h).withColumn("b", F.pmod("h", F.lit(buckets)))
    per_bucket = rows.groupBy("target", "b").agg(F.count(F.lit(1)).alias("k"))
    counts = {r["target"]: r["k"] for r in per_bucket.groupBy("target").agg(F.sum("k").alias("k")).collect()}
    quotas = class_quotas(counts, test_share)
    # At most classes x buckets rows: one small window for the offsets.
    offsets = per_bucket.withColumn(
        "offset", F.sum("k").over(Window.partitionBy("target").orderBy("b")
                                  .rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["offset"])
    w = Window.partitionBy("target", "b").orderBy("h", "post_id")
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]) if quotas \
        else F.create_map().cast("map<int,int>")
    ranked = (rows.join(F.broadcast(offsets.select("target", "b", "offset")), ["target", "b"])
              .withColumn("rank", F.col("offset") + F.row_number().over(w)))
    q = F.coalesce(quota[F.col("target")], F.lit(0))
    return ranked.select("post_id", "target", (F.col("rank") <= q).alias("is_test"),
                         F.when(F.col("rank") > q, F.pmod(F.col("rank") - q - 1, F.lit(folds)))
                         .cast("int").alias("fold"))


def class_weights(labelled: DataFrame, mode: str = "balanced",
                  manual: dict[int, float] | None = None) -> DataFrame:
    """target, rows, weight: balanced n / (k * rows) or the manual table."""
    counts = labelled.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    if mode == "manual":
        table = manual or config.MANUAL_CLASS_WEIGHTS
        m = F.create_map(*[x for c, v in table.items() for x in (F.lit(c), F.lit(float(v)))])
        return counts.select("target", "rows", F.coalesce(m[F.col("target")], F.lit(1.0)).alias("weight"))
    # Three rows share this window.
    whole = Window.partitionBy(F.lit(1))
    n, k = F.sum("rows").over(whole), F.count(F.lit(1)).over(whole)
    return counts.select("target", "rows", (n / (k * F.col("rows"))).cast("double").alias("weight"))


def tokens_of(text_col="clean_text"):
    """Runs of 2+ word characters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(tx.col_of(text_col)), F.lit(f"({TOKEN_PATTERN})"), 1)


def terms_of(tokens_col):
    """Unigrams followed by adjacent pairs joined by one space, from a token array column.

    ``tokens_col`` must be a column reference, not an expression, so the tokenizer runs
    once per row.  Pairs come from zipping the array with itself shifted by one, which
    is linear in the token count (indexing into the array per pair is not).
    """
    toks = tx.col_of(tokens_col)
    heads = F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0)))
    pairs = F.zip_with(heads, F.slice(toks, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(toks, pairs)


def with_terms(df: DataFrame, text_col: str = "clean_text", out_col: str = "terms") -> DataFrame:
    """Adds the unigram + bigram term array of ``text_col`` as ``out_col``."""
    return (df.withColumn("__tokens", tokens_of(text_col))
            .withColumn(out_col, terms_of("__tokens")).drop("__tokens"))


def term_table(labelled: DataFrame) -> DataFrame:
    """post_id, terms written once to the shared folder and read back.

    The vocabulary and the vectors both scan the terms; writing them cuts the lineage
    so the upstream dataset plan runs once instead of once per pass.
    """
    spark = labelled.sparkSession
    path = new_work_dir(spark, "terms")
    with_terms(labelled.select("post_id", "clean_text")).select("post_id", "terms") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tfidf_vocabulary(labelled: DataFrame, size: int = 5000, terms: DataFrame | None = None) -> DataFrame:
    """term, tf_total, df, idf for the ``size`` most frequent terms (ties by term).

    idf = ln((1 + n) / (1 + df)) + 1.  Counting is one distributed aggregation; the
    top-k keeps ``size`` rows per task.  ``terms`` (from ``term_table``) skips the
    tokenizer when the caller already has it.
    """
    posts = terms if terms is not None else \
        with_terms(labelled.select("post_id", "clean_text")).select("post_id", "terms")
    n = posts.count()
    return most_frequent_terms(term_counts(posts), n, size)


def term_counts(posts: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` and term: tf_total, its occurrences, and df, the posts with it.

    Each post names its distinct terms beside all of them, so both counts are summed before
    the one shuffle and no (post, term) pair is ever shuffled.
    """
    marked = F.concat(F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df"))),
                      F.transform(F.array_distinct("terms"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df"))))
    return (posts.select(*keys, F.explode(marked).alias("t")).groupBy(*keys, F.col("t.term").alias("term"))
            .agg(F.sum("t.tf").alias("tf_total"), F.sum("t.df").alias("df")))


def most_frequent_terms(counts: DataFrame, posts: int, size: int) -> DataFrame:
    """The ``size`` terms with the most occurrences (ties by term) of ``posts`` texts, with their idf."""
    return (counts.orderBy(F.desc("tf_total"), F.asc("term")).limit(size)
            .withColumn("idf", F.log((F.lit(1.0) + posts) / (F.col("df") + 1.0)) + 1.0))


def tfidf_vectors(labelled: DataFrame, size: int = 5000) -> DataFrame:
    """post_id, term, weight: L2-normalised tf-idf over the vocabulary, long form.

    Terms are written once (``term_table``).  Posts are repartitioned by post_id once;
    term counts and per-post norms then reuse that partitioning.  The vocabulary has at
    most ``size`` rows by construction and is broadcast when that bound is small.
    """
    terms = term_table(labelled)
    vocab = tfidf_vocabulary(labelled, size, terms).select("term", "idf")
    vocab = F.broadcast(vocab) if size <= DEFAULT_MAX_BROADCAST_ROWS else vocab
    per_post = (terms.repartition("post_id")
                .select("post_id", F.explode("terms").alias("term"))
                .join(vocab, "term")
                .groupBy("post_id", "term").agg((F.count(F.lit(1)) * F.first("idf")).alias("w")))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("post_id")))
    return per_post.select("post_id", "term", (F.col("w") / norm).alias("weight"))


def word_tokens(text_col="clean_text"):
    """Lower-cased white-space pieces, punctuation left attached."""
    return tx.tokens(F.lower(tx.col_of(text_col)))


def mean_word_vectors(labelled: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """post_id, vector (array<double>): mean vector of the post's known tokens, repeats
    counted; d zeros when no token is known.

    One pass: tokens are exploded (a post without tokens keeps one empty row),
    left-joined to the vectors (broadcast under a checked byte bound) and summed per
    post with map-side partial sums, so a post without known tokens still gets its row.
    """
    dim_row = word_vectors.select(F.size("vector").alias("d")).first()
    dim = int(dim_row["d"]) if dim_row else 0
    # A row holds a word and ``dim`` floats (boxed in the join's hash table).
    vecs = broadcast_if_small(word_vectors.select("word", "vector"), row_bytes=64 + 16 * max(dim, 1))
    toks = labelled.select("post_id", F.explode_outer(word_tokens()).alias("word"))
    sums = (toks.join(vecs, "word", "left")
            .groupBy("post_id")
            .agg(F.count("vector").alias("k"),
                 *[F.sum(F.col("vector")[i].cast("double")).alias(f"s{i}") for i in range(dim)]))
    zeros = F.array_repeat(F.lit(0.0), dim)
    means = F.array(*[F.col(f"s{i}") / F.col("k") for i in range(dim)]) if dim else zeros
    return sums.select("post_id", F.when(F.col("k") > 0, means).otherwise(zeros).alias("vector"))


def rarity_weighted(word_vectors: DataFrame, labelled: DataFrame, smoothing: float = 1e-3) -> DataFrame:
    """The word vectors, each scaled by ``smoothing / (smoothing + share of the word among known tokens)``."""
    dim_row = word_vectors.select(F.size("vector").alias("d")).first()
    known = broadcast_if_small(word_vectors.select("word", "vector"), row_bytes=64 + 16 * (dim_row["d"] if dim_row else 1))
    counts = (labelled.select(F.explode(word_tokens()).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
              .join(known.select("word"), "word", "left_semi"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    weight = F.lit(smoothing) / (F.lit(smoothing) + F.coalesce("n", F.lit(0)) / F.lit(total))
    return (word_vectors.join(counts, "word", "left")
            .select("word", F.transform("vector", lambda v: (v * weight).cast("float")).alias("vector")))


def word_sentence_embeddings(labelled: DataFrame, word_vectors: DataFrame, smoothing: float = 1e-3) -> DataFrame:
    """post_id, embedding (array<float>): a sentence vector from word vectors, no network needed.

    The mean of a text's word vectors, rare words counting more, less the mean of all texts and
    its part along the direction in which texts differ most, which common words and style cause.
    What is left compares texts by content.  Zeros when no word is known.
    """
    means = written(mean_word_vectors(labelled, rarity_weighted(word_vectors, labelled, smoothing)), "sentence-means")
    known = means.where(F.exists("vector", lambda v: v != 0)).select(array_to_vector("vector").alias("v"))
    if len(known.limit(2).collect()) < 2:
        return means.select("post_id", F.col("vector").cast("array<float>").alias("embedding"))
    centre = known.select(Summarizer.mean(F.col("v")).alias("m")).first()["m"].toArray().tolist()
    common = PCA(k=1, inputCol="v", outputCol="pc").fit(known).pc.toArray()[:, 0].tolist()
    middle, along = (F.array(*map(F.lit, x)) for x in (centre, common))
    off = F.zip_with("vector", middle, lambda v, m: v - m)
    rows = means.select("post_id", "vector", off.alias("off"))
    part = F.aggregate(F.zip_with("off", along, lambda v, a: v * a), F.lit(0.0), lambda s, v: s + v)
    rest = F.zip_with("off", F.transform(along, lambda a: a * F.col("part")), lambda v, p: v - p)
    return (rows.withColumn("part", part)
            .select("post_id", F.when(F.exists("vector", lambda v: v != 0), rest).otherwise(F.col("vector")).cast("array<float>").alias("embedding")))


def standardize_long(features: DataFrame, split: DataFrame, exclude=("post_id", "target")) -> DataFrame:
    """post_id, feature, is_test, value = (x - train mean) / train population std (0 -> 1)."""
    cols = [f.name for f in features.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    rows = features.join(split.select("post_id", "is_test"), "post_id")
    aggs = []
    for c in cols:
        x = F.when(~F.col("is_test"), F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    moments = rows.agg(*aggs).first()
    entries = []
    for c in cols:
        m = moments[f"m_{c}"] or 0.0
        s = moments[f"s_{c}"] or 0.0
        s = s if s > 0 else 1.0
        entries.append(F.struct(F.lit(c).alias("feature"),
                                ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias("value")))
    return (rows.select("post_id", "is_test", F.explode(F.array(*entries)).alias("e"))
            .select("post_id", "e.feature", "is_test", "e.value"))


# Sentence embeddings: a caller-supplied encoder applied in Arrow batches.

def hashed_trigram_encoder(dim: int = 64):
    """Stand-in sentence encoder: L2-normalised hashed character-trigram counts.

    It is deterministic and needs no model file; pass a real encoder's
    ``make_predict_fn`` to ``sentence_embeddings`` to use a pretrained network.
    """
    def make_predict_fn():
        import zlib

        def predict(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float32)
            for i, t in enumerate(texts):
                s = f"  {str(t).lower()} "
                for j in range(len(s) - 2):
                    out[i, zlib.crc32(s[j:j + 3].encode("utf-8")) % dim] += 1.0
                norm = np.linalg.norm(out[i])
                if norm > 0:
                    out[i] /= norm
            return out
        return predict
    return make_predict_fn


def sentence_embeddings(df: DataFrame, make_predict_fn=None, dim: int = 64, batch_size: int = 32,
                        text_col: str = "clean_text", key: str = "post_id") -> DataFrame:
    """key, embedding (array<float>): one vector per text, encoded in batches of ``batch_size``."""
    make_predict_fn = make_predict_fn or hashed_trigram_encoder(dim)
    encode = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()),
                               batch_size=batch_size)
    return df.select(key, encode(F.coalesce(F.col(text_col), F.lit(""))).alias("embedding"))



# Reference SQL (DuckDB): balanced class weights of the labelled rows.
CLASS_WEIGHTS_SQL = f"""WITH {COMPLETE_CTE},
counts AS (SELECT target, count(*) AS rows FROM labelled GROUP BY target)
SELECT target, rows, (SELECT sum(rows) FROM counts) / ((SELECT count(*) FROM counts) * CAST(rows AS DOUBLE)) AS weight
FROM counts"""
