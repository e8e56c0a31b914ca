"""Descriptive statistics of the labelled dataset.

Every statistic is one aggregate pass with map-side partial aggregation; at most one
row of scalars (bounds, quartiles) returns to the driver to parameterise a second
pass.  Exact quantiles use ``percentile``, whose buffer is a map from distinct value
to count: impacts are bar returns shared by all posts between two bars, and text
lengths are bounded integers, so the number of distinct values stays small however
many posts there are.  ``approx_quantiles`` covers unbounded inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postimpact import config
from postimpact.functions import text as tx
from postimpact.functions.stats import pct, safe_corr
from postimpact.operators.dataset import COMPLETE_CTE

QUARTILES = [0.25, 0.5, 0.75]


def class_distribution(labelled: DataFrame) -> DataFrame:
    """target, name, posts, pct per class present, in label order."""
    names = F.create_map(*[x for k, v in config.CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    counts = labelled.groupBy("target").agg(F.count(F.lit(1)).alias("posts"))
    # At most three rows share this window.
    total = F.sum("posts").over(Window.partitionBy(F.lit(1)))
    return (counts.select(F.col("target").cast("int").alias("target"), names[F.col("target")].alias("name"),
                          "posts", pct(F.col("posts"), total).alias("pct"))
            .orderBy("target"))


def describe_impact(labelled: DataFrame, col: str = "impact") -> DataFrame:
    """n, mean, std (sample), min, q25, median, q75, max over non-null values."""
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    q = F.percentile(x, F.lit(QUARTILES))
    return (labelled.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                         F.min(x).alias("min"), q.alias("q"), F.max(x).alias("max"))
            .select("n", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q75"), "max"))


def profile_columns(df: DataFrame) -> DataFrame:
    """column, type, nulls, rows for every column, in table order (NaN counts as null)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"__n{i}"))
    entries = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column"),
                                 F.lit(f.dataType.simpleString()).alias("type"),
                                 F.col(f"__n{i}").alias("nulls"))
                        for i, f in enumerate(df.schema.fields)])
    return (df.agg(*aggs).select(F.explode(entries).alias("e"), F.col("__rows").alias("rows"))
            .select("e.pos", "e.column", "e.type", "e.nulls", "rows")
            .orderBy("pos").drop("pos"))


def text_statistics(labelled: DataFrame, col: str = "clean_text") -> DataFrame:
    """measure ('chars' / 'words'), mean, median, min, max of text sizes."""
    sizes = labelled.select(F.length(col).cast("long").alias("chars"), tx.word_count(col).cast("long").alias("words"))
    aggs = []
    for m in ("chars", "words"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.percentile(m, F.lit(0.5)).alias(f"{m}_median"),
                 F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_mean").alias("mean"),
                              F.col(f"{m}_median").cast("double").alias("median"),
                              F.col(f"{m}_min").alias("min"), F.col(f"{m}_max").alias("max"))
                     for m in ("chars", "words")])
    return sizes.agg(*aggs).select(F.explode(rows).alias("r")).select("r.*")


def impact_histogram(labelled: DataFrame, bins: int = config.HISTOGRAM_BINS, col: str = "impact") -> DataFrame:
    """bin, lower, upper, posts for ``bins`` equal bins from min to max, empty bins kept.

    A value falls in [lower, upper); the last bin also holds the maximum.  When
    min = max the range is widened to min - 0.5 .. max + 0.5.
    """
    spark = labelled.sparkSession
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    vals = labelled.select(x.alias("x")).where(F.col("x").isNotNull())
    b = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if b is None or b["lo"] is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("posts"))
    lo, hi = float(b["lo"]), float(b["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    lower = lambda i: F.lit(lo) + i.cast("double") * F.lit(w)
    guess = F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int")
    # Correct the guess against the edges exactly as they are reported.
    idx = (F.when(F.col("x") < lower(guess), guess - 1)
           .when(F.col("x") >= lower(guess + 1), guess + 1).otherwise(guess))
    idx = F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1))
    counts = vals.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("posts"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", lower(F.col("bin")).alias("lower"), lower(F.col("bin") + 1).alias("upper"),
                    F.coalesce("posts", F.lit(0)).cast("long").alias("posts"))
            .orderBy("bin"))


def impact_boxplot(labelled: DataFrame, col: str = "impact", key: str = "post_id") -> DataFrame:
    """kind, post_id, value: quartiles, whiskers (1.5 IQR) and one row per outlier."""
    spark = labelled.sparkSession
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    vals = labelled.select(F.col(key).alias("post_id"), x.alias("x")).where(F.col("x").isNotNull())
    q = vals.agg(F.percentile("x", F.lit(QUARTILES)).alias("q")).first()["q"]
    schema = "kind string, post_id bigint, value double"
    if q is None:
        return spark.createDataFrame([], schema)
    q25, med, q75 = (float(v) for v in q)
    iqr = q75 - q25
    lo_fence, hi_fence = q25 - 1.5 * iqr, q75 + 1.5 * iqr
    wk = vals.agg(F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("lo"),
                  F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("hi")).first()
    stats = spark.createDataFrame(
        [("q25", None, q25), ("median", None, med), ("q75", None, q75),
         ("whisker_low", None, wk["lo"]), ("whisker_high", None, wk["hi"])], schema)
    outliers = (vals.where((F.col("x") < F.lit(wk["lo"])) | (F.col("x") > F.lit(wk["hi"])))
                .select(F.lit("outlier").alias("kind"), "post_id", F.col("x").alias("value")))
    return stats.unionByName(outliers)


def correlation_pairs(df: DataFrame, cols: list[str], drop_constant: bool = False) -> DataFrame:
    """col_a, col_b, corr for every ordered pair of ``cols`` (diagonal included), one pass.

    Pearson over rows where both are non-null; null for fewer than two rows or a
    constant column.  With ``drop_constant`` columns with fewer than two distinct values
    are left out entirely.
    """
    aggs, entries = [], []
    alias = {c: f"__c{i}" for i, c in enumerate(cols)}
    src = df.select(*[F.col(f"`{c}`").cast("double").alias(alias[c]) for c in cols])
    for i, a in enumerate(cols):
        aggs += [F.min(alias[a]).alias(f"__min{i}"), F.max(alias[a]).alias(f"__max{i}")]
        for j in range(i, len(cols)):
            aggs.append(safe_corr(alias[a], alias[cols[j]]).alias(f"__r{i}_{j}"))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = (i, j) if i <= j else (j, i)
            keep = F.lit(True)
            if drop_constant:
                keep = ((F.col(f"__min{i}") < F.col(f"__max{i}")) & (F.col(f"__min{j}") < F.col(f"__max{j}")))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.col(f"__r{lo}_{hi}").alias("corr"), keep.alias("keep")))
    return (src.agg(*aggs).select(F.explode(F.array(*entries)).alias("e"))
            .where(F.coalesce(F.col("e.keep"), F.lit(False)))
            .select("e.col_a", "e.col_b", "e.corr"))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def weighted_correlation(df: DataFrame, x: str, y: str, w: str) -> DataFrame:
    """x, y, weight, n, corr: Pearson correlation with weights normalised to sum 1.

    Rows with a null x, y or weight are skipped; null when either column is
    constant or the weights sum to 0.
    """
    rows = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
                     F.col(w).cast("double").alias("w")).dropna()
    means = rows.agg(F.try_divide(F.sum(F.col("w") * F.col("x")), F.sum("w")).alias("mx"),
                     F.try_divide(F.sum(F.col("w") * F.col("y")), F.sum("w")).alias("my")).first()
    dx, dy = F.col("x") - F.lit(means["mx"]), F.col("y") - F.lit(means["my"])
    s = rows.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("w") * dx * dy).alias("cov"), F.sum(F.col("w") * dx * dx).alias("vx"),
        F.sum(F.col("w") * dy * dy).alias("vy"), (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"))
    r = F.when(F.col("x_varies") & F.col("y_varies"),
               F.try_divide(F.col("cov"), F.sqrt(F.col("vx")) * F.sqrt(F.col("vy"))))
    return s.select(F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit(w).alias("weight"), "n",
                    F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("corr"))


def approx_quantiles(df: DataFrame, col: str = "impact",
                     probabilities: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """p, value, n: approximate percentiles (rank error at most n / accuracy) and exact n."""
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    ps = [float(p) for p in probabilities]
    agg = df.agg(F.percentile_approx(x, F.lit(ps), accuracy).alias("v"), F.count(x).alias("n"))
    rows = F.arrays_zip(F.lit(ps).cast("array<double>").alias("p"), F.col("v").alias("value"))
    return agg.select(F.explode(rows).alias("r"), "n").select("r.p", "r.value", "n")


# Reference SQL (DuckDB) over the labelled rows (see ``operators.dataset``).
DESCRIBE_IMPACT_SQL = f"""WITH {COMPLETE_CTE}
SELECT count(impact) AS n, avg(impact) AS mean, stddev_samp(impact) AS std, min(impact) AS min,
  quantile_cont(impact, 0.25) AS q25, quantile_cont(impact, 0.5) AS median,
  quantile_cont(impact, 0.75) AS q75, max(impact) AS max
FROM labelled"""

TEXT_STATISTICS_SQL = rf"""WITH {COMPLETE_CTE},
sizes AS (
  SELECT CAST(length(clean_text) AS BIGINT) AS chars,
    CAST(len(list_filter(regexp_split_to_array(clean_text, '{tx.WS}+'), lambda w: w <> '')) AS BIGINT) AS words
  FROM labelled
)
SELECT 'chars' AS measure, avg(chars) AS mean, quantile_cont(chars, 0.5) AS median, min(chars) AS min,
  max(chars) AS max FROM sizes
UNION ALL
SELECT 'words', avg(words), quantile_cont(words, 0.5), min(words), max(words) FROM sizes"""

IMPACT_HISTOGRAM_SQL = f"""WITH {COMPLETE_CTE},
vals AS (SELECT impact AS x FROM labelled WHERE impact IS NOT NULL),
bounds AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals
),
edges AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + CAST(i AS DOUBLE) * ((hi - lo) / 50) AS lower,
    lo + CAST(i + 1 AS DOUBLE) * ((hi - lo) / 50) AS upper
  FROM bounds, range(50) r(i)
)
SELECT e.bin, e.lower, e.upper, count(v.x) AS posts
FROM edges e LEFT JOIN vals v ON v.x >= e.lower AND (v.x < e.upper OR e.bin = 49)
GROUP BY e.bin, e.lower, e.upper"""

PROFILE_COLUMNS_SQL = f"""WITH {COMPLETE_CTE},
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE post_id IS NULL) AS post_id, count(*) FILTER (WHERE ts IS NULL) AS ts,
    count(*) FILTER (WHERE clean_text IS NULL) AS clean_text, count(*) FILTER (WHERE topics IS NULL) AS topics,
    count(*) FILTER (WHERE is_noise IS NULL) AS is_noise,
    count(*) FILTER (WHERE impact IS NULL OR isnan(impact)) AS impact,
    count(*) FILTER (WHERE target IS NULL) AS target
  FROM labelled
)
SELECT 'post_id' AS "column", 'bigint' AS type, post_id AS nulls, n AS rows FROM c
UNION ALL SELECT 'ts', 'timestamp', ts, n FROM c
UNION ALL SELECT 'clean_text', 'string', clean_text, n FROM c
UNION ALL SELECT 'topics', 'array<string>', topics, n FROM c
UNION ALL SELECT 'is_noise', 'int', is_noise, n FROM c
UNION ALL SELECT 'impact', 'double', impact, n FROM c
UNION ALL SELECT 'target', 'int', target, n FROM c"""
