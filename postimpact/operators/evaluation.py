"""Evaluation of class predictions: confusion matrix, per-class report, metrics,
error summary, model comparison, leaderboard and the bearish / bullish call.

Input rows are (model, post_id, target, prediction[, probabilities]).  Everything is
derived from one aggregate per model that counts the nine (true, predicted) cells in
a single pass with map-side partial aggregation, so a model with billions of
predictions still ends as one small row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postimpact import config

CLASSES = [-1, 0, 1]


def _cell(t: int, p: int) -> str:
    return f"c_{t + 1}{p + 1}"


def distinct_outputs(outputs: DataFrame) -> DataFrame:
    """One row per (model, post_id); repeated rows are identical copies."""
    return outputs.select("model", "post_id", "target", "prediction").distinct()


def cell_counts(outputs: DataFrame) -> DataFrame:
    """model + nine columns c_<t><p> (labels shifted by one) counting (target, prediction)."""
    aggs = [F.count_if((F.col("target") == t) & (F.col("prediction") == p)).alias(_cell(t, p))
            for t in CLASSES for p in CLASSES]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    return distinct_outputs(outputs).groupBy("model").agg(*aggs)


def confusion_matrix(outputs: DataFrame) -> DataFrame:
    """model, true_class, predicted_class, posts: all nine cells, zeros included."""
    cells = F.array(*[F.struct(F.lit(t).alias("true_class"), F.lit(p).alias("predicted_class"),
                               F.col(_cell(t, p)).alias("posts")) for t in CLASSES for p in CLASSES])
    return cell_counts(outputs).select("model", F.explode(cells).alias("c")).select("model", "c.*")


def _class_stats(c: int) -> dict[str, Column]:
    tp = F.col(_cell(c, c))
    predicted = sum((F.col(_cell(t, c)) for t in CLASSES), F.lit(0))
    actual = sum((F.col(_cell(c, p)) for p in CLASSES), F.lit(0))
    precision = F.coalesce(F.try_divide(tp.cast("double"), predicted), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp.cast("double"), actual), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0))
    seen = (predicted + actual) > 0
    return {"precision": precision, "recall": recall, "f1": f1, "support": actual, "seen": seen}


def _per_class(counts: DataFrame) -> DataFrame:
    """model, target, precision, recall, f1, support, seen: one row per model and class."""
    rows = []
    for c in CLASSES:
        s = _class_stats(c)
        rows.append(F.struct(F.lit(c).alias("target"), s["precision"].alias("precision"),
                             s["recall"].alias("recall"), s["f1"].alias("f1"),
                             s["support"].cast("long").alias("support"), s["seen"].alias("seen")))
    return counts.select("model", "rows", F.explode(F.array(*rows)).alias("k")).select("model", "rows", "k.*")


def classification_metrics(outputs: DataFrame) -> DataFrame:
    """model, accuracy, macro and support-weighted precision, recall and F1.

    Macro averages the classes seen in target or prediction; 0 on zero division.
    """
    counts = cell_counts(outputs)
    correct = sum((F.col(_cell(c, c)) for c in CLASSES), F.lit(0))
    stats = {c: _class_stats(c) for c in CLASSES}
    n_seen = sum((stats[c]["seen"].cast("int") for c in CLASSES), F.lit(0))
    total = F.col("rows")
    out = [F.col("model"), F.coalesce(F.try_divide(correct.cast("double"), total), F.lit(0.0)).alias("accuracy")]
    for m in ("precision", "recall", "f1"):
        macro = sum((F.when(stats[c]["seen"], stats[c][m]).otherwise(F.lit(0.0)) for c in CLASSES), F.lit(0.0))
        out.append(F.coalesce(F.try_divide(macro, n_seen), F.lit(0.0)).alias(f"{m}_macro"))
    for m in ("precision", "recall", "f1"):
        weighted = sum((stats[c][m] * stats[c]["support"] for c in CLASSES), F.lit(0.0))
        out.append(F.coalesce(F.try_divide(weighted, total), F.lit(0.0)).alias(f"{m}_weighted"))
    return counts.select(*out)


def classification_report(outputs: DataFrame, digits: int = 4) -> DataFrame:
    """model, class_name, precision, recall, f1, support: seen classes plus 'macro avg'
    and 'weighted avg', rounded to ``digits``."""
    per = _per_class(cell_counts(outputs)).where("seen")
    names = F.create_map(*[x for k, v in config.CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    classes = per.select("model", names[F.col("target")].alias("class_name"), F.col("target").alias("order"),
                         "precision", "recall", "f1", "support")
    avgs = per.groupBy("model").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("s"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    w = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("s")), F.lit(0.0))
    macro = avgs.select("model", F.lit("macro avg").alias("class_name"), F.lit(2).alias("order"),
                        F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                        F.col("s").alias("support"))
    weighted = avgs.select("model", F.lit("weighted avg").alias("class_name"), F.lit(3).alias("order"),
                           w("wp").alias("precision"), w("wr").alias("recall"), w("wf").alias("f1"),
                           F.col("s").alias("support"))
    allrows = classes.unionByName(macro).unionByName(weighted)
    return (allrows.orderBy("model", "order")
            .select("model", "class_name", F.round("precision", digits).alias("precision"),
                    F.round("recall", digits).alias("recall"), F.round("f1", digits).alias("f1"),
                    F.col("support").cast("long").alias("support")))


def error_summary(outputs: DataFrame) -> DataFrame:
    """model, correct, wrong, correct_pct, wrong_pct."""
    counts = cell_counts(outputs)
    correct = sum((F.col(_cell(c, c)) for c in CLASSES), F.lit(0))
    return (counts.select("model", correct.alias("correct"), (F.col("rows") - correct).alias("wrong"), "rows")
            .select("model", "correct", "wrong",
                    F.coalesce(F.try_divide(F.col("correct") * 100.0, F.col("rows")), F.lit(0.0)).alias("correct_pct"),
                    F.coalesce(F.try_divide(F.col("wrong") * 100.0, F.col("rows")), F.lit(0.0)).alias("wrong_pct")))


def compare_models(outputs: DataFrame) -> DataFrame:
    """model, accuracy, weighted precision, recall, F1 and rank by accuracy (ties by model)."""
    m = classification_metrics(outputs)
    # One row per model: a handful of rows in one window partition.
    w = Window.orderBy(F.desc("accuracy"), F.asc("model"))
    return m.select("model", "accuracy", "precision_weighted", "recall_weighted", "f1_weighted",
                    F.row_number().over(w).cast("int").alias("rank"))


def model_leaderboard(outputs: DataFrame) -> DataFrame:
    """model, f1_weighted, rank (ties by model), is_best on rank 1."""
    m = classification_metrics(outputs)
    w = Window.orderBy(F.desc("f1_weighted"), F.asc("model"))
    ranked = m.select("model", "f1_weighted", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.withColumn("is_best", F.col("rank") == 1)


def model_calibration(outputs: DataFrame, bins: int = 10) -> DataFrame:
    """model, bin, lower, upper, rows, mean_confidence, accuracy, gap.

    A stored prediction's confidence is its highest class probability.  Predictions
    are grouped per model into ``bins`` equal confidence bins over [0, 1] (1.0 falls in
    the last); accuracy is the share whose prediction equals the target and gap =
    accuracy - mean_confidence, so a well calibrated model has gaps near 0.  Rows
    without probabilities are left out; repeated rows count once.
    """
    conf = F.array_max("probabilities")
    rows = (outputs.select("model", "post_id", "target", "prediction", conf.alias("confidence"))
            .where(F.col("confidence").isNotNull() & ~F.isnan("confidence"))
            .distinct())
    b = F.least(F.greatest(F.floor(F.col("confidence") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (rows.groupBy("model", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("confidence").alias("mean_confidence"),
                 F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"))
            .select("model", "bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"), "rows", "mean_confidence",
                    "accuracy", (F.col("accuracy") - F.col("mean_confidence")).alias("gap")))


def call_columns(probabilities="probabilities", prediction="prediction",
                 margin: float = config.TOO_CLOSE_MARGIN) -> dict[str, Column]:
    """p_drop, p_rise, call, too_close, confidence from a probability array and a class.

    With three probabilities p_drop is the first and p_rise the last; with two, the
    first and second; otherwise both 0.  A call closer than ``margin`` is 'uncertain'.
    Confidence is 100 x max(p_drop, p_rise), rounded to one decimal.
    """
    p = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    size = F.coalesce(F.size(p), F.lit(-1))
    p_drop = F.when(size.isin(2, 3), F.element_at(p, 1)).otherwise(F.lit(0.0))
    p_rise = (F.when(size == 3, F.element_at(p, 3)).when(size == 2, F.element_at(p, 2))
              .otherwise(F.lit(0.0)))
    p_drop, p_rise = F.coalesce(p_drop, F.lit(0.0)), F.coalesce(p_rise, F.lit(0.0))
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    base = (F.when(pred == -1, "bearish").when(pred == 0, "uncertain").when(pred == 1, "bullish")
            .otherwise("unknown"))
    too_close = F.abs(p_rise - p_drop) < margin
    return {"p_drop": p_drop, "p_rise": p_rise,
            "call": F.when(too_close, F.lit("uncertain")).otherwise(base),
            "too_close": too_close,
            "confidence": F.round(F.greatest(p_drop, p_rise) * 100.0, 1)}


def decide_direction(outputs: DataFrame) -> DataFrame:
    """model, post_id, p_drop, p_rise, call, too_close, confidence per stored prediction."""
    rows = outputs.select("model", "post_id", "prediction", "probabilities").distinct()
    cols = call_columns()
    return rows.select("model", "post_id", *[cols[n].alias(n) for n in
                                             ("p_drop", "p_rise", "call", "too_close", "confidence")])


# Reference SQL (DuckDB) over model_outputs.
CELL_COUNTS_CTE = """o AS (SELECT DISTINCT model, post_id, target, prediction FROM model_outputs),
cells AS (
  SELECT m.model, t.c AS true_class, p.c AS predicted_class,
    (SELECT count(*) FROM o WHERE o.model = m.model AND o.target = t.c AND o.prediction = p.c) AS posts
  FROM (SELECT DISTINCT model FROM o) m, (VALUES (-1), (0), (1)) t(c), (VALUES (-1), (0), (1)) p(c)
)"""

CONFUSION_MATRIX_SQL = f"WITH {CELL_COUNTS_CTE} SELECT model, true_class, predicted_class, posts FROM cells"

PER_CLASS_CTE = f"""{CELL_COUNTS_CTE},
per_class AS (
  SELECT model, k AS target,
    sum(posts) FILTER (WHERE true_class = k AND predicted_class = k) AS tp,
    sum(posts) FILTER (WHERE predicted_class = k) AS predicted,
    sum(posts) FILTER (WHERE true_class = k) AS support
  FROM cells, (VALUES (-1), (0), (1)) kk(k) GROUP BY model, k
),
per_class_stats AS (
  SELECT model, target, support, predicted + support > 0 AS seen,
    coalesce(tp::DOUBLE / nullif(predicted, 0), 0) AS precision,
    coalesce(tp::DOUBLE / nullif(support, 0), 0) AS recall
  FROM per_class
),
per_class_f1 AS (
  SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM per_class_stats
)"""

CLASSIFICATION_METRICS_SQL = f"""WITH {PER_CLASS_CTE}
SELECT f.model,
  (SELECT count(*) FILTER (WHERE target = prediction)::DOUBLE / count(*) FROM o WHERE o.model = f.model) AS accuracy,
  avg(precision) FILTER (WHERE seen) AS precision_macro,
  avg(recall) FILTER (WHERE seen) AS recall_macro,
  avg(f1) FILTER (WHERE seen) AS f1_macro,
  sum(precision * support) / sum(support) AS precision_weighted,
  sum(recall * support) / sum(support) AS recall_weighted,
  sum(f1 * support) / sum(support) AS f1_weighted
FROM per_class_f1 f GROUP BY f.model"""

CLASSIFICATION_REPORT_SQL = f"""WITH {PER_CLASS_CTE}
SELECT model, CASE target WHEN -1 THEN 'Drop' WHEN 0 THEN 'Noise' ELSE 'Rise' END AS class_name,
  round(precision, 4) AS precision, round(recall, 4) AS recall, round(f1, 4) AS f1, support
FROM per_class_f1 WHERE seen
UNION ALL
SELECT model, 'macro avg', round(avg(precision), 4), round(avg(recall), 4), round(avg(f1), 4), sum(support)
FROM per_class_f1 WHERE seen GROUP BY model
UNION ALL
SELECT model, 'weighted avg', round(sum(precision * support) / sum(support), 4),
  round(sum(recall * support) / sum(support), 4), round(sum(f1 * support) / sum(support), 4), sum(support)
FROM per_class_f1 WHERE seen GROUP BY model"""

ERROR_SUMMARY_SQL = """WITH o AS (SELECT DISTINCT model, post_id, target, prediction FROM model_outputs)
SELECT model, count(*) FILTER (WHERE target = prediction) AS correct,
  count(*) FILTER (WHERE target <> prediction) AS wrong,
  100.0 * count(*) FILTER (WHERE target = prediction) / count(*) AS correct_pct,
  100.0 * count(*) FILTER (WHERE target <> prediction) / count(*) AS wrong_pct
FROM o GROUP BY model"""

COMPARE_MODELS_SQL = f"""WITH m AS ({CLASSIFICATION_METRICS_SQL})
SELECT model, accuracy, precision_weighted, recall_weighted, f1_weighted,
  CAST(row_number() OVER (ORDER BY accuracy DESC, model) AS INTEGER) AS rank FROM m"""

MODEL_LEADERBOARD_SQL = f"""WITH m AS ({CLASSIFICATION_METRICS_SQL}),
r AS (SELECT model, f1_weighted, CAST(row_number() OVER (ORDER BY f1_weighted DESC, model) AS INTEGER) AS rank FROM m)
SELECT model, f1_weighted, rank, rank = 1 AS is_best FROM r"""

DECIDE_DIRECTION_SQL = """WITH o AS (SELECT DISTINCT model, post_id, prediction, probabilities FROM model_outputs),
p AS (
  SELECT model, post_id, prediction,
    CASE WHEN len(probabilities) IN (2, 3) THEN coalesce(probabilities[1], 0.0) ELSE 0.0 END AS p_drop,
    CASE WHEN len(probabilities) = 3 THEN coalesce(probabilities[3], 0.0)
         WHEN len(probabilities) = 2 THEN coalesce(probabilities[2], 0.0) ELSE 0.0 END AS p_rise
  FROM o)
SELECT model, post_id, p_drop, p_rise,
  CASE WHEN abs(p_rise - p_drop) < 0.08 THEN 'uncertain'
       WHEN prediction = -1 THEN 'bearish' WHEN prediction = 0 THEN 'uncertain'
       WHEN prediction = 1 THEN 'bullish' ELSE 'unknown' END AS call,
  abs(p_rise - p_drop) < 0.08 AS too_close,
  round(100.0 * greatest(p_drop, p_rise), 1) AS confidence
FROM p"""

MODEL_CALIBRATION_SQL = """WITH o AS (
  SELECT DISTINCT model, post_id, target, prediction, list_max(probabilities) AS confidence FROM model_outputs
),
binned AS (
  SELECT *, least(greatest(CAST(floor(confidence * 10) AS INTEGER), 0), 9) AS bin
  FROM o WHERE confidence IS NOT NULL AND NOT isnan(confidence)
)
SELECT model, bin, bin / 10.0 AS lower, (bin + 1) / 10.0 AS upper, count(*) AS rows,
  avg(confidence) AS mean_confidence, avg(CAST(prediction = target AS DOUBLE)) AS accuracy,
  avg(CAST(prediction = target AS DOUBLE)) - avg(confidence) AS gap
FROM binned GROUP BY model, bin"""
