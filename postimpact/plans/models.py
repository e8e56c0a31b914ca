"""Jobs that split, vectorise, train, tune, compare and save models.

Models are kept in a registry folder inside the session's warehouse, one per input folder,
so that scoring jobs, also those of later sessions, reuse them instead of training again.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postimpact.operators import evaluation as ev
from postimpact.operators import features as ft
from postimpact.operators import registry as rg
from postimpact.operators import stages as sg
from postimpact.operators import training as tr
from postimpact.operators import vectors as vc
from postimpact.operators.dataset import matched_posts, tagged_posts
from postimpact.operators.labels import label_direction
from postimpact.operators.walkforward import walk_forward
from postimpact.plans.common import labelled, labelled_table
from postimpact.plans.reports import exploratory_report
from postimpact.session import new_work_dir
from postimpact.sources import tables as tb

log = logging.getLogger("postimpact")

METRIC_SCHEMA = "model string, train_rows bigint, test_rows bigint, accuracy double, f1_weighted double"


def registry_root(spark: SparkSession, data_dir: str) -> str:
    """Registry folder of the models trained on ``data_dir``."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/registry-{key}"


def prepare(spark: SparkSession, data_dir: str, work: str | None = None, weighting: str = "balanced") -> tr.TrainingInputs:
    """Write the training rows (split, folds, labels, weights), and the word vectors beside the saved models."""
    work = work or new_work_dir(spark, "training")
    rows = tr.training_rows(labelled_table(spark, data_dir), f"{work}/rows", weighting=weighting).cache()
    vectors_path = f"{registry_root(spark, data_dir)}/word_vectors/{uuid.uuid4().hex[:12]}"
    tb.read_word_vectors(spark, data_dir).write.parquet(vectors_path)
    return tr.TrainingInputs(rows, tb.read_lexicon(spark, data_dir), vectors_path)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.stratified_split(labelled_table(spark, data_dir)).select("post_id", "target", "is_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.class_weights(labelled(spark, data_dir))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.tfidf_vectors(labelled(spark, data_dir))


def mean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.mean_word_vectors(labelled(spark, data_dir), tb.read_word_vectors(spark, data_dir))


def sentence_embeddings(spark: SparkSession, data_dir: str, make_predict_fn=None) -> DataFrame:
    """One vector per post text: by the given encoder, or else from the word vectors."""
    if make_predict_fn:
        return vc.sentence_embeddings(labelled(spark, data_dir), make_predict_fn)
    return vc.word_sentence_embeddings(labelled_table(spark, data_dir), tb.read_word_vectors(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_table(spark, data_dir)
    flags = ft.TopTopicFlags().fit(rows)
    table = ft.build_feature_table(rows, tb.read_lexicon(spark, data_dir), flags)
    return vc.standardize_long(table.drop("top_topic_flags"), vc.stratified_split(rows))


def _metric_rows(spark: SparkSession, inputs: tr.TrainingInputs, trained: list[tr.TrainedModel],
                 names: dict[str, str]) -> DataFrame:
    counts = inputs.rows.agg(F.count_if(~F.col("is_test")).alias("tr"), F.count_if("is_test").alias("te")).first()
    rows = [(names.get(t.name, t.name), counts["tr"], counts["te"], t.metrics["accuracy"], t.metrics["f1_weighted"])
            for t in trained]
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def _save(spark: SparkSession, root: str, trained: list[tr.TrainedModel], best: str | None = None) -> None:
    for t in trained:
        features = ["text", *(c for s in t.model.stages if isinstance(s, sg.NumericFeaturesModel)
                              for c in s.getOrDefault(s.inputCols))]
        rg.save_model(spark, root, t.name, t.model, features, t.metrics["accuracy"], t.metrics["f1_weighted"],
                      is_best=(t.name == best))


def _train_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    inputs = prepare(spark, data_dir)
    names = {f"{kind}_tfidf_num": "tfidf", f"{kind}_vec_num": "word_vectors"}
    trained = tr.train_suite(inputs, names=list(names))
    _save(spark, registry_root(spark, data_dir), trained)
    return _metric_rows(spark, inputs, trained, {n: f"{kind}_{r}" for n, r in names.items()})


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced multinomial logistic regression on TF-IDF or word vectors plus numerics."""
    return _train_kind(spark, data_dir, "logreg")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced random forest of 100 trees on TF-IDF or word vectors plus numerics."""
    return _train_kind(spark, data_dir, "forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class boosting (one 100-stage binary model per class) plus numerics."""
    return _train_kind(spark, data_dir, "boost")


def _suite(spark: SparkSession, data_dir: str):
    work = new_work_dir(spark, "suite")
    inputs = prepare(spark, data_dir, work)
    trained = tr.train_suite(inputs, store_dir=work)
    failed = [n for n, *_ in tr.MODEL_SPECS if n not in {t.name for t in trained}]
    if failed:
        log.warning("models that failed to train: %s", failed)
    return inputs, trained, work


def train_model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven candidates: test accuracy, weighted F1 and rank; predictions are stored."""
    inputs, trained, _ = _suite(spark, data_dir)
    ranked = tr.leaderboard(trained)
    best = ranked[0][1].name if ranked else None
    _save(spark, registry_root(spark, data_dir), trained, best)
    rows = [(t.name, t.metrics["accuracy"], t.metrics["f1_weighted"], r) for r, t in ranked]
    return spark.createDataFrame(rows, "model string, accuracy double, f1_weighted double, rank int")


def tune_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search of the suite's winner; test metrics are filled on the chosen point."""
    inputs, trained, _ = _suite(spark, data_dir)
    ranked = tr.leaderboard(trained)
    if not ranked:
        return spark.createDataFrame([], "model string, params string, cv_f1_weighted double, chosen boolean, "
                                         "test_accuracy double, test_f1_weighted double")
    winner = ranked[0][1]
    results, refit = tr.tune(winner.name, inputs)
    log.info("before tuning %s: %s; after: %s", winner.name, winner.metrics, refit.metrics)
    rows = [(r["model"], r["params"], r["cv_f1_weighted"], r["chosen"],
             refit.metrics["accuracy"] if r["chosen"] else None,
             refit.metrics["f1_weighted"] if r["chosen"] else None) for r in results]
    return spark.createDataFrame(rows, "model string, params string, cv_f1_weighted double, chosen boolean, "
                                       "test_accuracy double, test_f1_weighted double")


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month predicted by a logistic model that learned only from outcomes known before it."""
    bars = tb.read_bars(spark, data_dir)
    matched = tagged_posts(matched_posts(tb.read_posts(spark, data_dir), bars), tb.read_lexicon(spark, data_dir))
    return walk_forward(label_direction(matched), tb.read_lexicon(spark, data_dir), new_work_dir(spark, "monthly-predictions"))


def compare_text_representations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on TF-IDF, word vectors and sentence embeddings, balanced and manual weights."""
    rows = tr.compare_representations(prepare(spark, data_dir))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(rows)],
                                 "representation string, weighting string, accuracy double, f1_weighted double, "
                                 "rank int")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training run: explore, featurise, split, train seven models, tune the
    best, evaluate on test rows and save every model with the best marked."""
    root = registry_root(spark, data_dir)
    work = new_work_dir(spark, "run")
    exploratory_report(spark, data_dir).write.mode("overwrite").parquet(f"{work}/exploratory_report")
    inputs = prepare(spark, data_dir, work)
    trained = tr.train_suite(inputs, store_dir=work)
    ranked = tr.leaderboard(trained)
    if ranked:
        results, refit = tr.tune(ranked[0][1].name, inputs)
        log.info("before tuning: %s; after tuning: %s", ranked[0][1].metrics, refit.metrics)
        spark.createDataFrame(results).write.mode("overwrite").parquet(f"{work}/tuning")
        trained.append(refit)
    order = sorted(range(len(trained)), key=lambda i: (-trained[i].metrics["f1_weighted"], i))
    best = trained[order[0]].name if trained else None
    _save(spark, root, trained, best)
    preds = reduce(DataFrame.unionByName, [t.predictions for t in trained]) if trained else None
    if preds is not None:
        ev.classification_report(preds).write.mode("overwrite").parquet(f"{work}/classification_report")
    test_rows = inputs.rows.where("is_test").count()
    rows = [(t.name, test_rows, t.metrics["accuracy"], t.metrics["precision_weighted"],
             t.metrics["recall_weighted"], t.metrics["f1_weighted"], t.name == best) for t in trained]
    return spark.createDataFrame(rows, "model string, test_rows bigint, accuracy double, precision_weighted double, "
                                       "recall_weighted double, f1_weighted double, is_best boolean")

