"""Saved models: one ``PipelineModel`` folder per model plus a one-row JSON card
(name, feature columns, accuracy, F1, best flag).  The cards of a registry are read as
one catalogue table; models that are missing or fail to load are reported and skipped.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("postimpact")

CARD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1_weighted", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])


def model_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/models/{name}"


def save_model(spark: SparkSession, root: str, name: str, model: PipelineModel, features: list[str],
               accuracy: float, f1: float, is_best: bool = False) -> str:
    """Save the fitted pipeline and its card; returns the model folder."""
    path = model_path(root, name)
    model.write().overwrite().save(f"{path}/pipeline")
    write_card(spark, root, name, features, accuracy, f1, is_best)
    return path


def write_card(spark: SparkSession, root: str, name: str, features: list[str], accuracy: float, f1: float,
               is_best: bool) -> None:
    path = model_path(root, name)
    card = spark.createDataFrame([(name, f"{path}/pipeline", features, float(accuracy), float(f1), bool(is_best))],
                                 CARD_SCHEMA)
    card.coalesce(1).write.mode("overwrite").json(f"{path}/card")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """model, path, features, accuracy, f1_weighted, is_best of every saved card."""
    try:
        return spark.read.schema(CARD_SCHEMA).json(f"{root.rstrip('/')}/models/*/card")
    except Exception as exc:  # no card at all: an empty registry
        log.warning("no model cards under %s: %s", root, exc)
        return spark.createDataFrame([], CARD_SCHEMA)


def load_models(spark: SparkSession, root: str) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Load every catalogued model once.

    Returns the loaded models and a status table (model, path, status, error) in which
    missing or broken models are reported with status 'failed' and are skipped.
    """
    cards = catalog(spark, root).collect()
    loaded: dict[str, PipelineModel] = {}
    status = []
    for c in cards:
        try:
            loaded[c["model"]] = PipelineModel.load(c["path"])
            status.append((c["model"], c["path"], "loaded", None))
        except Exception as exc:  # a broken model is skipped, the rest still load
            log.warning("model %s could not be loaded: %s", c["model"], exc)
            status.append((c["model"], c["path"], "failed", str(exc)))
    table = spark.createDataFrame(status, "model string, path string, status string, error string")
    return loaded, table


def best_model_name(spark: SparkSession, root: str) -> str | None:
    """The saved model with the highest weighted F1, then accuracy, then the first by name.

    It follows from the cards alone, so there is one whatever order models were trained in.
    """
    rows = (catalog(spark, root).orderBy(F.col("f1_weighted").desc_nulls_last(), F.col("accuracy").desc_nulls_last(), "model")
            .select("model").limit(1).collect())
    return rows[0]["model"] if rows else None
