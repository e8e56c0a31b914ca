"""Jobs that evaluate stored model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postimpact import config
from postimpact.operators import cleaning as cl
from postimpact.operators import effects as fx
from postimpact.operators import evaluation as ev
from postimpact.operators import market as mk
from postimpact.sources import tables as tb


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(tb.read_model_outputs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(tb.read_model_outputs(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(tb.read_model_outputs(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_summary(tb.read_model_outputs(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.compare_models(tb.read_model_outputs(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_leaderboard(tb.read_model_outputs(spark, data_dir))


def decide_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decide_direction(tb.read_model_outputs(spark, data_dir))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_calibration(tb.read_model_outputs(spark, data_dir))


def backtest_calls(spark: SparkSession, data_dir: str, symbol: str = config.MAIN_SYMBOL) -> DataFrame:
    """Each model's stored calls as trades on the bar after the matched one, against holding the index."""
    returns = mk.bar_returns_detail(tb.read_bars(spark, data_dir).where(F.col("symbol") == symbol))
    matched = mk.attach_market_impact(cl.clean_posts(tb.read_posts(spark, data_dir)), returns, symbol)
    return fx.backtest_calls(decide_direction(spark, data_dir), matched, returns)
