"""Input loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postimpact import config
from postimpact.operators.dataset import build_dataset
from postimpact.operators.labels import label_direction
from postimpact.session import written
from postimpact.sources import tables as tb



def dataset(spark: SparkSession, data_dir: str, symbol: str = config.MAIN_SYMBOL) -> DataFrame:
    """The dataset of cleaned, matched, tagged posts, as a lazy plan."""
    return build_dataset(tb.read_posts(spark, data_dir), tb.read_bars(spark, data_dir),
                         tb.read_lexicon(spark, data_dir), symbol=symbol)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete dataset rows with the three-class target."""
    return label_direction(dataset(spark, data_dir))


def labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows written once (see ``written``): for multi-pass jobs."""
    return written(labelled(spark, data_dir), "labelled")


def report(df: DataFrame, path: str) -> None:
    """Write a summary table, whole, beside the job's output."""
    df.write.mode("overwrite").parquet(path)
