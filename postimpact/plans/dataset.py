"""Jobs that clean posts, match them to bars and build the dataset table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postimpact import config
from postimpact.operators import cleaning as cl
from postimpact.operators import market as mk
from postimpact.operators import topics as tp
from postimpact.operators.dataset import noise_share, read_dataset, write_dataset
from postimpact.plans.common import dataset, report
from postimpact.session import new_work_dir
from postimpact.sources import tables as tb


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.parse_timestamps(tb.read_posts(spark, data_dir))


def posts_since(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.posts_since(cl.parse_timestamps(tb.read_posts(spark, data_dir)))


def drop_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.drop_reposts(tb.read_posts(spark, data_dir))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.strip_urls(tb.read_posts(spark, data_dir))


def drop_short_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.drop_short_posts(cl.strip_urls(tb.read_posts(spark, data_dir)))


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.clean_posts(tb.read_posts(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.normalize_text(clean_posts(spark, data_dir))


def flag_noise_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.flag_noise_phrases(clean_posts(spark, data_dir), tb.read_lexicon(spark, data_dir))


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.tag_topics(clean_posts(spark, data_dir), tb.read_lexicon(spark, data_dir))


def post_rejections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every rejected post with its reason to a quarantine table; write counts per reason."""
    out = out_dir or new_work_dir(spark, "quarantine")
    cl.post_rejections(tb.read_posts(spark, data_dir)).write.mode("overwrite").parquet(out)
    quarantine = spark.read.parquet(out)
    report(cl.rejection_counts(quarantine), f"{out}-counts")
    return quarantine


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.bar_returns(tb.read_bars(spark, data_dir))


def validate_price_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bars failing a check; counts per check and symbol are written to ``out_dir``."""
    problems = mk.validate_price_bars(
        tb.read_named(spark, data_dir, "price_bars").select("symbol", "bar_ts", "close")
        .unionByName(tb.read_named(spark, data_dir, "index_bars").select("symbol", "bar_ts", "close")))
    report(mk.check_counts(problems), out_dir or new_work_dir(spark, "bar-checks"))
    return problems


def attach_market_impact(spark: SparkSession, data_dir: str, symbol: str = config.MAIN_SYMBOL) -> DataFrame:
    bars = tb.read_bars(spark, data_dir).where(F.col("symbol") == symbol)
    matched = mk.attach_market_impact(clean_posts(spark, data_dir), mk.bar_returns_detail(bars), symbol)
    return matched.select("post_id", "ts", "bar_ts", "impact")


def multi_symbol_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = mk.attach_market_impact(clean_posts(spark, data_dir),
                                      mk.bar_returns_detail(tb.read_bars(spark, data_dir)), symbol=None)
    return matched.select("post_id", "symbol", "bar_ts", "impact")


def build_post_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the dataset, write it as a table, write the noise / signal split beside it, return the table."""
    out = out_dir or new_work_dir(spark, "dataset")
    write_dataset(dataset(spark, data_dir), out)
    table = read_dataset(spark, out)
    report(noise_share(table), f"{out}-noise-share")
    return table


def import_raw_posts(spark: SparkSession, export: str, quarantine: str | None = None) -> DataFrame:
    """Posts of a text export; lines that are not posts go to a quarantine table with the reason."""
    posts, skipped = tb.read_raw_export(spark, export)
    report(skipped, quarantine or new_work_dir(spark, "skipped-lines"))
    return posts
