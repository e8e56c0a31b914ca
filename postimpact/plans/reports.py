"""Jobs of the exploratory and market reports over the dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postimpact import config
from postimpact.operators import cleaning as cl
from postimpact.operators import effects as fx
from postimpact.operators import labels as lb
from postimpact.operators import market as mk
from postimpact.operators import precedents as pc
from postimpact.operators import reports as rp
from postimpact.operators import stats as st
from postimpact.operators import topics as tp
from postimpact.operators import trading_times as tt
from postimpact.operators.features import engineered_columns
from postimpact.operators.dataset import noise_share as noise_share_of
from postimpact.operators.dataset import matched_posts
from postimpact.operators.dataset import topic_cooccurrence as topic_pairs
from postimpact.plans.common import dataset, labelled
from postimpact.plans.dataset import multi_symbol_impact as matched_on_every_symbol
from postimpact.session import written
from postimpact.sources import tables as tb

TOPIC_CORRELATION_COLUMNS = ["is_noise", "impact", "abs_impact", "is_politics", "is_trade", "is_crypto",
                             "is_geopolitics", "is_economy", "is_news_politics", "is_news_trade"]


def noise_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return noise_share_of(dataset(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.drop_incomplete(dataset(spark, data_dir)).select(
        "post_id", "ts", "clean_text", "topics", "is_noise", "impact")


def label_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).select("post_id", "ts", "clean_text", "topics", "is_noise", "impact", "target")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.class_distribution(labelled(spark, data_dir))


def describe_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.describe_impact(labelled(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.profile_columns(label_direction(spark, data_dir))


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.text_statistics(labelled(spark, data_dir))


def _impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id and impact of every labelled post, written once: statistics of impact need no texts."""
    return written(labelled(spark, data_dir).select("post_id", "impact"), "impacts")


def impact_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.impact_histogram(_impacts(spark, data_dir))


def impact_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.impact_boxplot(_impacts(spark, data_dir))


def approx_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_quantiles(dataset(spark, data_dir))


def topic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.topic_flags(dataset(spark, data_dir))


def _high_impact_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return (tp.topic_flags(dataset(spark, data_dir))
            .withColumn("abs_impact", F.abs("impact"))
            .where(F.col("abs_impact") >= config.HIGH_IMPACT_THRESHOLD))


def topic_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.correlation_pairs(_high_impact_flags(spark, data_dir), TOPIC_CORRELATION_COLUMNS,
                                drop_constant=True)


def key_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.key_correlations(tp.topic_flags(dataset(spark, data_dir)))


def weighted_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of impact with the noise, politics and trade flags, each post weighted
    by its |impact|, so large moves count more."""
    flags = tp.topic_flags(dataset(spark, data_dir)).withColumn("abs_impact", F.abs("impact")).cache()
    parts = [st.weighted_correlation(flags, f, "impact", "abs_impact")
             for f in ("is_noise", "is_politics", "is_trade")]
    return reduce(DataFrame.unionByName, parts)


def high_impact_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.high_impact_posts(dataset(spark, data_dir))


def high_impact_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.high_impact_moments(dataset(spark, data_dir))


def impact_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.impact_overview(dataset(spark, data_dir))


def topic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.topic_ranking(dataset(spark, data_dir))


def author_topic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.author_topic_ranking(dataset(spark, data_dir))


def author_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.author_impact_summary(dataset(spark, data_dir))


def topic_impact_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.topic_impact_lift(dataset(spark, data_dir))


def hourly_impact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hourly_impact_profile(dataset(spark, data_dir))


def symbol_impact_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: how the same clean posts move each instrument."""
    return rp.symbol_impact_comparison(matched_on_every_symbol(spark, data_dir))


def author_lead_lag(spark: SparkSession, data_dir: str, symbol: str = config.MAIN_SYMBOL) -> DataFrame:
    """Per author: the move of the matched bar against the move of the bar after it."""
    bars = tb.read_bars(spark, data_dir).where(F.col("symbol") == symbol)
    returns = mk.bar_returns_detail(bars)
    matched = mk.attach_market_impact(cl.clean_posts(tb.read_posts(spark, data_dir)), returns, symbol)
    return rp.author_lead_lag(matched, mk.next_bar_returns(returns))


def author_effect_test(spark: SparkSession, data_dir: str, symbol: str = config.MAIN_SYMBOL) -> DataFrame:
    """Per author: moves of the bars their posts are matched to, against all other bars."""
    returns = mk.bar_returns_detail(tb.read_bars(spark, data_dir).where(F.col("symbol") == symbol))
    matched = mk.attach_market_impact(cl.clean_posts(tb.read_posts(spark, data_dir)), returns, symbol)
    return fx.author_effect_test(matched, returns)


def direction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pairs that set posts before rises apart from posts before drops."""
    return pc.direction_terms(labelled(spark, data_dir))


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and instrument: moves around posts that the main index does not explain."""
    bars = tb.read_bars(spark, data_dir)
    tagged = tp.with_topics(matched_posts(tb.read_posts(spark, data_dir), bars), tb.read_lexicon(spark, data_dir))
    return tt.event_study(tagged, tt.abnormal_moves(mk.bar_returns_detail(bars)))


def price_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading hours for which an instrument has no bar, and the posts that fall into them."""
    return tt.price_bar_gaps(tb.read_bars(spark, data_dir), cl.clean_posts(tb.read_posts(spark, data_dir)))


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of topics on the same post: posts and mean absolute impact."""
    return topic_pairs(dataset(spark, data_dir))


def daily_topic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.daily_topic_impact(dataset(spark, data_dir))


def late_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.late_post_report(tb.read_posts(spark, data_dir))


def chronological_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.chronological_posts(dataset(spark, data_dir))


def _context(spark: SparkSession, data_dir: str) -> DataFrame:
    window = mk.context_window(dataset(spark, data_dir))
    return mk.market_context(tb.read_bars(spark, data_dir), window)


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return _context(spark, data_dir)


def market_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.market_shocks(_context(spark, data_dir))


def shock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.shock_counts(_context(spark, data_dir))


REPORT_SCHEMA = "section string, item string, value double"


def _long(df: DataFrame, section: str, item, value) -> DataFrame:
    return df.select(F.lit(section).alias("section"), F.concat_ws(" / ", *item).alias("item")
                     if isinstance(item, list) else F.col(item).cast("string").alias("item"),
                     F.col(value).cast("double").alias("value"))


def _unpivot(df: DataFrame, section: str, cols: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.lit(section).alias("section"), F.explode(entries).alias("e")).select("section", "e.*")


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """section, item, value: the whole descriptive report of the labelled dataset in one table.

    Sections: noise share, classes, impact statistics, column profile (nulls), text
    statistics, histogram, box plot and correlations.  The labelled rows are written
    once and every section reads the columns that it needs.
    """
    rows = written(labelled(spark, data_dir).select("post_id", "ts", "clean_text", "topics", "is_noise", "impact", "target"), "labelled")
    lexicon = tb.read_lexicon(spark, data_dir)
    parts = [
        _long(noise_share_of(rows), "noise_share", "kind", "pct"),
        _long(st.class_distribution(rows), "class_distribution", "name", "posts"),
        _unpivot(st.describe_impact(rows), "describe_impact", ["n", "mean", "std", "min", "q25", "median", "q75", "max"]),
        _long(st.profile_columns(rows.select("post_id", "ts", "clean_text", "topics", "is_noise", "impact", "target")),
              "profile_nulls", "column", "nulls"),
    ]
    ts_ = st.text_statistics(rows)
    for m in ("mean", "median", "min", "max"):
        parts.append(ts_.select(F.lit("text_statistics").alias("section"),
                                F.concat_ws(" / ", "measure", F.lit(m)).alias("item"), F.col(m).cast("double").alias("value")))
    parts.append(_long(st.impact_histogram(rows), "impact_histogram", "bin", "posts"))
    box = st.impact_boxplot(rows)
    parts.append(box.select(F.lit("impact_boxplot").alias("section"),
                            F.concat_ws(" / ", "kind", F.col("post_id").cast("string")).alias("item"), "value"))
    feats = rows.select("impact", "is_noise", "target",
                        *[c.alias(n) for n, c in engineered_columns(lexicon).items()])
    corr = st.correlation_pairs(feats, st.numeric_columns(feats))
    parts.append(corr.select(F.lit("correlation").alias("section"),
                             F.concat_ws(" / ", "col_a", "col_b").alias("item"), F.col("corr").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """section, item, value: the market analytics run in one table.

    High-impact posts, market context, shocks, topic ranking, topic correlations and
    the overview.  Every section is always there; correlations that are undefined for
    want of posts are null or absent.
    """
    data = dataset(spark, data_dir).cache()
    window = mk.context_window(data)
    context = mk.market_context(tb.read_bars(spark, data_dir), window).cache()
    flags = tp.topic_flags(data).withColumn("abs_impact", F.abs("impact")) \
        .where(F.col("abs_impact") >= config.HIGH_IMPACT_THRESHOLD)
    parts = [
        _unpivot(rp.impact_overview(data).withColumn("first_ts", F.unix_seconds("first_ts"))
                 .withColumn("last_ts", F.unix_seconds("last_ts")), "overview",
                 ["total_posts", "high_impact_posts", "noise_ratio", "mean_abs_impact", "first_ts", "last_ts",
                  "span_days"]),
        _unpivot(mk.shock_counts(context), "shock_counts", ["bars", "drops", "gains"]),
        mk.market_shocks(context).select(F.lit("shock").alias("section"),
                                         F.concat_ws(" / ", F.col("bar_ts").cast("string"), "kind").alias("item"),
                                         F.col("ret").alias("value")),
        _long(tp.topic_ranking(data), "topic_ranking", "topic", "posts"),
        _long(rp.high_impact_moments(data), "high_impact_moments", "ts", "impact"),
        st.correlation_pairs(flags, TOPIC_CORRELATION_COLUMNS, drop_constant=True)
        .select(F.lit("topic_correlation").alias("section"), F.concat_ws(" / ", "col_a", "col_b").alias("item"),
                F.col("corr").alias("value")),
        rp.key_correlations(tp.topic_flags(data)).select(F.lit("key_correlation").alias("section"),
                                                         F.col("flag").alias("item"), F.col("corr").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts)
