"""Jobs that follow changes: live matching, corrected bars, drifting features, and the raw text export."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postimpact.operators.corrections import apply_corrections, write_daily
from postimpact.operators.dataset import build_dataset
from postimpact.operators.drift import feature_drift
from postimpact.plans.dataset import import_raw_posts
from postimpact.session import new_work_dir
from postimpact.sources import tables as tb
from postimpact.streaming import live

UTC = dt.timezone.utc
BARS = "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume long"


def hour(h: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(hours=h)


def bar_rows(closes: dict[float, float | None], symbol: str = "IDXA") -> list[tuple]:
    return [(symbol, hour(h), 1.0, None, None, c, 1) for h, c in closes.items()]


def post_rows(hours: dict[int, float]) -> list[tuple]:
    return [(i, "a", hour(h).strftime("%Y-%m-%d %H:%M:%S"), f"markets rally, tariff number {i}", None, hour(h)) for i, h in hours.items()]


CLOSES = {0: 100.0, 1: 101.0, 2: None, 3: 99.0, 5: 102.0, 150: 103.0, 151: 104.0}
HOURS = {1: -1, 2: 0, 3: 0.5, 4: 1.5, 5: 2.5, 6: 3, 7: 4, 8: 20, 9: 100, 10: 150.5, 11: 200}


def expected_status(h: float) -> tuple:
    filled, last, rets = None, None, {}
    for at in sorted(CLOSES):
        last, filled = filled, CLOSES[at] if CLOSES[at] is not None else filled
        rets[at] = None if last is None else (filled / last - 1) * 100
    at = min((b for b in CLOSES if b >= h), default=None)
    if at is None:
        return "waiting", None, None
    if at - h > 96:
        return "expired", None, None
    return ("no_return", None, None) if rets[at] is None else ("matched", hour(at), pytest.approx(rets[at]))


def test_corrected_bars_change_only_the_posts_they_reach(spark, data_root):
    lexicon = tb.read_lexicon(spark, f"{data_root}/sf0.001")
    posts = spark.createDataFrame(post_rows(HOURS), tb.POSTS_SCHEMA)
    bars = spark.createDataFrame(bar_rows({0: None, 1: 101.0, 2: None, 3: 99.0, 5: float("nan"), 150: 103.0, 151: 104.0}), BARS)
    fixes = spark.createDataFrame([("IDXA", hour(0), 100.0), ("IDXA", hour(2), 50.0), ("IDXA", hour(5), None), ("IDXA", hour(7), 9.0),
                                   ("IDXB", hour(3), 1.0)], "symbol string, bar_ts timestamp, close double")
    work = new_work_dir(spark, "corrections-test")
    old = build_dataset(posts, bars, lexicon)
    write_daily(old, f"{work}/table")
    right = bars.join(fixes.select("symbol", "bar_ts", F.col("close").alias("fix")), ["symbol", "bar_ts"], "left").withColumn("close", F.coalesce("fix", "close"))
    before, after = ({r.post_id: r.impact for r in d.collect()} for d in (old, build_dataset(posts, right, lexicon)))
    for run in range(2):
        changes = apply_corrections(f"{work}/table", posts, bars, fixes, lexicon, f"{work}/corrected").collect()
        want = {i: (before.get(i), after.get(i)) for i in before | after if before.get(i) != after.get(i)}
        assert {r.post_id: (r.old_impact, r.new_impact) for r in changes} == (want if run == 0 else {})
        assert {r.post_id: r.impact for r in spark.read.parquet(f"{work}/table").collect()} == after
    assert want and len(want) < len(after)
    assert {(r.old_close, r.new_close) for r in spark.read.parquet(f"{work}/corrected").collect()} == {(None, 100.0), (None, 50.0)}
    # With a close of 0 the bar after it has no return, so the only post of its day leaves the table.
    zero = spark.createDataFrame([("IDXA", hour(150), 0.0)], fixes.schema)
    changes = apply_corrections(f"{work}/table", posts, right, zero, lexicon, f"{work}/corrected").collect()
    assert {r.post_id: r.new_impact for r in changes} == {9: -100.0, 10: None}
    assert {r.post_id for r in spark.read.parquet(f"{work}/table").collect()} == after.keys() - {10}


def test_drift_equals_the_largest_gap_between_both_shares(spark):
    rng = random.Random(5)
    left = [(rng.choice([0.0, 1.0, 1.0, 2.5]), i, None, 1.0) for i in range(60)]
    right = [(rng.choice([0.0, 1.0, 3.0]), i + 20, 4.0, 1.0) for i in range(35)] + [(None, 5, float("nan"), 1.0)]
    names = ["ties", "ranks", "empty", "same"]
    schema = "ties double, ranks int, empty double, same double"
    found = feature_drift(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), names).collect()
    got = {r.feature: r for r in found}
    for k, name in enumerate(names):
        a, b = ([float(r[k]) for r in rows if r[k] is not None and r[k] == r[k]] for rows in (left, right))
        if not a or not b:
            assert got[name].distance is None
            continue
        share = lambda rows, v: sum(x <= v for x in rows) / len(rows)
        assert got[name].distance == pytest.approx(max(abs(share(a, v) - share(b, v)) for v in a + b))
        assert (got[name].known_mean, got[name].new_mean) == (pytest.approx(sum(a) / len(a)), pytest.approx(sum(b) / len(b)))


def test_raw_lines_are_posts_or_quarantined(spark):
    # Lines made up for this test, some deliberately broken.
    lines = ['1|ann|2025-03-01 10:00:00| "quoted" \\ back#slash\t ', "2||x|", "3|ann|now|a|b", "4|ann|now", "", "x|ann|now|text",
             "5|bob|now|line sep\u0085 and é 😀\rreturn"]
    work = new_work_dir(spark, "raw-test")
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.option("lineSep", "\n").text(f"{work}/export")
    posts = import_raw_posts(spark, f"{work}/export", f"{work}/skipped")
    got = {r.post_id: tuple(r)[1:] for r in posts.collect()}
    assert got == {1: ("ann", "2025-03-01 10:00:00", ' "quoted" \\ back#slash\t '), 2: (None, "x", None),
                   5: ("bob", "now", "line sep\u0085 and é 😀\rreturn")}
    assert posts.count() == posts.select("author").count() == 3
    assert sorted(r.reason for r in spark.read.parquet(f"{work}/skipped").collect()) == ["fields", "fields", "fields", "post_id"]
    with pytest.raises(AnalysisException):
        import_raw_posts(spark, f"{work}/missing")
