"""Costly text steps run once per row, and static inputs once per job."""

from __future__ import annotations

import datetime as dt

import pytest
from postimpact.operators.cleaning import clean_rows
from postimpact.operators.dataset import build_dataset, tagged_posts
from postimpact.operators.labels import drop_incomplete, label_direction
from postimpact.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def posts(spark):
    """Posts made up for the test: one that stays, and one for each of three rules that it breaks."""
    rows = [(1, "a", "2025-03-05 10:00:00", "markets rise http://example.test today"), (2, "a", None, "a text without a time"),
            (3, "a", "2025-03-05 10:00:00", "http://example.test short"), (4, "a", "2024-03-05 10:00:00", "a text that is too old")]
    return spark.createDataFrame(rows, "post_id long, author string, raw_ts string, text string")


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame([("topic", "ECONOMY", "markets", 1), ("noise", "noise", "of note", 1)],
                                 "lexicon string, label string, term string, rank int")


def test_links_are_removed_once_per_post(posts):
    clean = clean_rows(posts)
    assert _plan(clean).count("regexp_replace(") == 1
    assert [(r.post_id, r.text) for r in clean.collect()] == [(1, "markets rise  today")]


def test_texts_are_normalised_once_per_post(spark, lexicon):
    rows = spark.createDataFrame([(1, "plain text", 0.5), (2, "☃", 0.5), (3, None, 0.5), (4, "plain text", float("nan"))],
                                 "post_id long, text string, impact double")
    tagged = tagged_posts(rows, lexicon)
    complete = drop_incomplete(tagged)
    assert _plan(complete).count("regexp_replace(") == _plan(tagged).count("regexp_replace(")
    assert complete.columns == tagged.columns and [r.post_id for r in complete.collect()] == [1]


@pytest.mark.parametrize("job", [reports.impact_histogram, reports.impact_boxplot])
def test_impact_statistics_store_no_texts(spark, tmp_path, monkeypatch, job):
    stored = []
    monkeypatch.setattr(reports, "labelled", lambda *_: spark.createDataFrame(
        [(1, "a text made up for the test", 0.5)], "post_id long, clean_text string, impact double"))
    monkeypatch.setattr(reports, "written", lambda df, name: stored.append(df.columns) or df)
    assert job(spark, str(tmp_path)).count() >= 5 and stored == [["post_id", "impact"]]


def test_the_report_stores_what_its_sections_read(spark, posts, lexicon, monkeypatch):
    bars = spark.createDataFrame([("IDXA", dt.datetime(2025, 3, 5, 9), 100.0), ("IDXA", dt.datetime(2025, 3, 5, 11), 101.0)],
                                 "symbol string, bar_ts timestamp, close double")
    stored = []
    monkeypatch.setattr(reports, "labelled", lambda *_: label_direction(build_dataset(posts, bars, lexicon)))
    monkeypatch.setattr(reports.tb, "read_lexicon", lambda *_: lexicon)
    monkeypatch.setattr(reports, "written", lambda df, name: stored.append(df.columns) or df)
    sections = {r.section for r in reports.exploratory_report(spark, "").select("section").distinct().collect()}
    assert len(sections) == 8 and stored == [["post_id", "ts", "clean_text", "topics", "is_noise", "impact", "target"]]
