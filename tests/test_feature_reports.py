"""Feature selection, scaling, correlations, box plot, flags and sentence vectors against plain Python."""

from __future__ import annotations

import math
from statistics import fmean, pstdev

import numpy as np
import pytest

from postimpact.operators import features as ft
from postimpact.operators import stats as st
from postimpact.operators import vectors as vc
from postimpact.operators.labels import coerce_noise_flag

FEATURES = "post_id long, target int, a int, b double, name string, same double, top_topic_flags array<int>"
ROWS = [(i, i % 3 - 1, i * i % 11, None if i == 4 else math.sin(i), "x", 2.0, [i % 2, 1]) for i in range(40)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, FEATURES).cache()


def test_selected_columns_are_the_numeric_ones_in_order(table):
    got = ft.select_feature_columns(table, ["has_X", "has_Y,Z"]).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(1, "a"), (2, "b"), (3, "same"), (4, "has_X"), (5, "has_Y,Z")]


def test_scaling_uses_training_rows_alone(spark, table):
    split = spark.createDataFrame([(i, i % 4 == 0) for i in range(40)], "post_id long, is_test boolean")
    got = {(r.post_id, r.feature): (r.is_test, r.value) for r in vc.standardize_long(table.drop("top_topic_flags"), split).collect()}
    for k, name in ((2, "a"), (5, "same")):
        known = [r[k] for r in ROWS if r[0] % 4]
        for r in ROWS:
            want = (r[k] - fmean(known)) / (pstdev(known) or 1)
            assert got[r[0], name] == (r[0] % 4 == 0, pytest.approx(want))


def test_correlations_skip_missing_pairs_and_constants(table):
    got = {(r.col_a, r.col_b): r.corr for r in st.correlation_pairs(table, ["a", "b", "same"]).collect()}
    pairs = np.array([(r[2], r[3]) for r in ROWS if r[3] is not None])
    assert got["a", "b"] == got["b", "a"] == pytest.approx(np.corrcoef(pairs.T)[0, 1])
    assert got["a", "a"] == pytest.approx(1) and got["a", "same"] is None and got["same", "same"] is None


def test_whiskers_end_at_values_within_reach(spark):
    values = [1.0, 2.0, 2.5, 3.0, 4.0, 5.0, 30.0, -40.0, float("nan"), None]
    rows = st.impact_boxplot(spark.createDataFrame(list(enumerate(values)), "post_id long, impact double")).collect()
    low, middle, high = np.percentile(values[:8], [25, 50, 75])
    inside = [v for v in values[:8] if low - 1.5 * (high - low) <= v <= high + 1.5 * (high - low)]
    assert {(r.kind, r.post_id): r.value for r in rows} == {
        ("q25", None): low, ("median", None): middle, ("q75", None): high, ("whisker_low", None): min(inside),
        ("whisker_high", None): max(inside), ("outlier", 6): 30.0, ("outlier", 7): -40.0}
    assert st.impact_boxplot(spark.createDataFrame([], "post_id long, impact double")).count() == 0


def test_stored_flags_come_back_whatever_their_form(spark):
    forms = {"1": 1, "1.0": 1, "1.9": 1, " TRUE ": 1, "Yes": 1, "0": 0, "2": 0, "0.9": 0, "-1": 0, "no": 0, "NaN": 0, "": 0, "x": 0, None: 0}
    rows = spark.createDataFrame([(f,) for f in forms], "stored string")
    assert {r.stored: r.flag for r in rows.select("stored", coerce_noise_flag("stored").alias("flag")).collect()} == forms


def test_scoring_features_use_letters_for_words_and_raw_text_for_marks(spark):
    text = "WOW, it's 5% up!\tÀ?"
    rows = spark.createDataFrame([(1, None, None, text), (1, None, None, text), (2, None, None, None), (3, None, None, "123!")],
                                 "request_id long, requested_at timestamp, model_name string, text string")
    got = {r.request_id: r for r in ft.letters_only_features(rows).collect()}
    assert got[1].letters == "wow its  up\t" and (got[1].text_length, got[1].word_count) == (12, 3)
    assert got[1].avg_word_length == 12 / 4 and got[1].uppercase_ratio == pytest.approx(4 / len(text))
    assert (got[1].exclamation_count, got[1].question_count, got[1].has_all_caps_word) == (1, 1, 1)
    assert (got[2].letters, got[2].uppercase_ratio, got[3].avg_word_length, got[3].exclamation_count) == ("", 0.0, 0.0, 1)


def test_sentences_on_one_subject_are_nearer_than_others(spark):
    """Made-up vectors: every word leans the same way, and common words say nothing."""
    rng = np.random.RandomState(1)
    lean, money, sport = rng.normal(size=(3, 12))
    words = {w: 4 * lean + s + 0.2 * rng.normal(size=12) for s, names in ((money, "bank loan rate"), (sport, "goal match team")) for w in names.split()}
    words["the"] = 9 * lean + rng.normal(size=12)
    vectors = spark.createDataFrame([(w, v.tolist()) for w, v in words.items()], "word string, vector array<float>")
    texts = ["the bank the loan", "the rate the the bank", "loan rate", "the goal the team", "match team the", "the goal match the the", "unknown words", None]
    found = vc.word_sentence_embeddings(spark.createDataFrame(list(enumerate(texts)), "post_id long, clean_text string"), vectors)
    e = {r.post_id: np.array(r.embedding) for r in found.collect()}
    near = lambda a, b: e[a] @ e[b] / np.linalg.norm(e[a]) / np.linalg.norm(e[b])
    alike = [near(a, b) for g in ([0, 1, 2], [3, 4, 5]) for a in g for b in g if a < b]
    assert min(alike) > max(near(a, b) for a in (0, 1, 2) for b in (3, 4, 5))
    assert not e[6].any() and not e[7].any()
