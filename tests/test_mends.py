"""Results that must not depend on clocks, formats, scales or the order of training."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from postimpact.operators import market as mk
from postimpact.operators import registry as rg
from postimpact.operators.dataset import DATASET_COLUMNS, read_dataset, write_dataset
from postimpact.operators.stats import weighted_correlation
from postimpact.session import new_work_dir

POST = (1, "a", "2025-03-05T14:07:00.123456Z", "some text", "some text", ["ECONOMY"], 0, 0.5)


@pytest.fixture
def posts(spark):
    schema = "post_id long, author string, ts string, text string, clean_text string, topics array<string>, is_noise int, impact double"
    return spark.createDataFrame([POST], schema).selectExpr(
        *("cast(ts as timestamp) as ts" if c == "ts" else c for c in DATASET_COLUMNS))


def test_context_starts_at_midnight_utc_on_any_clock(spark, posts, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        low, high = mk.context_window(posts, 2)
    finally:
        monkeypatch.undo()
        time.tzset()
    at = [dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc).timestamp() * 1e6 for day in (3, 7)]
    assert [low, high] == at


def test_csv_keeps_microseconds(spark, posts):
    path = new_work_dir(spark, "csv")
    write_dataset(posts, path, "csv")
    assert read_dataset(spark, path, "csv").selectExpr("unix_micros(ts) % 1000000").first()[0] == 123456


def test_weighted_correlation_of_tiny_values(spark):
    rows = [(i * 1e-12, i * 1e-12, 1.0 + i) for i in range(9)]
    table = spark.createDataFrame(rows, "x double, y double, w double")
    assert weighted_correlation(table, "x", "y", "w").first()["corr"] == pytest.approx(1.0)
    assert weighted_correlation(table.selectExpr("0.1D as x", "y", "w"), "x", "y", "w").first()["corr"] is None


@pytest.mark.parametrize("order", [("first", "second"), ("second", "first")])
def test_one_best_model_in_any_order(spark, order):
    root = new_work_dir(spark, "registry")
    assert rg.best_model_name(spark, root) is None
    for name in order:
        rg.write_card(spark, root, name, ["text"], 0.5, {"first": 0.4, "second": 0.6}[name], is_best=True)
    assert rg.best_model_name(spark, root) == "second"
