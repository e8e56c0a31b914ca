"""Deleted posts leave every stored table, and stay out."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrameWriter

from postimpact.operators.removal import accepted, add_rows, remove_posts, stored_rows
from postimpact.session import new_work_dir


def test_removal_is_complete_final_and_touches_nothing_else(spark):
    work = new_work_dir(spark, "removal")
    rows = {"posts": [(i % 40, f"text {i}") for i in range(100)] + [(7, None)], "scores": [(3, "a"), (3, "a"), (50, "b")], "other": [(1, "c")]}
    tables = {name: f"{work}/{name}" for name in rows}
    for name, part in rows.items():
        add_rows(spark.createDataFrame(part, "post_id long, text string"), tables[name], parts=8)
    gone = {3, 7, 50, 999}
    deletions = spark.createDataFrame([(i,) for i in [*gone, 3]] + [(None,)], "post_id long")
    ledger = f"{work}/ledger"
    got = sorted(map(tuple, remove_posts(tables, deletions, ledger, parts=8).collect()))
    want = [(name, i, n) for name, part in rows.items() for i, n in Counter(r[0] for r in part).items() if i in gone]
    assert got == sorted(want)

    def left() -> dict:
        return {name: Counter(map(tuple, stored_rows(spark, table).collect())) for name, table in tables.items()}

    kept = {name: Counter(r for r in part if r[0] not in gone) for name, part in rows.items()}
    assert left() == kept
    assert remove_posts(tables, deletions, ledger, parts=8).count() == 0 and left() == kept
    again = accepted(spark.createDataFrame([(999, "late"), (3, "late"), (1000, "new")], "post_id long, text string"), ledger)
    assert [r.post_id for r in again.collect()] == [1000]
    assert spark.read.parquet(ledger).count() == len(gone)


def test_without_a_ledger_every_row_is_accepted(spark):
    rows = spark.createDataFrame([(1, "x")], "post_id long, text string")
    assert accepted(rows, new_work_dir(spark, "no-ledger")).count() == 1


def test_rows_that_stay_are_written_once(spark, monkeypatch):
    work = new_work_dir(spark, "removal")
    add_rows(spark.range(2000).selectExpr("id AS post_id", "sha2(string(id), 512) AS text"), f"{work}/posts", parts=2)
    written = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, put=DataFrameWriter.parquet, **k: (written.append(path), put(self, path, *a, **k))[1])
    remove_posts({"posts": f"{work}/posts"}, spark.range(5).selectExpr("id AS post_id"), f"{work}/ledger", parts=2)
    assert [p for p in written if spark.read.parquet(p).count() > 5] == [f"{work}/posts"]
    assert stored_rows(spark, f"{work}/posts").count() == 1995
