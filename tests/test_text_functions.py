"""Text expressions: the same characters as Python's white space, at a cost that plain text does not pay."""

import time

from pyspark.sql import functions as F

from postimpact.functions import text as tx
from postimpact.operators import topics as tp

# Made up for the test: one character of every kind that the classes tell apart.
MIXED = ["Tariffs: up   5%!", "a b　c", "café — déjà", "\x1cx\x1f", "\U0001f600 ok", "\x00\x7f\x84", "", None]


def plain(text: str | None, kept: str) -> str | None:
    return None if text is None else "".join(c for c in text if c in kept or c.isspace())


def test_classes_follow_python_white_space(spark):
    rows = spark.createDataFrame([(t,) for t in MIXED], "t string").select(
        "t", tx.letters_only("t").alias("letters"), tx.word_count("t").alias("words"), tx.tokens("t").alias("tokens")).collect()
    for row in rows:
        lowered = None if row.t is None else row.t.lower()
        assert row.letters == plain(lowered, "abcdefghijklmnopqrstuvwxyz")
        assert row.words == (None if row.t is None else len(row.t.split()))
        assert row.tokens == (None if row.t is None else row.t.split())


def test_plain_text_does_not_pay_for_rare_white_space(spark):
    """Both classes hold the same characters; the one that runs on every text takes a fraction of the time."""
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.concat(F.lit("prices rise again "), "id"), 40).alias("t")).cache()
    texts.count()

    def seconds(pattern: str) -> tuple[float, int]:
        began = time.perf_counter()
        total = texts.agg(F.sum(F.regexp_count("t", F.lit(pattern)))).first()[0]
        return time.perf_counter() - began, total

    (slow, words), (fast, same) = (min(seconds(p) for _ in range(3)) for p in (f"{tx.NON_WS}+", f"{tx.FAST_NON_WS}+"))
    assert words == same and fast < slow / 2


def test_topics_of_null_noise_and_several_hits(spark):
    texts = spark.createDataFrame([("Tariff and COIN",), ("thank you, tariff",), ("nothing",), (None,)], "t string")
    topics = [("ECONOMY", ["tariff"]), ("CRYPTO", ["coin"])]
    found = [r[0] for r in texts.select(tp.topics_expr("t", ["thank you"], topics)).collect()]
    assert found == [["ECONOMY", "CRYPTO"], ["OTHER"], ["OTHER"], ["OTHER"]]


def test_each_list_is_searched_whole(spark):
    """More terms than one search takes, terms with regex signs, an empty list and a missing text; all made up."""
    many = [f"term{i}x" for i in range(tx.TERMS_AT_ONCE + 2)]
    texts = spark.createDataFrame([(f"a {many[-1]} b",), ("1+1? (yes)",), ("1111 yes",), ("",), (None,)], "t string")
    found = [r[0] for r in texts.select(tx.lists_hit(F.col("t"), [many, ["1+1?"], []])).collect()]
    assert found == [[True, False, False], [False, True, False], [False] * 3, [False] * 3, [None] * 3]
