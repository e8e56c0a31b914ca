"""Cases that large or uneven inputs bring: members that never met, rare languages, very many matches."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from postimpact.llm.language import identify_language, train_language
from postimpact.llm.minhash import linked_sets, sketch
from postimpact.llm.secrets import scan_secrets
from postimpact.session import written


def test_a_language_of_few_documents_is_learned(spark):
    """Two made-up languages, one held by six documents among a thousand."""
    rng = random.Random(1)
    talk = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(40))
    rows = [(i, talk(["xo", "qui", "zu"]) if i % 170 == 0 else talk(["ba", "len", "ti"]), "rare" if i % 170 == 0 else "common") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language(docs, F.lit(True), per_language=50)
    asked = spark.createDataFrame([(1, talk(["xo", "qui", "zu"])), (2, talk(["ba", "len", "ti"]))], "doc_id long, text string")
    assert [r.lang_pred for r in identify_language(asked, model).orderBy("doc_id").collect()] == ["rare", "common"]


def test_positions_of_many_secrets_add_up(spark):
    # Credentials made up for the test.
    text = "é ".join(f"AKIA{'A' * 15}{i}B" for i in range(1234))
    (row,) = scan_secrets(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")).collect()
    assert row.base_spans == ",".join(f"access:{m.start()}:{m.end()}" for m in re.finditer("AKIA[A-Z0-9]+", text))


def test_members_that_never_met_are_compared_whatever_other_buckets_hold(spark):
    """A chain a-x-y-b in one bucket, and unrelated buckets whose later links keep the search going."""
    text = lambda name, first: " ".join(f"{name}{i}" for i in range(first, first + 100))
    texts = {0: text("w", 0), 1: text("w", 10), 2: text("w", 20), 3: text("w", 30),  # neighbours share 90 of 110 words
             10: text("p", 0), 11: text("q", 0), 12: text("r", 0), 13: text("r", 5)}
    buckets = {0: [1, 2], 1: [1], 2: [1], 3: [1, 2], 10: [9, 10, 11], 11: [9, 10, 11], 12: [9], 13: [9]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bands = spark.createDataFrame(list(buckets.items()), "doc_id long, bands array<long>")
    for kept in ([0, 1, 2, 3], list(texts)):
        some = docs.where(F.col("doc_id").isin(kept))
        classes = written(sketch(some, 1).drop("bands").join(bands, "doc_id"), "classes")
        groups = linked_sets(classes, some, 1, 80).join(classes.select(F.col("key").alias("vertex"), "doc_id"), "vertex")
        found = {frozenset(r.ids) for r in groups.groupBy("component").agg(F.collect_set("doc_id").alias("ids")).collect()}
        assert found == {frozenset({0, 1, 2, 3})} | ({frozenset({12, 13})} if len(kept) > 4 else set())
