"""Find credentials in texts, and tell live ones from copied examples by who holds them.

Candidates are matched by pattern.  A value's hash is then counted over the whole corpus: a
key from a manual turns up with many owners, a real one with its owner alone.  Long random
strings that no pattern names are reported only when one owner alone holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact.session import written

# kind: pattern, group that holds the value, least length of the value, cheap test for any match
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
               r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, "AKIA[A-Z0-9]{14}"),
    "hex": (r"[0-9a-f]{16,}", 0, 16, "[0-9a-f]{16}"),
    "random": (r"[A-Za-z0-9+/_=-]{24,}", 0, 24, "[A-Za-z0-9+/_=-]{24}"),
}


# Matches whose lengths are summed together.
BLOCK = 100


def quoted(text: str) -> str:
    return "r'" + text.replace("'", "\\x27") + "'"


def matches(kind: str) -> F.Column:
    """All matches of a kind in ``text``: where each begins and ends in code points, and its value.

    The text is split at the matches; lengths of gaps and matches add up to positions.  They are
    summed in blocks first, so the work grows with the number of matches, not with its square.
    """
    pattern, group, least, test = KINDS[kind]
    number, pattern = list(KINDS).index(kind), quoted(pattern)
    add = "0, (a, x) -> a + x"
    spans = F.expr(f"""
        flatten(transform(array(struct(
            regexp_extract_all(text, {pattern}, 0) as hits, regexp_extract_all(text, {pattern}, {group}) as found,
            transform(split(text, {pattern}, -1), x -> char_length(x)) as gaps)), t ->
        flatten(transform(array(transform(t.hits, (hit, i) -> char_length(hit) + t.gaps[i])), steps ->
        flatten(transform(array(transform(sequence(0, int(size(steps) / {BLOCK})),
            b -> aggregate(slice(steps, b * {BLOCK} + 1, {BLOCK}), {add}))), blocks ->
        flatten(transform(array(transform(blocks, (sum, b) -> aggregate(slice(blocks, 1, b), {add}))), before ->
            transform(steps, (step, i) -> struct(
                before[int(i / {BLOCK})] + aggregate(slice(steps, i - i % {BLOCK} + 1, i % {BLOCK}), {add}) + t.gaps[i] as start,
                {number} as kind, step - t.gaps[i] as length, t.found[i] as value))))))))))""")
    long_enough = F.filter(spans, lambda s: F.char_length(s["value"]) >= least)
    return F.when(F.col("text").rlike(test), long_enough)


def listed(spans: str) -> str:
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return (f"array_join(transform(array_sort({spans}), s -> "
            f"concat({names}[s.kind], ':', s.start, ':', s.start + s.length)), ',')")


def scan_secrets(docs: DataFrame, example_owners: int = 2) -> DataFrame:
    """One row per document with its credentials' positions and standing.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_spans``
    (kind:start:end of those three kinds), ``spans`` (these and the random strings that one
    owner alone holds), and of the named kinds ``n_live``, held by one owner, and
    ``n_example``, held by at least ``example_owners``.  A document's ``source`` is its owner;
    a null source is one owner.  Null and empty texts hold nothing.  Rows that repeat an id
    and text count once towards a value's holders, and each gets its own row.
    """
    docs = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    spans = written(
        docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("row_key"), *(matches(k).alias(k) for k in KINDS))
        .withColumn("base", F.expr("concat(coalesce(assign, array()), coalesce(access, array()), coalesce(hex, array()))"))
        .withColumn("random", F.expr("""filter(random, r -> r.value rlike '[0-9]' and r.value rlike '[A-Z]'
            and r.value rlike '[a-z]' and not exists(base, b -> b.start < r.start + r.length and r.start < b.start + b.length))"""))
        .selectExpr("doc_id", "source", "row_key", "coalesce(size(assign), 0) as n_assign",
                    "coalesce(size(access), 0) as n_access", "coalesce(size(hex), 0) as n_hex",
                    "base", "concat(base, coalesce(random, array())) as found"), "spans")
    held = spans.select("doc_id", "row_key", F.coalesce("source", F.lit("")).alias("owner"), F.explode("found").alias("s"))
    held = held.select("doc_id", "row_key", "owner", "s", F.xxhash64("s.value").alias("mark"))
    holders = held.groupBy("mark").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("doc_id").alias("places"))
    judged = (held.join(holders, "mark").groupBy("row_key").agg(
        F.collect_set(F.when((F.col("owners") == 1) & (F.col("s.kind") == 3), F.col("s"))).alias("own"),
        F.size(F.collect_set(F.when((F.col("owners") == 1) & (F.col("s.kind") < 3), F.col("s")))).alias("n_live"),
        F.size(F.collect_set(F.when((F.col("owners") >= example_owners) & (F.col("s.kind") < 3), F.col("s"))))
        .alias("n_example"),
        F.max("places").alias("most_places")))
    none = F.lit(0).cast("long")
    return spans.join(judged, "row_key", "left").select(
        "doc_id", *(F.col(n).cast("long") for n in ("n_assign", "n_access", "n_hex")),
        F.expr(listed("base")).alias("base_spans"), F.expr(listed("concat(base, coalesce(own, array()))")).alias("spans"),
        *(F.coalesce(n, none).alias(n) for n in ("n_live", "n_example", "most_places")))
