"""Compare a Spark DataFrame with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["posts", "price_bars", "index_bars", "lexicon", "word_vectors", "polarity_lexicon",
          "score_requests", "model_outputs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def diff(spark_rows, duck_rows, limit: int = 5):
    """Multiset difference both ways; empty lists mean equal."""
    from collections import Counter
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = sorted((a - b).elements(), key=_key)[:limit]
    only_duck = sorted((b - a).elements(), key=_key)[:limit]
    return only_spark, only_duck


def close_rows(spark_rows, duck_rows, rel: float = 1e-6, digits: int = 6) -> bool:
    """Row lists equal after sorting, floats within a relative tolerance.

    Values were rounded to ``digits`` places, so two floats that differ only in the
    last bits can land one unit apart; that unit is allowed as well.
    """
    unit = 1.5 * 10.0 ** -digits
    if len(spark_rows) != len(duck_rows):
        return False
    sa, sb = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=unit):
                    return False
            elif x != y:
                return False
    return True
