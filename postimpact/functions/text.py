"""String expressions on Spark columns.

White space is the set that Python's ``str.isspace`` accepts (ASCII white space, the
information separators U+001C to U+001F, next line, no-break space and the Unicode
space characters).  Spark's ``trim`` and the regex class ``\\s`` both miss some of
these, so the expressions below spell the class out.  The same class text works in
Java regexes and in RE2.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python's white space characters, as a regex class body.
WS_CHARS = (r"\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"
# The same white space characters as a plain string, for ``btrim``.
WS_STRING = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
             + "".join(chr(c) for c in range(0x2000, 0x200B))
             + "\u2028\u2029\u202f\u205f\u3000")
# Terms that one search takes together; many more would not fit the memory of its automaton.
TERMS_AT_ONCE = 500


def _chars(chars) -> str:
    return "".join(f"\\x{{{ord(c):x}}}" for c in chars)


# The same classes for Spark, where they run on every character of every text.  Java looks single
# characters below 256 up in a table, but asks the ranges and other characters of a class one after
# another; here those wait behind one comparison that plain text fails.
ASCII = "".join(map(chr, range(128)))
FAST_WS = (f"[{_chars(c for c in WS_STRING if ord(c) < 256)}"
           f"[\\x{{1680}}-\\x{{3000}}&&[{_chars(c for c in WS_STRING if ord(c) > 255)}]]]")
WIDE_NON_WS = f"[\\x{{80}}-\\x{{10FFFF}}&&[^{_chars(c for c in WS_STRING if ord(c) > 127)}]]"
FAST_NON_WS = f"[{_chars(c for c in ASCII if c not in WS_STRING)}{WIDE_NON_WS}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space from both ends (Python ``str.strip()``).

    ``btrim`` with an explicit character set works character by character without a
    regex engine or a conversion to a Java string.
    """
    return F.btrim(col_of(c), F.lit(WS_STRING))


def strip_urls(c) -> Column:
    """Remove every ``http`` run up to the next white space, then strip the ends.

    The regex only runs on texts that contain ``http``; the others skip it.
    """
    text = col_of(c)
    return strip_ws(F.when(text.contains("http"), F.regexp_replace(text, rf"http{FAST_NON_WS}+", ""))
                    .otherwise(text))


def keep_only(c, kept: str) -> Column:
    """Remove every character that is neither white space nor one of the ASCII characters ``kept``."""
    dropped = _chars(a for a in ASCII if a not in kept and a not in WS_STRING)
    return F.regexp_replace(F.regexp_replace(col_of(c), f"[{dropped}]+", ""), f"{WIDE_NON_WS}+", "")


def normalize_text(c) -> Column:
    """Keep ASCII letters, digits, white space and ``. , ! ?``; strip the ends; keep case."""
    return strip_ws(keep_only(c, f"{string.ascii_letters}{string.digits}.,!?"))


def letters_only(c) -> Column:
    """Lower-case, then keep only ASCII letters and white space (nothing stripped)."""
    return keep_only(F.lower(col_of(c)), string.ascii_lowercase)


def word_count(c) -> Column:
    """Number of non-empty white-space separated pieces (Python ``len(s.split())``)."""
    return F.regexp_count(col_of(c), F.lit(f"{FAST_NON_WS}+")).cast("int")


def tokens(c) -> Column:
    """Non-empty white-space separated pieces, in order."""
    return F.filter(F.split(col_of(c), f"{FAST_WS}+"), lambda t: t != F.lit(""))


def count_matches(c, pattern: str) -> Column:
    return F.regexp_count(col_of(c), F.lit(pattern)).cast("int")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` names it.

    Conditions skip operands, so Spark computes a shared operand again for each one it reaches,
    and hundreds of them make generated code too long for the JVM to compile.  Inside a lambda
    the value is a variable and every condition stays small.
    """
    return F.transform(F.array(value), use)[0]


def keep_where(df: DataFrame, names: list[str], condition: Callable[[Column], Column]) -> DataFrame:
    """Rows whose columns ``names``, given as one struct, meet ``condition``.

    A plain filter moves below the projection that computes its columns, so that long text
    expressions run in the filter and once more for the rows that pass.  Here they run once.
    """
    rest = [c for c in df.columns if c not in names]
    passed = F.inline(F.filter(F.array(F.struct(*names)), condition))
    return df.select(*rest, passed).select(*df.columns)


def contains_any(lowered: Column, terms: list[str]) -> Column:
    """True when any term is a substring of the (already lower-cased) text."""
    if not terms:
        return F.lit(False)
    out = None
    for t in terms:
        hit = lowered.contains(t)
        out = hit if out is None else (out | hit)
    return out


def _search(terms: list[str]) -> Callable[[pa.Array], pa.Array]:
    """Tells of each text whether any of ``terms`` is a substring: one search looks for many terms at once."""
    patterns = ["|".join(map(re.escape, terms[i:i + TERMS_AT_ONCE])) for i in range(0, len(terms), TERMS_AT_ONCE)]

    def found(texts: pa.Array) -> pa.Array:
        none = pc.if_else(pc.is_null(texts), pa.scalar(None, pa.bool_()), False)
        return reduce(pc.or_, (pc.match_substring_regex(texts, pattern) for pattern in patterns), none)

    return found


def lists_hit(lowered: Column, lists: list[list[str]]) -> Column:
    """array<boolean>: for each list, whether any of its terms is a substring of the (already lower-cased) text.

    Texts are searched in Arrow batches, where a further term costs next to nothing.
    """
    searches = [_search(terms) for terms in lists]

    @F.arrow_udf("array<boolean>")
    def hit(texts: pa.Array) -> pa.Array:
        n, k = len(texts), len(searches)
        by_list = pa.concat_arrays([found(texts) for found in searches])
        values = by_list.take(pa.array(np.arange(n * k).reshape(k, n).T.reshape(-1)))
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * k, pa.int32()), values)

    return hit(lowered)


def distinct_hits(lowered: Column, terms: list[str]) -> Column:
    """How many distinct terms occur as substrings of the text."""
    uniq = list(dict.fromkeys(terms))
    if not uniq:
        return F.lit(0)
    total = None
    for t in uniq:
        hit = lowered.contains(t).cast("int")
        total = hit if total is None else total + hit
    return total.cast("int")
