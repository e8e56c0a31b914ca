"""Timestamp parsing and UTC calendar parts that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postimpact.functions.text import col_of, strip_ws


def parse_post_time(raw) -> Column:
    """Parse post time text to a UTC instant, or null when it is in no accepted form.

    Accepted: ``YYYY-MM-DD HH:MM:SS`` (UTC); ISO ``YYYY-MM-DDTHH:MM:SS[.f{1,6}]`` with
    ``Z`` or ``+HH:MM`` / ``-HH:MM``; ``<Month> D, YYYY HH:MM`` (UTC, any case).
    Impossible dates such as February 30 give null.  Surrounding white space is ignored.
    Every pattern carries its zone, so the session time zone does not matter.  The three
    strict parsers accept disjoint forms: the first character (digit or letter) and the
    eleventh (``T`` or not) tell which one can succeed, so only that one runs and a
    row never pays for the failed attempts of the other two.
    """
    s = strip_ws(col_of(raw))
    as_utc = F.concat(s, F.lit(" +00:00"))
    first = F.substring(s, 1, 1)
    digit_first = (first >= F.lit("0")) & (first <= F.lit("9"))
    return (F.when(digit_first & (F.substring(s, 11, 1) == F.lit("T")),
                   F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))
            .when(digit_first, F.try_to_timestamp(as_utc, F.lit("yyyy-MM-dd HH:mm:ss XXX")))
            .otherwise(F.try_to_timestamp(as_utc, F.lit("MMMM d, yyyy HH:mm XXX"))))


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(col_of(ts))


def utc_hour(ts) -> Column:
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_weekday(ts) -> Column:
    """Monday = 0 ... Sunday = 6.  1970-01-01 was a Thursday (3)."""
    days = F.floor(epoch_seconds(ts) / 86400)
    return F.pmod(days + 3, F.lit(7)).cast("int")


def utc_date(ts) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def utc_day_start(ts) -> Column:
    """Midnight UTC of the instant's UTC date, as an instant."""
    secs = F.floor(epoch_seconds(ts) / 86400) * 86400
    return F.timestamp_seconds(secs)
