"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may have; beyond it joins shuffle both sides instead.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# Bytes a broadcast side may take in memory (rows x estimated row width).
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       row_bytes: int | None = None,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    With ``row_bytes`` (an upper estimate of one row's width, e.g. for a vector column)
    the bound is also ``max_bytes / row_bytes`` rows.  The check counts at most
    bound + 1 rows, so it stays cheap on a large input.  Above the bound the frame is
    returned unmarked and Spark plans a shuffle join (with adaptive skew splitting).
    """
    bound = max_rows if not row_bytes else min(max_rows, max(max_bytes // row_bytes, 0))
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df
