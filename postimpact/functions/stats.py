"""Statistics expressions that stay defined on constant or tiny inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(a, b) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null when fewer than two such rows or either column is constant on them (``corr``
    raises on division by zero in ANSI mode; this returns null instead).
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    sxy = F.regr_sxy(b, a)
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pct(part, whole) -> Column:
    """100 * part / whole, 0 when whole is 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * part, whole), F.lit(0.0))
