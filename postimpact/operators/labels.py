"""Training labels: complete rows, direction labels and noise flags read back from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postimpact.functions.text import col_of, keep_where, strip_ws


def drop_incomplete(dataset: DataFrame) -> DataFrame:
    """Rows with non-empty clean_text and a non-null, non-NaN impact."""
    measured = dataset.where(F.col("impact").isNotNull() & ~F.isnan("impact"))
    return keep_where(measured, ["clean_text"], lambda p: p["clean_text"] != "")


def direction(is_noise="is_noise", impact="impact") -> Column:
    """0 for noise; else 1 when impact > 0, else -1 (zero impact is a drop)."""
    return (F.when(col_of(is_noise) == 1, F.lit(0))
            .when(col_of(impact) > 0, F.lit(1))
            .otherwise(F.lit(-1))).cast("int")


def label_direction(dataset: DataFrame) -> DataFrame:
    """drop_incomplete rows with the three-class ``target``."""
    return drop_incomplete(dataset).withColumn("target", direction())


def coerce_noise_flag(raw) -> Column:
    """Read a stored noise flag back as 0 / 1.

    Numbers are true when they truncate to 1 (1.9 yes, 2 no); other text is true when it
    is 'true', 'yes' or '1' in any case; missing or unreadable values are false.
    """
    s = strip_ws(col_of(raw).cast("string"))
    num = s.try_cast("double")
    numeric = (num >= 1) & (num < 2) & ~F.isnan(num)
    wordy = F.lower(s).isin("true", "yes", "1")
    return F.when(num.isNotNull(), numeric).otherwise(F.coalesce(wordy, F.lit(False))).cast("int")
