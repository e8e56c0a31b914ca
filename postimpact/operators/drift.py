"""How far the values of features have moved between two sets of rows.

The distance is that of Kolmogorov and Smirnov: the largest gap between the shares of rows at
or below a value.  Rows are first counted by distinct value.  The values of all features are
then sorted in ranges, and a small table of sums per range carries the counts across ranges,
so that no task sorts a whole feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postimpact.functions.sizing import broadcast_if_small
from postimpact.session import written


def value_counts(rows: DataFrame, features: list[str], side: str) -> DataFrame:
    """feature, value and how many rows of this ``side`` have it; null and NaN are no values."""
    return (rows.select(*(F.col(f).cast("double").alias(f) for f in features))
            .unpivot([], features, "feature", "value").where("value is not null and not isnan(value)")
            .groupBy("feature", "value").agg(F.count("*").alias(side)))


def feature_drift(known: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """feature, known_mean, new_mean, distance (0: same distribution, 1: no overlap; null when a side has no rows)."""
    sides = ("known", "new")
    counts = (value_counts(known, features, "known")
              .unionByName(value_counts(new, features, "new"), allowMissingColumns=True)
              .groupBy("feature", "value").agg(*(F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides)))
    ranges = written(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranges.groupBy("feature", "part").agg(*(F.sum(s).alias(s) for s in sides))
               .select("feature", "part", *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides)))
    totals = ranges.groupBy("feature").agg(*(F.sum(s).alias(f"{s}_rows") for s in sides),
                                           *(F.sum(F.col("value") * F.col(s)).alias(f"{s}_sum") for s in sides))
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranges.select("feature", "part", *(F.sum(s).over(within).alias(s) for s in sides))
    share = {s: F.try_divide(F.col(s) + F.col(f"{s}_before"), F.col(f"{s}_rows")) for s in sides}
    gaps = (running.join(broadcast_if_small(carried), ["feature", "part"]).join(F.broadcast(totals), "feature")
            .groupBy("feature").agg(F.max(F.abs(share["known"] - share["new"])).alias("distance")))
    return (totals.join(gaps, "feature")
            .select("feature", *(F.try_divide(f"{s}_sum", f"{s}_rows").alias(f"{s}_mean") for s in sides), "distance"))
