"""Connected components of a link table, as iterated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postimpact.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each linked vertex.

    ``links`` has long columns ``a`` and ``b``.  Returns ``vertex`` and ``component`` for
    every vertex of a link.  Each pass gives a vertex the smallest component among its
    neighbours and then follows that component's own component, so the number of passes
    grows with the logarithm of a group's diameter.  Minima are combined before each
    shuffle, and a vertex with very many links is split by the skew handling of joins.
    Links with a null end, and of a vertex to itself, join nothing.
    """
    links = links.where("a <> b").select("a", "b")
    links = written(links.union(links.select("b", "a")).distinct(), "links")
    found = written(links.groupBy(F.col("a").alias("vertex"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = (links.join(found, links.b == found.vertex)
                .groupBy(F.col("a").alias("vertex")).agg(F.min("component").alias("near")))
        lower = (found.join(near, "vertex")
                 .select("vertex", F.col("component").alias("old"), F.least("component", "near").alias("new")))
        root = found.select(F.col("vertex").alias("new"), F.col("component").alias("root"))
        step = written(lower.join(root, "new", "left")
                       .select("vertex", "old", F.least("new", F.coalesce("root", "new")).alias("component")),
                       "components")
        found = step.select("vertex", "component")
        if step.where("component <> old").isEmpty():
            return found
