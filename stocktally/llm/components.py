"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """The least node that each linked node is connected to: columns ``node`` and ``root``.

    ``links`` has two integer columns ``a`` and ``b``; repeated links and links
    of a node to itself do no harm. In turns, every node points its greater
    neighbours, then its lesser ones, at the least node it knows, so the rounds
    grow with the logarithm of the longest chain. Each round is written to the
    shared checkpoint folder.
    """
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    edges = edges.where("a != b").distinct()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("least"))
        narrow = wide.join(lowest, "a").select("b", "least").where("b != least")
        edges = materialize(lowest.union(narrow).toDF("a", "b").distinct(), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now
