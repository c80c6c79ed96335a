"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stores import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that edges connect it with, for every node of an edge.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type. Each round
    links every node's larger neighbours, then its smaller ones, to the least node
    around it, so the number of rounds grows with the logarithm of the longest
    path. A node with many neighbours is a hot key only in sums that combine
    before they are shuffled, and in a join that Spark can split.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        # From here on every row leads to a smaller node.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = stored(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct(),
            "links",
        )
        now = tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
