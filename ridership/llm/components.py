"""Connected components of an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.llm.batches import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges (a, b); the label is the component's smallest
    node.

    Each round first links every node's larger neighbours to its smallest one, then does the
    same with the smaller neighbours. Components keep their nodes while their trees flatten, so
    a few rounds make every edge lead to the smallest node. Each round is a stored table; only
    its row count and checksum reach the driver.
    """
    pairs = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        pairs = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("low"))
        near = pairs.join(least, "a")
        pairs = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(near.select("a", F.col("low").alias("b")))
        pairs = stored(pairs.filter("a != b").distinct(), "edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots.select("node", F.col("node").alias("label")))
