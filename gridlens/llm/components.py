"""Connected components of a graph of links, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't the smallest of its component; root is.

    Each pass hangs a node's larger neighbours, then its smaller ones, onto the smallest
    neighbour that it has. Paths shrink by a constant factor a pass, until all are stars. No task
    needs all neighbours of a node at once: minima are combined before they are shuffled.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # Larger neighbours join the smallest of the node and its neighbours.
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        centre = links.select(F.col("b").alias("centre"), F.col("a").alias("far"))
        large = (centre.join(lowest, centre["centre"] == lowest["a"], "left")
                 .select(F.col("far").alias("a"), F.coalesce("low", "centre").alias("b")).distinct())
        # Smaller neighbours, and the node itself, join the smallest neighbour.
        lowest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = (large.join(lowest, large["a"] == lowest["node"])
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                           F.struct(F.col("a"), F.col("low").alias("b")))).alias("link"))
                 .select("link.a", "link.b").where("a <> b").distinct())
        links = stored(small, "links")
