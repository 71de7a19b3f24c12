"""Groups of nodes that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources.tables import Staged


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b); the group is its smallest node.

    Each pass gives a node the smallest label among its neighbours, and then the label of the node which that
    names.  The way to the smallest node halves with most passes, so long chains take few.  Minima are combined
    before they are shuffled, so a node may have any number of neighbours.
    """
    links = Staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = Staged(links.table.select(F.col("a").alias("node"), F.col("a").alias("group"), F.lit(True).alias("changed")).distinct(), "groups")
    while not groups.table.where("changed").isEmpty():
        now = groups.table.select("node", "group")
        around = links.table.join(now, links.table["b"] == now["node"]).groupBy("a").agg(F.min("group").alias("near"))
        nearer = now.join(around, now["node"] == around["a"]).select("node", "group", F.least("group", "near").alias("new"))
        named = now.select(F.col("node").alias("named"), F.col("group").alias("next"))
        label = F.least("new", "next")
        after = Staged(nearer.join(named, nearer["new"] == named["named"]).select("node", label.alias("group"), (label != F.col("group")).alias("changed")), "groups")
        groups.drop()
        groups = after
    links.drop()
    return groups.table.select("node", "group")
