"""Connected components of a link table, as a Spark job of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.storage import settled


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b), return (node, component): the smallest node reachable from each.

    Each step takes the smallest label among a node's neighbours and then that label's own
    label, which halves long chains. Steps are written to the shared folder. No group of
    neighbours is ever gathered: minima are partial aggregates.
    """
    links = links.where(F.col("a") != F.col("b"))
    links = settled(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = settled(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = links.join(labels, links.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        stepped = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        root = labels.select(F.col("node").alias("via"), F.col("component").alias("root"))
        stepped = settled(stepped.join(root, "via", "left").select("node", "old", F.least("via", "root").alias("component")))
        labels = stepped.select("node", "component")
        if stepped.where(F.col("old") != F.col("component")).isEmpty():
            return labels
