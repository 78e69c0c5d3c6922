"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of links (a, b).

    Each pass gives a node the least label among its neighbours and then the label of that label,
    so long chains halve. Passes end when no label changes. Labels stay in tables throughout.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"),
                                                        F.col("a").alias("b")))
    both = both.filter("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("component").alias("near")))
        closer = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"),
            F.least("component", "near").alias("component"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("top"))
        after = (closer.join(roots, closer["component"] == roots["root"], "left")
                 .select("node", "old", F.least("component", "top").alias("component"))
                 .checkpoint())
        labels = after.select("node", "component")
        if after.filter("component != old").isEmpty():
            return labels
