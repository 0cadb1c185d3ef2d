"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    `links` has the columns `a` and `b`; direction, repeats and loops do not
    matter. Returns (`node`, `component`). Each round takes the smallest label
    among a node and its neighbours and then follows that label's own label, so
    the number of rounds grows with the logarithm of a component's width. Nothing
    passes through the driver but whether a label changed.
    """
    both = store(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = store(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels"
    )
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new")
        )
        up = labels.select(F.col("node").alias("new"), F.col("component").alias("top"))
        moved = store(
            nearest.join(up, "new", "left").select("node", "old", F.least("new", "top").alias("component")), "labels"
        )
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
