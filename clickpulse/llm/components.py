"""Connected components of a large graph, as joins over tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (columns ``a`` and ``b``, both long).

    The component is its smallest node. Every round gives each node the smallest label among its
    neighbours, then follows that label one step through the last round's labels, so labels travel
    further each round. Rounds end when no label changes. An empty edge table gives an empty result.
    """
    links = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = (
            links.join(labels, links["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        step = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("target")
        )
        jump = labels.select(F.col("node").alias("target"), F.col("component").alias("new"))
        moved = stored(step.join(jump, "target").select("node", "old", F.col("new").alias("component")), "labels")
        changed = moved.where("old <> component").limit(1).count()
        labels = moved.select("node", "component")
        if not changed:
            return labels
