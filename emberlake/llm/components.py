"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emberlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Each pass takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shrink by half or more.
    """
    # Both directions come from one row: computed twice, links might not be the same both times.
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = stored(links.select(both.alias("link")).select("link.*").distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (
            edges.join(labels, edges["a"] == labels["node"])
            .groupBy(F.col("b").alias("node")).agg(F.min("component").alias("near"))
        )
        step = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("to"))
        roots = labels.select(F.col("node").alias("to"), F.col("component").alias("root"))
        step = stored(step.join(roots, "to").withColumn("new", F.least("to", "root")), "labels")
        moved = step.filter("new < component").limit(1).count()
        labels = step.select("node", F.col("new").alias("component"))
        if not moved:
            return labels
