"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickersift.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round a node takes the smallest label among its neighbours and then the label that this label's own
    node has, so labels travel along paths in doubling steps. Only changed labels decide whether another
    round follows; nothing but that count reaches the driver. Aggregations combine before they shuffle, and
    the joins are plain equi-joins whose large partitions Spark can split, so a hub with very many
    neighbours does not meet in one task.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                         .select("node", F.least("node", "low").alias("component")))
    while True:
        seen = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("low")))
        nearer = labels.join(seen, "node").select("node", F.col("component").alias("old"),
                                                  F.least("component", "low").alias("next"))
        heads = labels.select(F.col("node").alias("next"), F.col("component").alias("head"))
        moved = cut_lineage(nearer.join(heads, "next").select("node", "old", F.col("head").alias("component")))
        labels = moved.select("node", "component")
        if moved.filter(F.col("old") != F.col("component")).isEmpty():
            return labels
