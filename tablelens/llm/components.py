"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import write_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that ``links`` names.

    Each round takes the smallest label among a node's neighbours and then the label of that
    label, so long chains need a number of rounds that grows with the logarithm of their length.
    Every round is a stored table; a lost executor never costs more than one round.
    """
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("near"))
    edges = write_table(ends.unionByName(ends.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct(), "edges")
    labels = write_table(edges.groupBy("node").agg(F.least("node", F.min("near")).alias("component")), "labels")
    while True:
        near = edges.join(labels.withColumnsRenamed({"node": "near", "component": "label"}), "near").groupBy("node").agg(F.min("label").alias("label"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "label").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        following = write_table(lower.join(jump, "via").select("node", F.col("beyond").alias("component"), (F.col("beyond") != F.col("old")).alias("changed")), "labels")
        if following.where("changed").isEmpty():
            return labels
        labels = following.drop("changed")
