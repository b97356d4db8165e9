"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every node of ``links`` (``a``, ``b``).

    Every node takes the smallest label among its neighbours, then the label of that label.  The
    second step doubles the distance a label has travelled, so long chains take few rounds.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        hop = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        target = labels.select(F.col("id").alias("via"), F.col("component").alias("further"))
        new = cut_lineage(hop.join(target, "via").select("id", "old", F.least("via", "further").alias("component")))
        labels = new.select("id", "component")
        if new.where("old <> component").isEmpty():
            return labels
