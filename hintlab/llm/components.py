"""Connected components of a link table, as a distributed job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    The component is its smallest node. Every round takes the smallest label among
    a node's neighbours and then follows that label's own label, so long chains
    shorten quickly. Rounds end when no label changes; each is written to the
    shared folder. Links with a NULL end are ignored; an empty table has no nodes.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    both = saved(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = saved(
            closer.join(target, "component", "left").select(
                "node", F.least("component", "next").alias("component"), "old"
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels
