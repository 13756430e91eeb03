"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (src, dst).

    Returns (node, component) for every node that has a link; direction does
    not matter. In each round a node takes the smallest label around it, hands
    it to the node its old label names, and then jumps to its label's own
    label. Rounds therefore grow with the logarithm of a chain's length. Each
    is checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    links = links.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst")
    links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .distinct().checkpoint()
    labels = links.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("label")).checkpoint()
    while True:
        around = (links.join(labels, links.dst == labels.node).groupBy("src").agg(F.min("label").alias("near"))
                  .join(labels, F.col("src") == labels.node))
        offers = (labels.select("node", "label", F.col("label").alias("old"))
                  .unionByName(around.select("node", F.col("near").alias("label")), allowMissingColumns=True)
                  .unionByName(around.select(F.col("label").alias("node"), F.col("near").alias("label")),
                               allowMissingColumns=True))
        taken = offers.groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        jump = taken.select(F.col("node").alias("via"), F.col("label").alias("next"))
        moved = (taken.join(jump, taken.label == jump.via)
                 .select("node", F.col("next").alias("label"), "old").checkpoint())
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
