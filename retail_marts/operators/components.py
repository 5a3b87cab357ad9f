"""Connected components of nodes that share links, by propagating the least node.

Nodes and links form a bipartite graph with one row for each distinct pair, so a
link that many nodes share costs one row for each, not one for each pair of
them. In every round a link takes the least label of its nodes, a node the least
label of its links, and then the label of its label (pointer jumping), until
nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.session import written


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """(node, label): the least node reachable through shared links.

    Edges with a null node or link join nothing and are left out.
    """
    edges = written(edges.select(F.col(node).alias("node"), F.col(link).alias("link")).dropna().distinct(), "components")
    labels = written(edges.groupBy("link").agg(F.min("node").alias("least")), "components")
    labels = written(
        edges.join(labels, "link").groupBy("node").agg(F.min("least").alias("label")), "components"
    )
    while True:
        of_link = written(
            edges.join(labels, "node").groupBy("link").agg(F.min("label").alias("least")), "components"
        )
        of_node = edges.join(of_link, "link").groupBy("node").agg(F.min("least").alias("least"))
        jump = labels.select(F.col("node").alias("least"), F.col("label").alias("further"))
        updated = written(
            labels.join(of_node, "node")
            .join(jump, "least", "left")
            .select(
                "node",
                F.least("label", "least", "further").alias("label"),
                (F.least("label", "least", "further") < F.col("label")).alias("changed"),
            ),
            "components",
        )
        labels = updated.select("node", "label")
        if updated.where("changed").isEmpty():
            return labels.withColumnRenamed("node", node)
