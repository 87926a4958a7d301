"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of each node in `links(a, b)`; a component is named by its smallest node.

    In each round a node takes the smallest label among its neighbours and hands it on to the node that
    its own label names; then each takes the label of its new label. Whole trees of nodes join at their
    roots, so the rounds of long chains grow with the logarithm of their length. A node with many links
    is only ever reduced by a minimum.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near")))
        told = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("near"))
        roots = told.groupBy("component").agg(F.min("near").alias("handed")).withColumnRenamed("component", "root")
        better = told.join(roots, told.node == roots.root, "left").select(
            "node", "component", F.least("near", "handed").alias("next"))  # least() passes over nulls
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("after"))
        moved = stored(better.join(jump, "next").select("node", F.least("next", "after").alias("component"),
                                                        (F.least("next", "after") < F.col("component")).alias("moved")), "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def join_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) after more `links(a, b)` between the components of `groups`, each named by its component.

    Only the components that the links touch are searched again. A node outside `groups` is its own component.
    """
    if links.isEmpty():
        return groups
    joined = connected_components(links).withColumnRenamed("node", "old")
    return stored(groups.withColumnRenamed("component", "old").join(joined, "old", "full").select(
        F.coalesce("node", "old").alias("node"), F.coalesce("component", "old").alias("component")), "labels")
