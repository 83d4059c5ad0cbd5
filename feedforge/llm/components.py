"""Connected components by smallest label, for link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.session import discard, stored


def _trees(links: DataFrame) -> DataFrame:
    """(node, component): every node of ``links`` points to its smallest neighbour, if that is smaller; the end of its way is its component."""
    both = links.union(links.select("b", "a"))
    tops = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        above = tops.select(F.col("node").alias("component"), F.col("component").alias("top"))
        after = stored(tops.join(above, "component").select("node", F.col("top").alias("component"), (F.col("top") < F.col("component")).alias("moved")), "labels")
        discard(tops)
        if after.where("moved").isEmpty():
            return after
        tops = after


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round joins nodes to trees and goes on with the links between different
    trees only; at most half of the nodes are left after two rounds.
    """
    labels = None
    links = stored(links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "links")
    while True:
        tops = _trees(links)
        a, b = (tops.select(F.col("node").alias(x), F.col("component").alias(f"tree_{x}")) for x in "ab")
        between = links.join(a, "a").join(b, "b").where("tree_a <> tree_b")
        left = stored(between.selectExpr("least(tree_a, tree_b) AS a", "greatest(tree_a, tree_b) AS b").distinct(), "links")
        discard(links)
        if labels is None:
            labels = tops
        else:
            tree = tops.select(F.col("node").alias("component"), F.col("component").alias("tree"))
            after = stored(labels.join(tree, "component", "left").select("node", F.coalesce("tree", "component").alias("component")), "labels")
            discard(labels, tops)
            labels = after
        if left.isEmpty():
            discard(left)
            return labels.select("node", "component")
        links = left
