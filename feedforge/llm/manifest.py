"""Merkle manifest of a dataset: one digest for everything, and a short proof for each row.

Rows are the leaves of one tree per group, in order; every ``FAN`` neighbours have
a parent, whose digest is that of their digests. The groups' roots are in turn
the leaves of one more tree. A node is named by the interval of leaf ranks
below it. Intervals of one level are aligned, so finding the ancestor that contains a node
is an equality join on the level's bucket, and what remains of a
parent's interval without the node's own are its siblings.

The trees are built upwards level by level. Proofs are built downwards: each
parent hands its own proof to its few children, so no join key is ever hot and
full proofs exist only for parents of leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.session import stored

#: Neighbours with a common parent.
FAN = 8
PROOF = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: for each field ``-`` if NULL, else its length in bytes, a colon and the value as text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf's digest and its siblings; the manifest's own if the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with low, their rank from 0 within ``tree`` by ``order``, and size, the number of rows of their tree.

    Rows are sorted in ranges; ranks follow from the rows of each range, so that
    no tree has to fit in one task.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed, "ranges").withColumn("range", F.shiftright("at", 33))
    starts = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "range"]).withColumn("low", F.col("at") + F.col("shift")).drop("at", "shift", "range")


def _families(nodes: DataFrame) -> list[DataFrame]:
    """The parents of each level above ``nodes``: tree, size, low, digest and the children, each with its low and digest."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, width = [], 1
    while width < largest:
        bucket = (F.col("low") - F.col("low") % (width * FAN)).alias("low")
        grown = nodes.where(F.col("size") > width).groupBy("tree", "size", bucket).agg(F.array_sort(F.collect_list(F.struct("low", "digest"))).alias("children"))
        nodes = stored(grown.withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)), "tree-level")
        levels.append(nodes)
        width *= FAN
    return levels


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of each tree's highest node."""
    width, roots = 1, leaves.where("size = 1").select("tree", "digest")
    for level in levels:
        roots = roots.union(level.where((F.col("size") > width) & (F.col("size") <= width * FAN)).select("tree", "digest"))
        width *= FAN
    return roots


def _with_proofs(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``leaves`` with the struct ``above`` that ``roots`` has for their tree; its field proof is led on down to each leaf."""
    family = None
    for k, nodes in reversed(list(enumerate([leaves, *levels]))):
        width = FAN**k  # leaf ranks below a node of this level
        columns = [c for c in nodes.columns if c != "above"]
        found = nodes.where(F.col("size") <= width).join(roots, "tree").select(*columns, "above")
        if family is not None:
            inner = nodes.where(F.col("size") > width).withColumn("parent", F.col("low") - F.col("low") % (width * FAN)).join(family, ["tree", "parent"])
            left, right = (F.array_join(F.filter("siblings", keep)["digest"], "") for keep in (lambda s: s["low"] < F.col("low"), lambda s: s["low"] > F.col("low")))
            step = F.array(F.struct(left.alias("left"), right.alias("right")))
            found = inner.withColumn("above", F.col("above").withField("proof", F.concat(step, "above.proof"))).select(*columns, "above").union(found)
        if k:
            family = found.select("tree", F.col("low").alias("parent"), F.col("children").alias("siblings"), "above")
    return found


def manifest(rows: DataFrame, group: str, order: list[str], digest: str = "digest") -> DataFrame:
    """``row``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every one of ``rows``, whose columns are in the struct ``row``.

    ``digest`` is the column with each row's SHA-256 in hex. Rows with one value of
    the text column ``group``, NULL being one of them and the first, form a tree in
    the order of the columns ``order``, ties by digest. A single row is its tree's root. The proof lists the siblings left and right of the
    leaf, then of its parent and so on up to the root of all; ``folded`` follows it.
    No rows give no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`")), F.lit(""))
    keys = [F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(order)]
    leaves = rows.select(tree.alias("tree"), *keys, F.col(f"`{digest}`").alias("digest"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    leaves = stored(ranked(leaves, [f"key{i}" for i in range(len(order))] + ["digest"]).select("tree", "size", "low", "digest", "row"), "leaves")
    levels = _families(leaves)
    groups = stored(ranked(_roots(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]), "group-roots")
    group_levels = _families(groups)
    root = _roots(groups, group_levels).select("tree", F.struct(F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root")).alias("above"))
    above = _with_proofs(groups, group_levels, root).select(F.col("group").alias("tree"), F.col("above").withField("subroot", F.col("digest")).alias("above"))
    proven = _with_proofs(leaves, levels, stored(above, "proofs-of-groups"))
    return proven.select("row", F.col("digest").alias("leaf"), "above.subroot", "above.root", "above.proof")
