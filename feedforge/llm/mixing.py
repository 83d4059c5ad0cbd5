"""Mixing sources to target weights by entropy balancing.

Every document gets an inclusion rate, the one closest in relative entropy to
taking each document once, under one constraint per source: the words taken meet the
source's target. The convex dual has one multiplier for it, and the rates are
exponentials of the document's size: a source that must give more repeats its long texts, one that must give less
drops them. Newton steps solve the dual on a table of document sizes per
source, not on the documents, and the rates are then rounded into whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: No text is taken more often than this.
MOST_COPIES = 3
#: Documents of equal size in one source are dealt over so many classes, so that none is one large group.
SALTS = 16


def n_words(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): the words to take from each source.

    ``sizes`` has source and size. Sources in code point order, NULL last, weigh
    1, 2, 3 and so on repeating, and share all words by weight. No target passes
    ``most`` times its source's size; what is over goes to the others by weight.
    That is a common level per unit of weight, found in one pass over the sources
    ordered by the level at which they are full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("_weight", ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).cast("double"))
    full = ranked.withColumn("_most", most * F.col("source_size").cast("double")).withColumn("_full_at", F.col("_most") / F.col("_weight"))
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum(F.col("source_size").cast("double")).over(everything)
    levels = full.withColumn("_level", (total - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(onward))
    # the first source in that order that isn't full at its level; several may be full at the same one
    place = F.struct("_full_at", F.col("source").isNull().alias("unnamed"), "source", "_level")
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), place)).over(everything)
    return levels.select(
        "source", "source_size", F.least("_most", F.col("_weight") * F.coalesce(level["_level"], F.lit(0.0))).alias("target")
    )


def balanced_rates(size: np.ndarray, count: np.ndarray, target: float, most: float) -> np.ndarray:
    """Rates exp(tilt * size / mean size), at most ``most``, whose words sum to ``target``."""
    words = float((size * count).sum())
    if words <= 0 or target <= 0:
        return np.zeros(len(size))
    if target >= most * words:
        return np.full(len(size), float(most))
    x, weight, goal = size / (words / count.sum()), count * size / words, target / words
    tilt, low, high = 0.0, -np.inf, np.inf
    for _ in range(200):
        rate = np.exp(np.minimum(tilt * x, np.log(most)))
        gap = goal - float((weight * rate).sum())
        if abs(gap) <= 1e-10 * max(1.0, goal):
            break
        low, high = (tilt, high) if gap > 0 else (low, tilt)
        slope = float((weight * rate * x)[tilt * x < np.log(most)].sum())
        reach = max(1.0, abs(tilt))
        tilt += min(max(gap / slope if slope > 0 else gap * np.inf, -reach), reach)
        if not low < tilt < high:
            tilt = (low + high) / 2
    return rate


def whole_copies(size: np.ndarray, count: np.ndarray, rate: np.ndarray, most: int) -> np.ndarray:
    """Whole copies for each class (of ``count`` texts of ``size`` words), largest sizes first.

    What one class takes too much or too little is made up by the next smaller
    ones, so the words taken end within half a small text of the words wanted.
    """
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for i in np.argsort(-size, kind="stable"):
        if size[i]:
            owed += size[i] * count[i] * rate[i]
            copies[i] = min(max(round(owed / size[i]), 0), most * count[i])
            owed -= float(size[i] * copies[i])
    return copies


def mix_sources(docs: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for documents with doc_id, source and size.

    ``copies`` is how often the mix takes a document, 0 to ``most``. Choices
    among documents of equal size follow a hash of their id, so reruns agree.
    NULL sources form one source; a text without words is never taken.
    """
    docs = stored(docs.select("doc_id", "source", "size"), "sizes")  # three steps need the sizes: count words once
    salted = docs.select("doc_id", "source", "size", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    targets = source_targets(docs, most)
    classes = salted.groupBy("source", "size", "salt").agg(F.count(F.lit(1)).alias("n")).alias("c")
    classes = classes.join(targets.alias("t"), F.expr("c.source <=> t.source")).select("c.*", "source_size", "target")

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        size, count = frame["size"].to_numpy(), frame["n"].to_numpy()
        rate = balanced_rates(size.astype(float), count.astype(float), float(frame["target"].iloc[0]), most)
        return frame.assign(rate=rate, taken=whole_copies(size, count, rate, most))

    dealt = classes.groupBy("source").applyInPandas(
        solve, "source string, size long, salt int, n long, source_size long, target double, rate double, taken long"
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "salt").orderBy(F.xxhash64(F.lit("place"), "doc_id"), "doc_id"))
    return (
        salted.withColumn("place", place).alias("d")
        .join(dealt.alias("k"), F.expr("d.source <=> k.source AND d.size = k.size AND d.salt = k.salt"))
        .selectExpr("doc_id", "d.source", "d.size", "source_size", "target", "rate", "taken div n + if(place <= taken % n, 1, 0) AS copies")
    )
