"""Carrying whole rows through an operation, and joining texts without shuffling them all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``text`` and all other columns in one struct ``row``, out of reach of names that an operation adds."""
    others = [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c != text]
    return docs.select(F.col(text).alias("text"), (F.struct(*others) if others else F.struct(F.lit(None).alias("none"))).alias("row"))


def columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, taken from its packed form."""
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]


def others_of(docs: DataFrame, *results: str, text: str = "text") -> list[Column]:
    """The columns of ``docs`` but the text, taken from its packed form; those named like one of ``results`` give way to it."""
    gone = {r.lower() for r in results}
    return [F.col("row")[c].alias(c) for c in docs.columns if c != text and c.lower() not in gone]


def computed(
    rows: DataFrame, results: dict[str, str], start: Callable[[], Callable[[pa.Array], list[pa.Array]]], keep_text: bool = False, most: int = 10_000
) -> DataFrame:
    """Packed rows with further columns, named and typed by ``results``, that Python computes from the texts.

    ``start`` runs once per task and returns the function from texts to columns, which
    gets at most ``most`` texts at once. The text is dropped unless ``keep_text``.
    """
    kept = ["text", "row"] if keep_text else ["row"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for first in range(0, len(batch), most):
                part = batch.slice(first, most)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *function(part.column("text"))], [*kept, *results])

    schema = rows.select(*kept, *[F.lit(None).cast(kind).alias(name) for name, kind in results.items()]).schema
    return rows.select("text", "row").mapInArrow(compute, schema)


#: Bits of the filter that spares most texts a shuffle: at most 131,072 rows to broadcast.
FILTER_BITS = 1 << 23


#: A group is large if it has at least this part of all rows; then there are no more than its inverse.
LARGE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, by: list[str], size: str) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row for each value of ``by`` and says how many of ``rows`` have it.

    Large groups are joined by broadcast, a thousand at most, so that none gathers in one task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) >= LARGE * total
    few = F.broadcast(groups.where(large))
    return rows.join(few, by).unionByName(rows.join(few.select(*by), by, "left_anti").join(groups.where(~large), by))


def marked_rows(rows: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """``rows`` with ``may_be``: whether the bigint ``key`` may be in ``keys``, told by a bitmap of fixed size. False only where it is not."""
    bit = F.pmod(key, F.lit(FILTER_BITS))
    word = F.shiftright(bit, 6)
    set_bit = F.expr(f"shiftleft(1L, CAST(pmod({key}, {FILTER_BITS}) % 64 AS INT))")
    masks = keys.groupBy(word.alias("_word")).agg(F.bit_or(set_bit).alias("_mask"))
    marked = rows.withColumn("_word", word).join(F.broadcast(masks), "_word", "left")
    return marked.withColumn("may_be", F.coalesce(F.getbit("_mask", (bit % 64).cast("int")), F.lit(0)) == 1).drop("_word", "_mask")


def join_some(texts: DataFrame, some: DataFrame, how: str, keys: DataFrame | None = None) -> DataFrame:
    """``texts`` joined with ``some`` on the bigint ``key``; only texts whose key may be in ``some`` are shuffled for it.

    Which keys may be there tells a bitmap of fixed size, made from ``keys`` (by
    default ``some``). ``how`` is inner, left or left_anti. Texts with a NULL key match nothing.
    """
    marked = marked_rows(texts, some if keys is None else keys)
    joined = marked.where("may_be").drop("may_be").join(some, "key", how)
    if how == "inner":
        return joined
    return joined.unionByName(marked.where("NOT may_be").drop("may_be"), allowMissingColumns=True)
