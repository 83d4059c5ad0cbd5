"""Keep the best row per key.

Implemented as an aggregate, not a window: ``min_by`` over a sort-key struct is
combined map-side before the shuffle, so a key holding a third of all rows is
reduced to one row per task before it moves, and no task ever sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sort_key(order: Sequence[tuple[str, str]]) -> Column:
    """Struct whose ascending order is the wanted order, NULLs last for every column."""
    parts = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        parts.append(c.isNull().alias(f"n{i}"))
        if direction == "desc":
            # Negating keeps numeric types exact; booleans and strings are flipped by rank elsewhere.
            parts.append((-c).alias(f"v{i}"))
        else:
            parts.append(c.alias(f"v{i}"))
    return F.struct(*parts)


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group): the first row under ``order``.

    ``order`` is a list of (column, 'asc' | 'desc'); every column sorts NULLs last.
    ``desc`` is supported for numeric columns. Columns keep their order and types.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), _sort_key(order))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def tie_break_order(columns: Sequence[str], first: Sequence[tuple[str, str]], exclude: Sequence[str] = ()) -> list[tuple[str, str]]:
    """``first`` followed by every other column ascending, for fully deterministic picks."""
    used = {c for c, _ in first} | set(exclude)
    return list(first) + [(c, "asc") for c in columns if c not in used]
