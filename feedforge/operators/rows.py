"""Row-level rules on bronze tables: key checks, placeholders, sentinels and lineage tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge import schemas as S
from feedforge.functions import cleaning as C


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is non-NULL and not empty after trimming spaces."""
    return df.where(C.has_key(key))


def drop_placeholder_rows(df: DataFrame, column: str = "customer_name", placeholder: str = S.PLACEHOLDER_CUSTOMER_NAME) -> DataFrame:
    """Rows whose value is not the placeholder; NULL values are dropped too (SQL three-valued logic)."""
    return df.where(F.col(column) != F.lit(placeholder))


def fill_sentinels(df: DataFrame, sentinels: dict[str, str]) -> DataFrame:
    """Replace NULL or '' in each named column with its sentinel; other columns pass unchanged."""
    return df.select(*[C.fill_missing(c, sentinels[c]).alias(c) if c in sentinels else F.col(c) for c in df.columns])


def tag_source(df: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Append constant lineage or status columns."""
    return df.withColumns({name: F.lit(value) for name, value in tags.items()})
