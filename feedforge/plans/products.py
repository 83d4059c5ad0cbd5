"""Conforming the two clients' bronze product feeds into ``dim_products``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge import schemas as S
from feedforge.functions import cleaning as C
from feedforge.operators.dedupe import keep_best, tie_break_order

DIM_COLUMNS = tuple(f.name for f in S.DIM_PRODUCTS_SCHEMA.fields)


def conform_products(raw: DataFrame, client_source: str) -> DataFrame:
    return raw.where(C.has_key("sku")).select(
        C.trim_spaces("sku").alias("sku"),
        C.trim_spaces("product_name").alias("product_name"),
        C.trim_spaces("category").alias("category"),
        F.abs(C.to_money("unit_price")).alias("unit_price"),
        C.short_code("currency").alias("currency"),
        F.lit(client_source).alias("client_source"),
    )


def dim_products(raw_a: DataFrame, raw_c: DataFrame) -> DataFrame:
    """One row per SKU at its highest absolute price (NULL last), ties by the other columns."""
    rows = conform_products(raw_a, S.CLIENT_A_CSV).unionByName(conform_products(raw_c, S.CLIENT_C_CSV))
    order = tie_break_order(DIM_COLUMNS, [("unit_price", "desc")], exclude=("sku",))
    return keep_best(rows, ["sku"], order)


def _conform_sql(table: str, tag: str) -> str:
    num = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return f"""
SELECT trim(sku, ' ') AS sku, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
       abs(CASE WHEN regexp_matches(trim(unit_price, ' '), '{num}') THEN try_cast(trim(unit_price, ' ') AS DECIMAL(10,2)) END) AS unit_price,
       CASE WHEN length(trim(currency, ' ')) <= 3 THEN trim(currency, ' ') END AS currency, '{tag}' AS client_source
FROM {table} WHERE trim(sku, ' ') <> ''"""


# Reference SQL (DuckDB) for dim_products over the bronze product tables.
DIM_PRODUCTS_SQL = f"""
SELECT sku, product_name, category, unit_price, currency, client_source FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY unit_price DESC NULLS LAST, product_name NULLS LAST,
     category NULLS LAST, currency NULLS LAST, client_source NULLS LAST) AS rn
  FROM ({_conform_sql('raw_a_products', 'CLIENT_A_CSV')} UNION ALL {_conform_sql('raw_c_products', 'CLIENT_C_CSV')})) WHERE rn = 1
"""
