"""Whole-delivery jobs: landed files -> bronze layer -> silver tables.

Layers live under a warehouse folder: ``bronze/`` and ``silver/``. A full run
replaces every table, so a rerun on the same files leaves the same contents.
``fact_transactions`` alone adds to the bronze document tables, each run a partition
of its own, and reads back only that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge import schemas as S
from feedforge.plans import customers as CU
from feedforge.plans import facts as FA
from feedforge.plans import landing
from feedforge.plans import layers
from feedforge.plans import products as PR
from feedforge.session import materialize


def fact_transactions(spark: SparkSession, root: str, warehouse: str, replace_bronze: bool = False) -> DataFrame:
    """Land XML and JSON files into bronze, flatten both to facts and replace the fact table.

    The fact table is partitioned by client_source so that per-client readers
    prune to their own files.
    """
    bronze = layers.create_layer(spark, warehouse, "bronze")
    silver = layers.create_layer(spark, warehouse, "silver")
    xml_docs = landing.bronze_xml(spark, root, bronze, replace_bronze)
    json_docs = landing.bronze_json(spark, root, bronze, replace_bronze)
    facts = FA.all_facts(xml_docs, json_docs)
    path = layers.table_path(silver, "fact_transactions")
    layers.replace_table(facts, path, S.FACT_SCHEMA, partition_by=["client_source"])
    return layers.read_table(spark, path).select(*S.FACT_COLUMNS)


def silver_full_run(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Bronze CSV feeds, bronze documents, then the three silver tables; returns their row counts."""
    bronze = layers.create_layer(spark, warehouse, "bronze")
    silver = layers.create_layer(spark, warehouse, "silver")
    landing.bronze_csv_feeds(spark, root, bronze)

    def raw(table):
        return layers.read_table(spark, layers.table_path(bronze, table))

    dims = {
        "dim_customers": (CU.dim_customers(raw("raw_a_customers"), raw("raw_c_customers")), S.DIM_CUSTOMERS_SCHEMA),
        "dim_products": (PR.dim_products(raw("raw_a_products"), raw("raw_c_products")), S.DIM_PRODUCTS_SCHEMA),
    }
    for name, (df, schema) in dims.items():
        layers.replace_table(df, layers.table_path(silver, name), schema)
    fact_transactions(spark, root, warehouse, replace_bronze=True)
    counts = None
    for name in ("dim_customers", "dim_products", "fact_transactions"):
        c = layers.read_table(spark, layers.table_path(silver, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def customer_history(existing: tuple[DataFrame, DataFrame], root: str, arrivals: DataFrame, warehouse: str) -> DataFrame:
    """Write the table of all customer versions: the bronze rows of clients A and C in ``existing``, then each delivered file's.

    ``arrivals`` says when each file of ``root`` arrived: file_name, delivered_at.
    """
    spark = arrivals.sparkSession
    rows = landing.bronze_csv_rows(landing.classified_csv_lines(spark, root)).join(arrivals, "file_name")
    place = ("file_name", "line_num", "delivered_at")
    delivered = CU.conform_customers_a(landing.feed_table(rows, "client_a/csv/customers", place), place).unionByName(
        CU.conform_customers_c(landing.feed_table(rows, "client_c/csv/customers", place), place)
    )
    path = layers.table_path(layers.create_layer(spark, warehouse, "silver"), "customer_history")
    layers.replace_table(CU.customer_versions(CU.union_customers(*existing), delivered), path)
    return layers.read_table(spark, path)


def dim_customers_upsert(spark: SparkSession, tables_dir_customers: tuple[DataFrame, DataFrame], root: str, warehouse: str) -> DataFrame:
    """Merge the delivered customer feeds into an existing dim_customers table by key.

    ``tables_dir_customers`` holds the bronze (client A, client C) customer rows
    the existing dimension was built from.
    """
    silver = layers.create_layer(spark, warehouse, "silver")
    path = layers.table_path(silver, "dim_customers")
    raw_a, raw_c = tables_dir_customers
    layers.replace_table(CU.dim_customers(raw_a, raw_c), path, S.DIM_CUSTOMERS_SCHEMA)

    rows = landing.bronze_csv_rows(landing.classified_csv_lines(spark, root))
    delivered = CU.conform_customers_a(landing.feed_table(rows, "client_a/csv/customers")).unionByName(
        CU.conform_customers_c(landing.feed_table(rows, "client_c/csv/customers"))
    )
    # The merge reads the table it replaces, so it is materialised (lineage cut) first.
    merged = materialize(CU.upsert_customers(layers.read_table(spark, path), delivered))
    layers.replace_table(merged, path, S.DIM_CUSTOMERS_SCHEMA)
    return layers.read_table(spark, path)
