"""Runnable jobs over a folder of stored bronze tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` (``<name>.parquet`` each) and returns the result DataFrame
without collecting it. They are thin: the logic lives in ``operators`` and ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge import schemas as S
from feedforge.functions import cleaning as C
from feedforge.functions import shapes
from feedforge.operators import nested
from feedforge.operators import rows as R
from feedforge.operators.dedupe import keep_best
from feedforge.plans import analytics as AN
from feedforge.plans import customers as CU
from feedforge.plans import facts as FA
from feedforge.plans import layers, orders
from feedforge.plans import products as PR
from feedforge.plans import reports as RP
from feedforge.plans import sales
from feedforge.session import fresh_folder, materialize
from feedforge.tables import read_table


def _xml_docs(spark, d):
    return read_table(spark, d, "raw_xml_docs")


def _json_docs(spark, d):
    return read_table(spark, d, "raw_json_docs")


# ---------------------------------------------------------------- nested documents


def explode_xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.explode_xml_records(_xml_docs(spark, tables_dir))


def explode_xml_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.explode_xml_items(_xml_docs(spark, tables_dir))


def extract_xml_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.extract_xml_text(_xml_docs(spark, tables_dir))


def extract_xml_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.extract_xml_attribute(_xml_docs(spark, tables_dir))


def xml_corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.xml_corrupt_records(_xml_docs(spark, tables_dir))


def explode_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.explode_json_records(_json_docs(spark, tables_dir))


def explode_json_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.explode_json_items(_json_docs(spark, tables_dir))


def extract_json_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.extract_json_path(_json_docs(spark, tables_dir))


def parse_json_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.parse_json_column(_json_docs(spark, tables_dir))


def json_failed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.json_failed_documents(_json_docs(spark, tables_dir))


# ---------------------------------------------------------------- facts


def fact_from_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FA.fact_from_xml(_xml_docs(spark, tables_dir))


def fact_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FA.fact_from_json(_json_docs(spark, tables_dir))


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of both clients from the stored document tables."""
    return FA.all_facts(_xml_docs(spark, tables_dir), _json_docs(spark, tables_dir))


def paid_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FA.paid_by_payment_method(FA.fact_from_xml(_xml_docs(spark, tables_dir)))


# ---------------------------------------------------------------- column cleaning on bronze tables


def trim_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_a_customers")
    return raw.select(*[C.trim_spaces(c).alias(c) for c in raw.columns])


def normalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = read_table(spark, tables_dir, "raw_a_customers").select(
        F.lit(S.CLIENT_A_CSV).alias("client_source"), "customer_id", C.upper_label("loyalty_tier", S.DEFAULT_TIER).alias("segment"))
    c = read_table(spark, tables_dir, "raw_c_customers").select(
        F.lit(S.CLIENT_C_CSV).alias("client_source"), "customer_id", C.upper_label("segment").alias("segment"))
    return a.unionByName(c)


def split_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_c_customers")
    return raw.select("customer_id", C.name_part("customer_name", 1).alias("first_name"), C.name_part("customer_name", 2).alias("last_name"))


def strip_annotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_a_orders")
    return raw.select("order_id", C.strip_annotation("order_status").alias("order_status"), C.has_annotation("order_status").alias("annotated"))


def validate_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = read_table(spark, tables_dir, "raw_a_customers").select(F.lit(S.CLIENT_A_CSV).alias("client_source"), "customer_id", C.validate_email("email").alias("email_valid"))
    c = read_table(spark, tables_dir, "raw_c_customers").select(F.lit(S.CLIENT_C_CSV).alias("client_source"), "customer_id", C.validate_email("email").alias("email_valid"))
    return a.unionByName(c)


def to_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_a_customers").select("customer_id", C.to_boolean("is_active").alias("is_active"))


def to_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_c_payments").select("payment_id", C.to_money("amount").alias("amount_value"))


def to_date_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_a_orders").select("order_id", C.to_date_or_sentinel("order_date").alias("order_date"))


def abs_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_c_payments").select("payment_id", F.abs(C.to_money("amount")).alias("amount_abs"))


def require_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.require_key(read_table(spark, tables_dir, "raw_a_orders"), "order_id")


def drop_placeholder_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.drop_placeholder_rows(read_table(spark, tables_dir, "raw_c_customers"))


def fill_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_a_orders")
    return R.fill_sentinels(raw, {"order_id": S.UNKNOWN_ORDER, "customer_id": S.UNKNOWN_CUSTOMER})


def tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_c_payments")
    return R.tag_source(raw, {"client_source": S.CLIENT_C_CSV, "transaction_status": S.COMPLETED})


def dedupe_keep_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payment per order_id (as stored): the largest absolute amount, ties by payment_id and the rest."""
    raw = read_table(spark, tables_dir, "raw_c_payments").select(
        "order_id", "payment_id", "payment_method", F.abs(C.to_money("amount")).alias("amount_value"), "currency", "status")
    order = [("amount_value", "desc"), ("payment_id", "asc"), ("payment_method", "asc"), ("currency", "asc"), ("status", "asc")]
    return keep_best(raw, ["order_id"], order)


# ---------------------------------------------------------------- dimensions


def conform_customers_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CU.conform_customers_a(read_table(spark, tables_dir, "raw_a_customers"))


def conform_customers_c(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CU.conform_customers_c(read_table(spark, tables_dir, "raw_c_customers"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CU.union_customers(read_table(spark, tables_dir, "raw_a_customers"), read_table(spark, tables_dir, "raw_c_customers"))


def dim_customers(spark: SparkSession, tables_dir: str, silver_layer: str | None = None) -> DataFrame:
    """Build dim_customers and write it to the silver layer, replacing previous contents."""
    dim = CU.dim_customers(read_table(spark, tables_dir, "raw_a_customers"), read_table(spark, tables_dir, "raw_c_customers"))
    path = layers.table_path(silver_layer or layers.create_layer(spark, fresh_folder(spark, "warehouse"), "silver"), "dim_customers")
    layers.replace_table(dim, path, S.DIM_CUSTOMERS_SCHEMA)
    return layers.read_table(spark, path)


def dim_products(spark: SparkSession, tables_dir: str, silver_layer: str | None = None) -> DataFrame:
    """Build dim_products and write it to the silver layer, replacing previous contents."""
    dim = PR.dim_products(read_table(spark, tables_dir, "raw_a_products"), read_table(spark, tables_dir, "raw_c_products"))
    path = layers.table_path(silver_layer or layers.create_layer(spark, fresh_folder(spark, "warehouse"), "silver"), "dim_products")
    layers.replace_table(dim, path, S.DIM_PRODUCTS_SCHEMA)
    return layers.read_table(spark, path)


def replace_layer_table(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Create the silver layer if absent and write dim_customers into it twice: one copy remains."""
    base = base or fresh_folder(spark, "warehouse")
    silver = layers.create_layer(spark, base, "silver")
    dim_customers(spark, tables_dir, silver)
    return dim_customers(spark, tables_dir, silver)


def append_layer_table(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Append fact_from_json twice to an empty fact table, binding columns by name."""
    base = base or fresh_folder(spark, "warehouse")
    path = layers.table_path(layers.create_layer(spark, base, "silver"), "fact_transactions")
    layers.create_empty_table(spark, path, S.FACT_SCHEMA)
    # Column order differs from the table's on purpose: the append must bind by name.
    rows = materialize(FA.fact_from_json(_json_docs(spark, tables_dir)))
    shuffled = rows.select(*reversed(rows.columns))
    layers.append_table(spark, shuffled, path)
    layers.append_table(spark, shuffled, path)
    return layers.read_table(spark, path)


def stamp_audit_time(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Append distinct (file_name, raw_data) to a new bronze table; ingested_at defaults to load time."""
    base = base or fresh_folder(spark, "warehouse")
    path = layers.table_path(layers.create_layer(spark, base, "bronze"), "raw_xml_docs")
    layers.create_empty_table(spark, path, S.DOCUMENT_SCHEMA)
    pairs = _xml_docs(spark, tables_dir).select("file_name", "raw_data").distinct()
    layers.append_table(spark, pairs, path, defaults={"ingested_at": layers.load_time()})
    return layers.read_table(spark, path)


# ---------------------------------------------------------------- reports


def _facts_both(spark, d):
    return FA.all_facts(_xml_docs(spark, d), _json_docs(spark, d))


def daily_revenue_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.daily_revenue_by_client(_facts_both(spark, tables_dir))


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.rolling_7day_revenue(RP.daily_revenue_by_client(_facts_both(spark, tables_dir)))


def top_skus_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.top_skus_by_quantity(_facts_both(spark, tables_dir))


def sku_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.sku_pair_counts(_facts_both(spark, tables_dir))


def approx_distinct_customers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_distinct_customers_by_day(_facts_both(spark, tables_dir))


def approx_total_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_total_percentiles(_facts_both(spark, tables_dir))


def price_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.price_outlier_flags(_facts_both(spark, tables_dir))


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.payment_reconciliation(_facts_both(spark, tables_dir))


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.customer_purchase_summary(_facts_both(spark, tables_dir))


def orphan_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = CU.dim_customers(read_table(spark, tables_dir, "raw_a_customers"), read_table(spark, tables_dir, "raw_c_customers"))
    return RP.orphan_key_report(dim, _facts_both(spark, tables_dir), read_table(spark, tables_dir, "raw_a_orders"), read_table(spark, tables_dir, "raw_c_orders"))


def payment_status_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.payment_status_reconciliation(read_table(spark, tables_dir, "raw_c_payments"), read_table(spark, tables_dir, "raw_c_orders"))


def order_fact_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.order_fact_coverage(read_table(spark, tables_dir, "raw_a_orders"), FA.fact_from_xml(_xml_docs(spark, tables_dir)))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.schema_drift_report(_xml_docs(spark, tables_dir), _json_docs(spark, tables_dir))


def duplicate_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.duplicate_transaction_report(_xml_docs(spark, tables_dir), _json_docs(spark, tables_dir))


def data_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [table for table, _ in S.CSV_FEEDS.values()]
    return RP.data_quality_scorecard({n: read_table(spark, tables_dir, n) for n in names})


def fact_lineage_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.fact_lineage_by_file(_xml_docs(spark, tables_dir), _json_docs(spark, tables_dir))


def parse_xml_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = nested.xml_records(_xml_docs(spark, tables_dir))
    return recs.select("file_name", "ingested_at", "record_pos", shapes.xml_record_shape(F.col("record")).alias("s")).select(
        "file_name", "ingested_at", "record_pos", "s.well_formed", "s.children", "s.item_count"
    )


# ---------------------------------------------------------------- analytics


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.customer_identity_clusters(read_table(spark, tables_dir, "raw_a_customers"), read_table(spark, tables_dir, "raw_c_customers"))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.customer_segments_kmeans(_facts_both(spark, tables_dir))


def payment_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.payment_failure_model(read_table(spark, tables_dir, "raw_c_payments"))


def product_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.product_category_classifier(read_table(spark, tables_dir, "raw_a_products"), read_table(spark, tables_dir, "raw_c_products"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for the column rules

_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MONEY_SQL = "CASE WHEN regexp_matches(trim({c}, ' '), '" + _NUM + "') THEN try_cast(trim({c}, ' ') AS DECIMAL(10,2)) END"
_BOOL_SQL = (
    "CASE WHEN lower(split_part(trim({c}, ' '), ' ', 1)) IN ('true','t','yes','y','on','1') THEN true "
    "WHEN lower(split_part(trim({c}, ' '), ' ', 1)) IN ('false','f','no','n','off','0') THEN false END"
)
_EMAIL_SQL = "CASE WHEN regexp_full_match(trim({c}, ' '), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}') THEN trim({c}, ' ') END"

TRIM_FIELDS_SQL = "SELECT " + ", ".join(
    f"trim({c}, ' ') AS {c}" for c in ("customer_id", "first_name", "last_name", "email", "loyalty_tier", "signup_source", "is_active")
) + " FROM raw_a_customers"

NORMALIZE_CATEGORY_SQL = """
SELECT 'CLIENT_A_CSV' AS client_source, customer_id, upper(coalesce(nullif(trim(loyalty_tier, ' '), ''), 'STANDARD')) AS segment FROM raw_a_customers
UNION ALL
SELECT 'CLIENT_C_CSV', customer_id, upper(trim(segment, ' ')) FROM raw_c_customers
"""

SPLIT_FULL_NAME_SQL = """
SELECT customer_id, split_part(trim(customer_name, ' '), ' ', 1) AS first_name, split_part(trim(customer_name, ' '), ' ', 2) AS last_name
FROM raw_c_customers
"""

STRIP_ANNOTATION_SQL = r"""
SELECT order_id, regexp_replace(order_status, '\s*<--.*$', '', 's') AS order_status, coalesce(contains(order_status, '<--'), false) AS annotated
FROM raw_a_orders
"""

VALIDATE_EMAIL_SQL = (
    "SELECT 'CLIENT_A_CSV' AS client_source, customer_id, " + _EMAIL_SQL.format(c="email") + " AS email_valid FROM raw_a_customers "
    "UNION ALL SELECT 'CLIENT_C_CSV', customer_id, " + _EMAIL_SQL.format(c="email") + " FROM raw_c_customers"
)

TO_BOOLEAN_SQL = "SELECT customer_id, " + _BOOL_SQL.format(c="is_active") + " AS is_active FROM raw_a_customers"

TO_NUMERIC_SQL = "SELECT payment_id, " + _MONEY_SQL.format(c="amount") + " AS amount_value FROM raw_c_payments"

ABS_MEASURES_SQL = "SELECT payment_id, abs(" + _MONEY_SQL.format(c="amount") + ") AS amount_abs FROM raw_c_payments"

TO_DATE_SENTINEL_SQL = """
SELECT order_id,
  CASE WHEN order_date IS NULL OR order_date = '' THEN DATE '1900-01-01'
       WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date
FROM raw_a_orders
"""

REQUIRE_KEY_SQL = "SELECT * FROM raw_a_orders WHERE order_id IS NOT NULL AND trim(order_id, ' ') <> ''"

DROP_PLACEHOLDER_ROWS_SQL = "SELECT * FROM raw_c_customers WHERE customer_name <> 'Unknown User'"

FILL_SENTINELS_SQL = """
SELECT coalesce(nullif(order_id, ''), 'UNKNOWN_ORD') AS order_id, coalesce(nullif(customer_id, ''), 'UNKNOWN_CUST') AS customer_id,
       order_date, order_status, channel
FROM raw_a_orders
"""

TAG_SOURCE_SQL = "SELECT *, 'CLIENT_C_CSV' AS client_source, 'COMPLETED' AS transaction_status FROM raw_c_payments"

DEDUPE_KEEP_BEST_SQL = (
    "SELECT order_id, payment_id, payment_method, amount_value, currency, status FROM ("
    " SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY amount_value DESC NULLS LAST, payment_id NULLS LAST,"
    " payment_method NULLS LAST, currency NULLS LAST, status NULLS LAST) AS rn FROM ("
    " SELECT order_id, payment_id, payment_method, abs(" + _MONEY_SQL.format(c="amount") + ") AS amount_value, currency, status"
    " FROM raw_c_payments)) WHERE rn = 1"
)


def currency_mix_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.currency_mix_by_client(_facts_both(spark, tables_dir))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.late_delivery_report(read_table(spark, tables_dir, "landed_files"))


def payment_fact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.payment_fact_match(read_table(spark, tables_dir, "raw_c_payments"), FA.fact_from_json(_json_docs(spark, tables_dir)))


def unit_currency_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.unit_currency_mismatch(_xml_docs(spark, tables_dir))


def key_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [table for table, _ in S.CSV_FEEDS.values()]
    return RP.key_conflict_report({n: read_table(spark, tables_dir, n) for n in names})


def fact_value_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the transaction documents that are present but become NULL in the facts, per file and field."""
    return FA.value_losses(_xml_docs(spark, tables_dir), _json_docs(spark, tables_dir))


def monthly_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales of both clients by customer segment and product category."""
    a, c = (read_table(spark, tables_dir, f"raw_{client}_customers") for client in "ac")
    return sales.monthly_sales(facts(spark, tables_dir), CU.union_customers(a, c), dim_products(spark, tables_dir))


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers first seen in a month order again in each later month, per client."""
    return sales.retention_cohorts(facts(spark, tables_dir))


def _silver_table(spark: SparkSession, rows: DataFrame, name: str, silver_layer: str | None) -> DataFrame:
    """Write ``rows`` as a silver table, replacing its previous contents."""
    path = layers.table_path(silver_layer or layers.create_layer(spark, fresh_folder(spark, "warehouse"), "silver"), name)
    layers.replace_table(rows, path)
    return layers.read_table(spark, path)


def fact_orders(spark: SparkSession, tables_dir: str, silver_layer: str | None = None) -> DataFrame:
    """Build the order table of both clients, one row per order, and write it to the silver layer."""
    rows = orders.fact_orders(read_table(spark, tables_dir, "raw_a_orders"), read_table(spark, tables_dir, "raw_c_orders"))
    return _silver_table(spark, rows, "fact_orders", silver_layer)


def fact_payments(spark: SparkSession, tables_dir: str, silver_layer: str | None = None) -> DataFrame:
    """Build client C's payment table, one row per payment, and write it to the silver layer."""
    return _silver_table(spark, orders.fact_payments(read_table(spark, tables_dir, "raw_c_payments")), "fact_payments", silver_layer)


def golden_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master record per person across both clients, with the purchases of all the person's customer ids."""
    a, c = (read_table(spark, tables_dir, f"raw_{client}_customers") for client in "ac")
    return CU.golden_customers(a, c, AN.customer_identity_clusters(a, c), customer_purchase_summary(spark, tables_dir))
