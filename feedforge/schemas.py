"""Schemas, feed layouts and the constants the cleaning rules depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# Exact field values that a bronze CSV load turns into NULL ("Unknown" and " " stay).
CSV_NULL_TOKENS = ("", "NULL", "null", "UNKNOWN")

# Banner lines that wrap delivered files.
BANNER_PREFIXES = ("----- START", "----- END")

# Sentinels written into silver when a reference is missing.
UNKNOWN_ORDER = "UNKNOWN_ORD"
UNKNOWN_CUSTOMER = "UNKNOWN_CUST"
UNKNOWN_METHOD = "UNKNOWN"
DEFAULT_CURRENCY = "USD"
DEFAULT_TIER = "STANDARD"
SENTINEL_DATE = "1900-01-01"
COMPLETED = "COMPLETED"
PLACEHOLDER_CUSTOMER_NAME = "Unknown User"

# Lineage tags, one per conformed source.
CLIENT_A_CSV = "CLIENT_A_CSV"
CLIENT_C_CSV = "CLIENT_C_CSV"
CLIENT_A_XML = "CLIENT_A_XML"
CLIENT_C_JSON = "CLIENT_C_JSON"

# Email shape accepted by the customer rules (anchored on the whole trimmed value).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Text accepted as booleans, compared in lower case.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Bronze CSV feeds: folder under the client, bronze table, columns by position.
CSV_FEEDS = {
    "client_a/csv/customers": ("raw_a_customers", ("customer_id", "first_name", "last_name", "email", "loyalty_tier", "signup_source", "is_active")),
    "client_a/csv/orders": ("raw_a_orders", ("order_id", "customer_id", "order_date", "order_status", "channel")),
    "client_a/csv/products": ("raw_a_products", ("sku", "product_name", "category", "unit_price", "currency", "is_active")),
    "client_c/csv/customers": ("raw_c_customers", ("customer_id", "customer_name", "email", "segment", "is_active")),
    "client_c/csv/orders": ("raw_c_orders", ("order_id", "customer_id", "order_date", "order_status")),
    "client_c/csv/products": ("raw_c_products", ("sku", "product_name", "category", "unit_price", "currency", "is_active")),
    "client_c/csv/payments": ("raw_c_payments", ("payment_id", "order_id", "payment_method", "amount", "currency", "status")),
}

XML_FOLDER = "client_a/xml"
JSON_FOLDER = "client_c/json"

MONEY = T.DecimalType(10, 2)

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("raw_data", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

JSON_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("raw_data", T.StringType()),
    T.StructField("parsed", T.BooleanType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

DIM_CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_key", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("client_source", T.StringType()),
])

DIM_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("client_source", T.StringType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_key", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("transaction_status", T.StringType()),
    T.StructField("client_source", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])

FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# The parts of one client A <Transaction> record that silver reads. Every leaf is
# text here and typed later, so that empty and malformed values survive parsing.
XML_TRANSACTION_DDL = (
    "TransactionID string, "
    "Order struct<OrderID: string, OrderDate: string, "
    "Customer: struct<CustomerID: string, Name: struct<FirstName: string, LastName: string>, Email: string>>, "
    "Items array<struct<Item: array<struct<SKU: string, Description: string, Quantity: string, "
    "UnitPrice: struct<_VALUE: string, _currency: string>>>>>, "
    "Payment struct<Method: string, Amount: struct<_VALUE: string, _currency: string>>"
)

# Expected element paths below <Transaction>, and key paths of a JSON transaction.
XML_KNOWN_PATHS = (
    "TransactionID", "Order", "Order/OrderID", "Order/OrderDate", "Order/Customer",
    "Order/Customer/CustomerID", "Order/Customer/Name", "Order/Customer/Name/FirstName",
    "Order/Customer/Name/LastName", "Order/Customer/Email", "Items", "Items/Item",
    "Items/Item/SKU", "Items/Item/Description", "Items/Item/Quantity", "Items/Item/UnitPrice",
    "Payment", "Payment/Method", "Payment/Amount",
)
JSON_KNOWN_PATHS = (
    "id", "order", "order.id", "order.date", "order.customer", "order.customer.id",
    "order.customer.name", "order.customer.email", "items", "items.sku", "items.description",
    "items.qty", "items.price", "items.price.amount", "items.price.currency", "payment",
    "payment.method", "payment.total",
)
