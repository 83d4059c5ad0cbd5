"""Flattening transaction documents into deduplicated fact rows.

Both flatteners are narrow (explode + typed projection). The only shuffle is
the one-row-per-(transaction_id, sku) step, an aggregate that combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge import schemas as S
from feedforge.functions import cleaning as C
from feedforge.functions import json as J
from feedforge.functions import xml as X
from feedforge.operators import nested
from feedforge.operators.dedupe import keep_best, tie_break_order
from feedforge.sources import files

FACT_KEY = ("transaction_id", "sku")


def run_time(now: dt.datetime | None = None) -> Column:
    """processed_at of one run: the session-local load time, fixed for the whole query."""
    if now is None:
        return F.localtimestamp()
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def dedupe_facts(lines: DataFrame, keys=FACT_KEY) -> DataFrame:
    """One row per key: the largest total_amount (NULL last), ties by the other columns ascending."""
    order = tie_break_order(S.FACT_COLUMNS, [("total_amount", "desc")], exclude=keys)
    return keep_best(lines, list(keys), order)


def xml_fact_lines(docs: DataFrame, processed_at: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fact lines of client A XML documents, before deduplication; then the columns ``keep``."""
    parsed = nested.parsed_xml_records(docs, keep)
    t = F.col("t")
    items = parsed.select(
        *keep, X.text(t["TransactionID"]).alias("transaction_id"), "t",
        F.explode(nested.xml_item_list()).alias("item"),
    ).where(F.col("transaction_id").isNotNull())
    item = F.col("item")
    return items.select(
        "transaction_id",
        F.coalesce(X.text(t["Order"]["OrderID"]), F.lit(S.UNKNOWN_ORDER)).alias("order_id"),
        F.coalesce(X.text(t["Order"]["Customer"]["CustomerID"]), F.lit(S.UNKNOWN_CUSTOMER)).alias("customer_key"),
        X.text(item["SKU"]).alias("sku"),
        C.to_date_or_sentinel(F.coalesce(X.text(t["Order"]["OrderDate"]), F.lit(""))).alias("order_date"),
        F.abs(C.to_whole_number(X.text(item["Quantity"]))).alias("quantity"),
        F.abs(C.to_money(X.text(item["UnitPrice"]["_VALUE"]))).alias("unit_price"),
        F.abs(C.to_money(X.text(t["Payment"]["Amount"]["_VALUE"]))).alias("total_amount"),
        F.coalesce(F.nullif(t["Payment"]["Amount"]["_currency"], F.lit("")), F.lit(S.DEFAULT_CURRENCY)).alias("currency"),
        F.coalesce(X.text(t["Payment"]["Method"]), F.lit(S.UNKNOWN_METHOD)).alias("payment_method"),
        F.lit(S.COMPLETED).alias("transaction_status"),
        F.lit(S.CLIENT_A_XML).alias("client_source"),
        processed_at.alias("processed_at"),
        *keep,
    )


def json_fact_lines(docs: DataFrame, processed_at: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fact lines of client C JSON documents, before deduplication; then the columns ``keep``."""
    items = nested.json_items(nested.json_transactions(docs, keep), keep)
    v, item = F.col("txn"), F.col("item")
    return items.select(
        J.present_text(v, "$.id").alias("transaction_id"),
        F.coalesce(J.present_text(v, "$.order.id"), F.lit(S.UNKNOWN_ORDER)).alias("order_id"),
        F.coalesce(J.present_text(v, "$.order.customer.id"), F.lit(S.UNKNOWN_CUSTOMER)).alias("customer_key"),
        J.present_text(item, "$.sku").alias("sku"),
        C.to_date_or_sentinel(F.coalesce(J.present_text(v, "$.order.date"), F.lit(""))).alias("order_date"),
        F.abs(J.whole_number_at(item, "$.qty")).alias("quantity"),
        F.abs(J.money_at(item, "$.price.amount")).alias("unit_price"),
        F.abs(J.money_at(v, "$.payment.total")).alias("total_amount"),
        F.coalesce(J.present_text(item, "$.price.currency"), F.lit(S.DEFAULT_CURRENCY)).alias("currency"),
        F.coalesce(J.present_text(v, "$.payment.method"), F.lit(S.UNKNOWN_METHOD)).alias("payment_method"),
        F.lit(S.COMPLETED).alias("transaction_status"),
        F.lit(S.CLIENT_C_JSON).alias("client_source"),
        processed_at.alias("processed_at"),
        *keep,
    )


def large_xml_facts(spark: SparkSession, root: str, folders=None) -> DataFrame:
    """Facts of XML files below ``root`` that may be too large for one task, each read in many parts."""
    return fact_from_xml(files.read_document_parts(spark, root, folders).select(F.col("text").alias("raw_data")))


def value_losses(xml_docs: DataFrame, json_docs: DataFrame) -> DataFrame:
    """(client_source, file_name, field, lost_values): values that are present but become NULL in the facts.

    Order dates and totals count once for each record, with or without an id or items;
    quantities and unit prices once for each item. Missing and empty values are not lost.
    Items are counted inside their record, so only one row per record moves.
    """

    def lost(present: Column, converted: Column) -> Column:
        return present & converted.isNull()

    def lost_items(items: Column, is_lost) -> Column:
        return F.coalesce(F.size(F.filter(items, is_lost)), F.lit(0))

    def text_lost(c: Column, convert) -> Column:
        return lost(X.text(c).isNotNull(), convert(X.text(c)))

    t, items = F.col("t"), nested.xml_item_list()
    xml = nested.parsed_xml_records(xml_docs, keep=("file_name",)).select(
        F.lit(S.CLIENT_A_XML).alias("client_source"), "file_name",
        text_lost(t["Order"]["OrderDate"], C.to_iso_date).cast("int").alias("order_date"),
        text_lost(t["Payment"]["Amount"]["_VALUE"], C.to_money).cast("int").alias("total_amount"),
        lost_items(items, lambda i: text_lost(i["Quantity"], C.to_whole_number)).alias("quantity"),
        lost_items(items, lambda i: text_lost(i["UnitPrice"]["_VALUE"], C.to_money)).alias("unit_price"),
    )
    v = F.col("txn")
    date = J.present_text(v, "$.order.date")
    json = nested.json_transactions(json_docs, keep=("file_name",)).select(
        F.lit(S.CLIENT_C_JSON).alias("client_source"), "file_name",
        lost(date.isNotNull(), C.to_iso_date(date)).cast("int").alias("order_date"),
        lost(J.is_present(v, "$.payment.total"), J.money_at(v, "$.payment.total")).cast("int").alias("total_amount"),
        lost_items(J.array_at(v, "$.items"), lambda i: lost(J.is_present(i, "$.qty"), J.whole_number_at(i, "$.qty"))).alias("quantity"),
        lost_items(J.array_at(v, "$.items"), lambda i: lost(J.is_present(i, "$.price.amount"), J.money_at(i, "$.price.amount"))).alias("unit_price"),
    )
    fields = ["order_date", "total_amount", "quantity", "unit_price"]
    sums = xml.union(json).groupBy("client_source", "file_name").agg(*(F.sum(f).alias(f) for f in fields))
    return sums.unpivot(["client_source", "file_name"], fields, "field", "lost_values").where("lost_values > 0")


def fact_from_xml(docs: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Client A XML documents (raw_data, ...) to deduplicated fact rows."""
    return dedupe_facts(xml_fact_lines(docs, processed_at if processed_at is not None else run_time()))


def fact_from_json(docs: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Client C JSON documents (raw_data, ...) to deduplicated fact rows."""
    return dedupe_facts(json_fact_lines(docs, processed_at if processed_at is not None else run_time()))


def all_facts(xml_docs: DataFrame, json_docs: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Facts of both clients; deduplication stays within each source."""
    ts = processed_at if processed_at is not None else run_time()
    return fact_from_xml(xml_docs, ts).unionByName(fact_from_json(json_docs, ts))


def transactions(facts: DataFrame) -> DataFrame:
    """One row per (client_source, transaction_id) with non-NULL id: its total is the largest
    non-NULL total_amount of its rows, with the payment method of the row holding it."""
    f = facts.where(F.col("transaction_id").isNotNull())
    best = F.max_by(F.col("payment_method"), F.struct(F.col("total_amount").isNotNull(), F.col("total_amount")))
    return f.groupBy("client_source", "transaction_id").agg(
        F.max("total_amount").alias("total_amount"), best.alias("payment_method"),
    )


def paid_by_payment_method(facts_xml: DataFrame) -> DataFrame:
    """What the XML feed says was paid per method, each transaction counted once."""
    return (
        transactions(facts_xml)
        .groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("total_amount").cast("decimal(20,2)").alias("amount_paid"),
        )
    )
