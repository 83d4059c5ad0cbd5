"""Flattening client A XML documents and client C JSON documents.

XML: complete ``<Transaction>`` records are cut out of each comment-free
document (a root element is optional), then each record is parsed once with
``from_xml``. JSON: each document is parsed once into a VARIANT and its
``transactions`` array and their ``items`` arrays are exploded. Both are narrow
transformations; the only possible shuffle is ``spread_documents`` on inputs
that scan as fewer partitions than there are cores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions import json as J
from feedforge.functions import shapes
from feedforge.functions import xml as X


def spread_documents(docs: DataFrame) -> DataFrame:
    """Spread documents over all cores when the scan yields fewer partitions than cores.

    Parsing is CPU-heavy per byte, and a table stored as one row group scans as
    one task. With many input partitions (the normal case at scale) this is a
    no-op and adds no shuffle.
    """
    try:
        cores = docs.sparkSession.sparkContext.defaultParallelism
        partitions = docs.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (e.g. Spark Connect) keep the scan's partitioning.
        return docs
    return docs.repartition(cores) if partitions < cores else docs


def xml_records(docs: DataFrame, keep: tuple[str, ...] = ("file_name", "ingested_at")) -> DataFrame:
    """One row per complete record: ``keep`` columns, record_pos (1-based), record text."""
    docs = spread_documents(docs)
    return docs.select(
        *keep,
        F.posexplode(X.records(X.strip_comments(F.col("raw_data")))).alias("_pos", "record"),
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("record_pos"), "record")


def parsed_xml_records(docs: DataFrame, keep: tuple[str, ...] = ("file_name", "ingested_at")) -> DataFrame:
    """Records with their parsed struct ``t``; ``inline`` keeps the parse from being repeated."""
    recs = xml_records(docs, keep)
    return recs.select(
        *keep, "record_pos",
        F.inline(F.array(F.struct(X.parse_transaction(F.col("record")).alias("t")))),
    )


def xml_item_list() -> F.Column:
    """All Item elements of a parsed record ``t``, also from several Items elements; NULL without any."""
    return F.flatten(F.filter(F.col("t.Items.Item"), lambda items: items.isNotNull()))


def xml_items(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per Items/Item of parsed records; records without items give none."""
    return parsed.select(*keep, "t", F.posexplode(xml_item_list()).alias("_ipos", "item")).withColumn(
        "item_pos", (F.col("_ipos") + 1).cast("int")
    ).drop("_ipos")


def explode_xml_records(docs: DataFrame) -> DataFrame:
    return xml_records(docs).select("file_name", "ingested_at", "record_pos", "record")


def xml_parse_failures(docs: DataFrame) -> DataFrame:
    """Complete transaction records that are no well-formed XML, e.g. for a bare ``&``: their facts are all missing."""
    records = explode_xml_records(docs)
    return records.where(~shapes.xml_record_shape("record")["well_formed"])


def explode_xml_items(docs: DataFrame) -> DataFrame:
    keep = ("file_name", "ingested_at", "record_pos")
    items = xml_items(parsed_xml_records(docs), keep)
    return items.select(
        *keep, "item_pos",
        X.text(F.col("t.TransactionID")).alias("transaction_id"),
        X.text(F.col("item.SKU")).alias("sku"),
        X.text(F.col("item.Quantity")).alias("quantity"),
        X.text(F.col("item.UnitPrice._VALUE")).alias("unit_price"),
        F.col("item.UnitPrice._currency").alias("unit_currency"),
    )


def extract_xml_text(docs: DataFrame) -> DataFrame:
    p = parsed_xml_records(docs)
    t = F.col("t")
    return p.select(
        "file_name", "ingested_at", "record_pos",
        X.text(t["TransactionID"]).alias("transaction_id"),
        X.text(t["Order"]["OrderID"]).alias("order_id"),
        X.text(t["Order"]["OrderDate"]).alias("order_date"),
        X.text(t["Order"]["Customer"]["CustomerID"]).alias("customer_id"),
        X.text(t["Order"]["Customer"]["Name"]["FirstName"]).alias("first_name"),
        X.text(t["Order"]["Customer"]["Name"]["LastName"]).alias("last_name"),
        X.text(t["Order"]["Customer"]["Email"]).alias("email"),
        X.text(t["Payment"]["Method"]).alias("payment_method"),
    )


def extract_xml_attribute(docs: DataFrame) -> DataFrame:
    p = parsed_xml_records(docs, keep=("file_name", "ingested_at"))
    return p.select(
        "file_name", "ingested_at", "record_pos",
        X.text(F.col("t.TransactionID")).alias("transaction_id"),
        X.text(F.col("t.Payment.Amount._VALUE")).alias("amount"),
        F.col("t.Payment.Amount._currency").alias("amount_currency"),
    )


def xml_corrupt_records(docs: DataFrame) -> DataFrame:
    """Per file: opening <Transaction> tags with no closing tag before the next one or the end.

    Rows repeating the same text under the same file count once. Counting is
    done per row before any shuffle; only (file, text digest, count) tuples move.
    """
    text = X.strip_comments(F.col("raw_data"))
    per_text = spread_documents(docs).select(
        "file_name",
        F.sha2(F.col("raw_data"), 256).alias("_digest"),
        (X.count_open_tags(text) - F.size(X.records(text))).alias("corrupt"),
    ).dropDuplicates(["file_name", "_digest"])
    return (
        per_text.groupBy("file_name").agg(F.sum("corrupt").alias("corrupt_records"))
        .where(F.col("corrupt_records") > 0)
    )


# ---------------------------------------------------------------- JSON


def json_documents(docs: DataFrame, keep: tuple[str, ...] = ("file_name", "ingested_at")) -> DataFrame:
    """Valid documents only, with their VARIANT ``doc``."""
    docs = spread_documents(docs)
    # inline keeps the filter from repeating the parse
    return docs.select(*keep, F.inline(F.array(F.struct(J.parse(F.col("raw_data")).alias("doc"))))).where(F.col("doc").isNotNull())


def json_transactions(docs: DataFrame, keep: tuple[str, ...] = ("file_name", "ingested_at")) -> DataFrame:
    """One row per element of each valid document's top-level transactions array (txn_pos 1-based)."""
    return json_documents(docs, keep).select(
        *keep, F.posexplode(J.array_at(F.col("doc"), "$.transactions")).alias("_pos", "txn")
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("txn_pos"), "txn")


def json_items(txns: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return txns.select(*keep, "txn_pos", "txn", F.posexplode(J.array_at(F.col("txn"), "$.items")).alias("_ipos", "item")).select(
        *keep, "txn_pos", "txn", (F.col("_ipos") + 1).cast("int").alias("item_pos"), "item"
    )


def explode_json_records(docs: DataFrame) -> DataFrame:
    t = json_transactions(docs)
    return t.select(
        "file_name", "ingested_at", "txn_pos",
        J.string_at(F.col("txn"), "$.id").alias("transaction_id"),
        F.array_size(J.array_at(F.col("txn"), "$.items")).cast("int").alias("item_count"),
    )


def explode_json_items(docs: DataFrame) -> DataFrame:
    keep = ("file_name", "ingested_at")
    i = json_items(json_transactions(docs, keep), keep)
    return i.select(
        *keep, "txn_pos", "item_pos",
        J.string_at(F.col("txn"), "$.id").alias("transaction_id"),
        J.string_at(F.col("item"), "$.sku").alias("sku"),
        J.string_at(F.col("item"), "$.price.currency").alias("currency"),
    )


def extract_json_path(docs: DataFrame) -> DataFrame:
    from feedforge.functions import cleaning as C

    t = json_transactions(docs)
    v = F.col("txn")
    return t.select(
        "file_name", "ingested_at", "txn_pos",
        J.string_at(v, "$.id").alias("transaction_id"),
        J.string_at(v, "$.order.id").alias("order_id"),
        J.string_at(v, "$.order.customer.id").alias("customer_id"),
        J.string_at(v, "$.order.customer.name").alias("customer_name"),
        C.to_iso_date(J.string_at(v, "$.order.date")).alias("order_date"),
        J.string_at(v, "$.payment.method").alias("payment_method"),
        J.money_at(v, "$.payment.total").alias("payment_total"),
    )


def parse_json_column(docs: DataFrame) -> DataFrame:
    """Per document row: parsed flag, top-level keys in document order, transactions length."""
    v = J.parse(F.col("raw_data"))
    return docs.select("file_name", "ingested_at", "raw_data", v.alias("doc")).select(
        "file_name", "ingested_at",
        F.col("doc").isNotNull().alias("parsed"),
        F.when(J.element_type(F.col("doc"), "$").startswith("OBJECT"), F.json_object_keys("raw_data")).alias("top_keys"),
        F.array_size(J.array_at(F.col("doc"), "$.transactions")).cast("bigint").alias("transactions"),
    )


def json_failed_documents(docs: DataFrame) -> DataFrame:
    return (
        docs.where(J.parse(F.col("raw_data")).isNull())
        .groupBy("file_name", "ingested_at")
        .agg(F.max(F.char_length("raw_data")).cast("bigint").alias("text_chars"))
    )
