"""Record-level XML and JSON operators against plain-Python readings of the stored documents."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from pyspark.sql import functions as F
from feedforge.operators import nested
from feedforge.functions import json as J
from feedforge.functions import cleaning as C
from feedforge import jobs
from tests import brute
from tests.helpers import assert_same_bag

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(spark, tables, name, cols):
    return [tuple(r[c] for c in cols) for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


def _txt(el):
    return brute._text(el)


def test_explode_xml_records(spark, tables):
    docs = _rows(spark, tables, "raw_xml_docs", ("file_name", "ingested_at", "raw_data"))
    expected = [(f, t, i, r) for f, t, raw in docs for i, r in enumerate(brute.xml_records(raw), 1)]
    assert_same_bag([tuple(r) for r in jobs.explode_xml_records(spark, tables).collect()], expected)


def test_extract_xml_text_and_attribute(spark, tables):
    docs = _rows(spark, tables, "raw_xml_docs", ("file_name", "ingested_at", "raw_data"))
    texts, attrs = [], []
    paths = ("TransactionID", "Order/OrderID", "Order/OrderDate", "Order/Customer/CustomerID",
             "Order/Customer/Name/FirstName", "Order/Customer/Name/LastName", "Order/Customer/Email", "Payment/Method")
    for f, t, raw in docs:
        for i, rec in enumerate(brute.xml_records(raw), 1):
            try:
                root = ET.fromstring(rec)
            except ET.ParseError:
                texts.append((f, t, i) + (None,) * len(paths))
                attrs.append((f, t, i, None, None, None))
                continue
            texts.append((f, t, i) + tuple(_txt(root.find(p)) for p in paths))
            amount = root.find("Payment/Amount")
            attrs.append((f, t, i, _txt(root.find("TransactionID")), _txt(amount), amount.get("currency") if amount is not None else None))
    assert_same_bag([tuple(r) for r in jobs.extract_xml_text(spark, tables).collect()], texts)
    assert_same_bag([tuple(r) for r in jobs.extract_xml_attribute(spark, tables).collect()], attrs)


def test_explode_xml_items(spark, tables):
    docs = _rows(spark, tables, "raw_xml_docs", ("file_name", "ingested_at", "raw_data"))
    expected = []
    for f, t, raw in docs:
        for i, rec in enumerate(brute.xml_records(raw), 1):
            try:
                root = ET.fromstring(rec)
            except ET.ParseError:
                continue
            items = root.find("Items")
            for j, item in enumerate(items.findall("Item") if items is not None else [], 1):
                price = item.find("UnitPrice")
                expected.append((f, t, i, j, _txt(root.find("TransactionID")), _txt(item.find("SKU")), _txt(item.find("Quantity")),
                                 _txt(price), price.get("currency") if price is not None else None))
    assert_same_bag([tuple(r) for r in jobs.explode_xml_items(spark, tables).collect()], expected)


def test_parse_xml_column(spark, tables):
    docs = _rows(spark, tables, "raw_xml_docs", ("file_name", "ingested_at", "raw_data"))
    expected = []
    for f, t, raw in docs:
        for i, rec in enumerate(brute.xml_records(raw), 1):
            try:
                root = ET.fromstring(rec)
            except ET.ParseError:
                expected.append((f, t, i, False, None, None))
                continue
            items = root.find("Items")
            n = sum(len(x.findall("Item")) for x in root.findall("Items"))
            expected.append((f, t, i, True, [c.tag for c in root], n))
    actual = [tuple(r) for r in jobs.parse_xml_column(spark, tables).collect()]
    assert_same_bag(actual, expected)


def test_xml_corrupt_records(spark, tables):
    docs = set(_rows(spark, tables, "raw_xml_docs", ("file_name", "raw_data")))
    counts = Counter()
    for f, raw in docs:
        text = re.sub(r"<!--.*?-->", "", raw, flags=re.S)
        counts[f] += len(brute.OPEN.findall(text)) - len(brute.xml_records(raw))
    expected = [(f, n) for f, n in counts.items() if n > 0]
    assert_same_bag([tuple(r) for r in jobs.xml_corrupt_records(spark, tables).collect()], expected)


def test_json_record_operators(spark, tables):
    docs = _rows(spark, tables, "raw_json_docs", ("file_name", "ingested_at", "raw_data"))
    records, items, paths, parsed = [], [], [], []
    for f, t, raw in docs:
        doc = brute.parse_json(raw)
        top = list(doc.keys()) if isinstance(doc, dict) else None
        txns = doc.get("transactions") if isinstance(doc, dict) else None
        parsed.append((f, t, doc is not None or raw.strip() == "null", top, len(txns) if isinstance(txns, list) else None))
        if not isinstance(txns, list):
            continue
        for i, tx in enumerate(txns, 1):
            tid = tx.get("id") if isinstance(tx, dict) else None
            tid = tid if isinstance(tid, str) else None
            its = tx.get("items") if isinstance(tx, dict) else None
            records.append((f, t, i, tid, len(its) if isinstance(its, list) else None))
            date = brute._get(tx, "order.date")
            date = brute.date_or_sentinel(date) if isinstance(date, str) and date != "" else None
            if isinstance(date, type(brute.SENTINEL)) and date == brute.SENTINEL:
                date = None

            def s(path):
                v = brute._get(tx, path)
                return v if isinstance(v, str) else None

            paths.append((f, t, i, tid, s("order.id"), s("order.customer.id"), s("order.customer.name"), date, s("payment.method"),
                          brute.money(brute._num_text(brute._get(tx, "payment.total")))))
            for j, it in enumerate(its if isinstance(its, list) else [], 1):
                sku = it.get("sku") if isinstance(it, dict) else None
                cur = brute._get(it, "price.currency")
                items.append((f, t, i, j, tid, sku if isinstance(sku, str) else None, cur if isinstance(cur, str) else None))
    assert_same_bag([tuple(r) for r in jobs.explode_json_records(spark, tables).collect()], records)
    assert_same_bag([tuple(r) for r in jobs.explode_json_items(spark, tables).collect()], items)
    assert_same_bag([tuple(r) for r in jobs.extract_json_path(spark, tables).collect()], paths)
    assert_same_bag([tuple(r) for r in jobs.parse_json_column(spark, tables).collect()], parsed)
    failed = {(f, t): len(raw) for f, t, raw in docs if brute.parse_json(raw) is None and raw.strip() != "null"}
    assert_same_bag([tuple(r) for r in jobs.json_failed_documents(spark, tables).collect()], list((k[0], k[1], v) for k, v in failed.items()))


def test_several_items_elements_and_unparsable_records(spark):
    # Made-up documents: one record with two Items elements, one with a bare ampersand.
    two = "<Transaction><TransactionID>T1</TransactionID><Items><Item><SKU>A</SKU></Item></Items><Items/><Items><Item><SKU>B</SKU></Item></Items></Transaction>"
    bare = "<Transaction><TransactionID>A & B</TransactionID></Transaction>"
    docs = spark.createDataFrame([(two + bare, "f.xml")], "raw_data string, file_name string").withColumn("ingested_at", F.current_timestamp())
    assert [(r.item_pos, r.sku) for r in nested.explode_xml_items(docs).orderBy("item_pos").collect()] == [(1, "A"), (2, "B")]
    assert [(r.record_pos, r.record) for r in nested.xml_parse_failures(docs).collect()] == [(2, bare)]


def test_numbers_and_comments_end_where_the_text_ends(spark):
    row = spark.range(1).select(
        C.to_money(F.lit("12\n")).alias("money"), J.strip_line_comment(F.lit('{"u": "http://x"} // a\u2028b\rc')).alias("line")
    ).first()
    assert row.money is None and row.line == '{"u": "http://x"} '
