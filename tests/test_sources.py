"""Sources and landing on small delivery folders built by each test, odd rows included."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from feedforge.plans import landing
from feedforge.sources import files


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_lines_numbering_endings_bytes_and_empty_files(spark, scratch):
    root = os.path.join(scratch, "delivery")
    _write(root, "landing/a/one.txt", b"first\r\nsecond\n\n  \nbad\xff\xfebyte\nlast")
    _write(root, "landing/a/two.txt.gz", gzip.compress(b"g1\ng2\n"))
    _write(root, "landing/a/empty.txt", b"")
    rows = {(r.file_name, r.line_num): (r.line, r.valid_utf8) for r in files.read_lines(spark, root).collect()}
    assert rows == {
        ("landing/a/one.txt", 1): ("first", True),
        ("landing/a/one.txt", 2): ("second", True),
        ("landing/a/one.txt", 3): ("", True),
        ("landing/a/one.txt", 4): ("  ", True),
        ("landing/a/one.txt", 5): ("bad��byte", False),
        ("landing/a/one.txt", 6): ("last", True),
        ("landing/a/two.txt.gz", 1): ("g1", True),
        ("landing/a/two.txt.gz", 2): ("g2", True),
    }
    listed = {r.file_name for r in files.list_files(spark, root).collect()}
    assert "landing/a/empty.txt" in listed


def test_line_numbers_survive_file_splits(spark, scratch):
    root = os.path.join(scratch, "split")
    _write(root, "big.txt", "".join(f"row{i:05d}\n" for i in range(1, 2001)).encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        df = files.read_lines(spark, root)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 2000
    assert all(r.line == f"row{r.line_num:05d}" for r in rows)


# Made-up delivery for the test, with deliberately corrupted lines.
CUSTOMERS = (
    b"----- START OF FILE: customers.csv -----\r\n"
    b"customer_id,first_name,last_name,email,loyalty_tier,signup_source,is_active\r\n"
    b"\r\n"
    b'CUST-1,"Smith, Jr",Doe,a@b.co,gold,Web,yes   <-- made-up note\r\n'
    b"CUST-2,Ann,Lee,bad@@x,,Web\r\n"
    b'CUST-3,"unclosed,Lee,x@y.zz,GOLD,Web,true\r\n'
    b"CUST-4,\xffAnn,Lee,x@y.zz,GOLD,Web,true\r\n"
    b"-5 leading minus,NULL,null,UNKNOWN,Unknown, ,1,extra\r\n"
    b"----- END OF FILE -----"
)


def test_csv_feed_landing_and_quarantine(spark, scratch):
    root = os.path.join(scratch, "csv")
    _write(root, "landing/client_a/csv/customers/d/c.csv", CUSTOMERS)
    _write(root, "landing/resend/client_a/csv/customers/d/c.csv.gz", gzip.compress(CUSTOMERS))
    _write(root, "landing/client_a/csv/customers/d/empty.csv", b"")
    _write(root, "landing/client_b/csv/misc/d/other.csv", b"h1,h2\nx,\"y\n")
    classified = landing.classified_csv_lines(spark, root)
    rows = {(r.file_name, r.line_num): (r.reason, r.fields) for r in classified.collect()}
    plain = "landing/client_a/csv/customers/d/c.csv"
    assert rows[(plain, 4)] == (None, ["CUST-1", "Smith, Jr", "Doe", "a@b.co", "gold", "Web", "yes   <-- made-up note"])
    assert rows[(plain, 5)] == (None, ["CUST-2", "Ann", "Lee", "bad@@x", None, "Web"])
    assert rows[(plain, 6)][0] == "unclosed_quote"
    assert rows[(plain, 7)][0] == "invalid_utf8"
    assert rows[(plain, 8)] == (None, ["-5 leading minus", None, None, None, "Unknown", " ", "1", "extra"])
    # Five data lines in each copy of the feed file, one in the file outside the known feeds.
    assert len(rows) == 11
    assert rows[("landing/client_b/csv/misc/d/other.csv", 2)] == ("unclosed_quote", None)
    tolerant = {r.file_name: (r.data_lines, r.loaded, r.rejected) for r in landing.load_csv_tolerant(spark, root).collect()}
    assert tolerant[plain] == (5, 3, 2)
    assert tolerant["landing/client_a/csv/customers/d/empty.csv"] == (0, 0, 0)
    assert tolerant["landing/client_b/csv/misc/d/other.csv"] == (1, 0, 1)
    quarantined = {(r.file_name, r.reason) for r in landing.csv_reject_quarantine(classified).collect()}
    assert ("landing/client_b/csv/misc/d/other.csv", "unclosed_quote") in quarantined
    assert {r.feed for r in landing.bronze_csv_rows(classified).collect()} == {"client_a/csv/customers"}
    feed = landing.feed_table(landing.bronze_csv_rows(classified), "client_a/csv/customers").where(F.col("file_name") == plain)
    short = feed.where(F.col("customer_id") == "CUST-2").first()
    assert short.is_active is None and short.signup_source == "Web"


# Made-up XML delivery: rootless framing, a truncated record, a comment with tag-like text.
XML_DOC = (
    "----- START OF FILE: t.xml -----\n"
    "<SalesData client=\"A\">\n"
    "  <!-- <Transaction> in a comment is not a record -->\n"
    "  <Transaction>\n    <TransactionID> T-1 </TransactionID>\n"
    "    <Items><Item><SKU>S&amp;1</SKU><Quantity>2.5</Quantity><UnitPrice currency=\"EUR\">-1e1</UnitPrice></Item></Items>\n"
    "    <Payment><Method>Card</Method><Amount currency=\"EUR\">-25.005</Amount></Payment>\n  </Transaction>\n"
    "\n"
    "  <Transaction><TransactionID>T-2</TransactionID><Items><Item><SKU>S2</SKU>\n"
    "  <Transaction><TransactionID>T-3</TransactionID><Order><OrderDate>2025-02-30</OrderDate></Order>"
    "<Items><Item><SKU>S3</SKU></Item><Item><SKU>S3</SKU></Item></Items></Transaction>\n"
    "</SalesData>\n"
    "----- END OF FILE -----"
)


def test_xml_landing_and_facts(spark, scratch):
    from feedforge.plans import facts as FA

    root = os.path.join(scratch, "xml")
    _write(root, "landing/client_a/xml/d/t.xml.gz", gzip.compress(XML_DOC.encode()))
    docs = landing.land_xml(spark, root)
    raw = docs.first().raw_data
    assert "START OF FILE" not in raw and "END OF FILE" not in raw and "\n\n" not in raw
    facts = {(r.transaction_id, r.sku): r for r in FA.fact_from_xml(docs).collect()}
    assert set(facts) == {("T-1", "S&1"), ("T-3", "S3")}
    one = facts[("T-1", "S&1")]
    assert (one.quantity, str(one.unit_price), str(one.total_amount), one.currency) == (3, "10.00", "25.01", "EUR")
    assert (one.order_id, one.customer_key, str(one.order_date), one.payment_method) == ("UNKNOWN_ORD", "UNKNOWN_CUST", "1900-01-01", "Card")
    assert facts[("T-3", "S3")].order_date is None


# Made-up JSON delivery with comments, a URL and a record without an id.
JSON_DOC = (
    "----- START OF FILE: t.json -----\n"
    "{ \"note\": \"see https://example.invalid//feed\", // a made-up comment\n"
    "  \"transactions\": [\n"
    "    {\"id\": \"C-1\", \"order\": {\"id\": \"\", \"date\": \"2025-01-02\"},\n"
    "     \"items\": [{\"sku\": \"K\", \"qty\": \" 2 \", \"price\": {\"amount\": \"1e2\"}}], \"payment\": {\"total\": 12.345}},\n"
    "    {\"id\": \"C-2\", \"items\": []},\n"
    "    {\"items\": [{\"sku\": \"K\", \"qty\": 1}]}\n"
    "  ]\n}\n"
    "----- END OF FILE -----"
)


def test_json_landing_and_facts(spark, scratch):
    from feedforge.plans import facts as FA

    root = os.path.join(scratch, "json")
    _write(root, "landing/client_c/json/d/t.json", JSON_DOC.encode())
    _write(root, "landing/client_c/json/d/dup.json", b'{"a": 1, "a": 2}')
    _write(root, "landing/client_c/json/d/two.json", b'{"a": 1} {"b": 2}')
    docs = {r.file_name: r for r in landing.land_json(spark, root).collect()}
    assert docs["landing/client_c/json/d/t.json"].parsed is True
    assert "https://example.invalid//feed" in docs["landing/client_c/json/d/t.json"].raw_data
    assert docs["landing/client_c/json/d/dup.json"].parsed is False
    assert docs["landing/client_c/json/d/two.json"].parsed is False
    facts = FA.fact_from_json(landing.land_json(spark, root)).collect()
    got = {(r.transaction_id, r.sku): (r.order_id, r.quantity, str(r.unit_price), str(r.total_amount) if r.total_amount is not None else None, r.currency) for r in facts}
    assert got == {("C-1", "K"): ("UNKNOWN_ORD", 2, "100.00", "12.35", "USD"), (None, "K"): ("UNKNOWN_ORD", 1, "None", None, "USD")}


def test_xml_element_names_are_case_sensitive(spark):
    from feedforge.functions import xml as X

    # Made-up record with misspelt (case-variant) elements that must be ignored.
    record = ("<Transaction><transactionID>wrong</transactionID><TransactionID>T-9</TransactionID>"
              "<Payment><METHOD>Bad</METHOD><Method>Card</Method><amount>1</amount></Payment></Transaction>")
    row = spark.createDataFrame([(record,)], "r string").select(X.parse_transaction(F.col("r")).alias("t")).first().t
    assert row.TransactionID == "T-9"
    assert row.Payment.Method == "Card"
    assert row.Payment.Amount is None


def test_facts_ignore_banners_and_unknown_elements(spark, scratch):
    from feedforge.plans import facts as FA

    variant = "\n".join(line for line in XML_DOC.splitlines() if not line.startswith("-----"))
    variant = variant.replace("<Payment>", "<Extra><SKU>ignored</SKU><Tags><Tag>x</Tag></Tags></Extra><Payment>")
    variant = variant.replace("</TransactionID>", "</TransactionID><Notes>made-up note</Notes>")
    results = []
    for name, text in (("banners", XML_DOC), ("variant", variant)):
        root = os.path.join(scratch, name)
        _write(root, "landing/client_a/xml/d/t.xml", text.encode())
        rows = FA.fact_from_xml(landing.land_xml(spark, root)).drop("processed_at").collect()
        results.append(sorted(tuple(r) for r in rows))
    assert results[0] == results[1] and results[0]


def test_no_line_is_lost_whatever_is_asked_and_however_files_are_split(spark, scratch):
    root = os.path.join(scratch, "many-splits")
    _write(root, "csv/big.txt", "".join(f"row{i:06d}\n" for i in range(1, 60001)).encode())
    _write(root, "other/ignored.txt", b"x\n" * 500)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = files.read_lines(spark, root, ["csv"])
        assert lines.count() == 60000
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        rows = lines.select("line_num", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(r.line_num for r in rows) == list(range(1, 60001))
    assert all(r.line == f"row{r.line_num:06d}" for r in rows)


def test_xml_files_with_invalid_bytes_and_json_files_of_banners_keep_their_rows(spark, scratch):
    root = os.path.join(scratch, "odd-documents")
    # Made-up files, one with a deliberately invalid byte.
    _write(root, "client_a/xml/bad.xml", b"<SalesData>\xff</SalesData>")
    _write(root, "client_a/xml/good.xml", b"<SalesData/>")
    _write(root, "client_c/json/banners.json", b"----- START OF FILE: x -----\n----- END OF FILE -----\n")
    formed = {r.file_name[-8:]: r.well_formed for r in landing.scan_xml_documents(spark, root).collect()}
    assert formed == {"/bad.xml": False, "good.xml": True}
    assert [(r.raw_data, r.parsed) for r in landing.land_json(spark, root).collect()] == [("", False)]
