"""XML files read in many parts, files with unusual names, and strict CSV loads, on deliveries built by each test."""

from __future__ import annotations

import gzip
import os
import random

import pytest

from feedforge.functions import xml as X
from feedforge.plans import facts, landing, layers
from feedforge.session import stored
from feedforge.sources import files

NAMES = ["a b/my file", "100% +1/x%20y", "übersicht/#1?"]


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.mark.parametrize("folder", ["plain", "my root +é%41"])
def test_names_come_back_as_they_are_on_disk(spark, scratch, folder):
    root = os.path.join(scratch, folder)
    expected = set()
    for name in NAMES:
        _write(root, f"client_a/csv/orders/{name}.csv", b"h\n1,2,3,4,5\n")
        expected.add(f"client_a/csv/orders/{name}.csv")
    assert {r.file_name for r in files.read_lines(spark, root).collect()} == expected
    assert {r.file_name for r in files.read_documents(spark, root).collect()} == expected
    assert {r.file_name for r in files.list_files(spark, root).collect()} == expected
    assert {(r.file_name, r.data_lines, r.loaded) for r in landing.load_csv_tolerant(spark, root).collect()} == {(name, 1, 1) for name in expected}


def _record(i: int, inner: str = "") -> str:
    return f"<Transaction><TransactionID>T{i}</TransactionID>{inner}<Items><Item><SKU>S{i}é</SKU><Quantity>{i}</Quantity></Item></Items></Transaction>"


# Made-up documents: records in comments, comments in records, unfinished records and comments.
DOCUMENTS = {
    "comments": "<SalesData>\n" + "\n".join(f"<!-- {_record(0)} -->\n{_record(i)}" for i in range(1, 40)) + "\n</SalesData>",
    "inside": "".join(_record(i, f"<!-- é {_record(0) * 3} -->") for i in range(40, 60)),
    "one comment": _record(61) + "<!--" + _record(0) * 40 + "-->" + _record(62),
    "never closed": _record(63) + "<!-- x -->" + "<!-- " + _record(64) * 5 + "<Transaction><TransactionID>T65</TransactionID>",
    "unfinished": "<Transaction><TransactionID>T66</TransactionID>" + _record(67) + "<Transaction><Items></Items>",
    "nothing": "no records",
}


def test_no_record_looks_at_all_later_ones(spark, scratch, monkeypatch, capsys):
    """A window over all rows after each one takes time with the square of a part's records."""
    _write(scratch, "a.xml", DOCUMENTS["comments"].encode())
    plans = []

    def explained(table, label):
        table.explain()
        plans.append(capsys.readouterr().out.lower())
        return stored(table, label)

    monkeypatch.setattr(files, "stored", explained)
    assert files.read_document_parts(spark, scratch).count() == 40
    assert any("rowframe" in plan for plan in plans)
    assert not any("rowframe, 1, unboundedfollowing" in plan for plan in plans)


@pytest.mark.parametrize("split", ["100", "1000", "1g"])
def test_parts_of_a_document_give_its_text_and_records(spark, scratch, split):
    for name, text in DOCUMENTS.items():
        _write(scratch, f"client_a/xml/{name}.xml", text.encode())
        _write(scratch, f"client_a/xml/{name}.xml.gz", gzip.compress(text.encode()))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        parts = files.read_document_parts(spark, scratch)
        rows = parts.withColumn("records", X.records(X.strip_comments(parts["text"]))).collect()
        whole = files.read_documents(spark, scratch)
        expected = {r.file_name: r.records for r in whole.withColumn("records", X.records(X.strip_comments(whole["text"]))).collect()}
        lines = facts.large_xml_facts(spark, scratch, ["client_a/xml"]).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for name, text in DOCUMENTS.items():
        own = sorted((r for r in rows if r.file_name == f"client_a/xml/{name}.xml"), key=lambda r: r.part_num)
        assert "".join(r.text for r in own) == text
        assert [record for r in own for record in r.records] == expected[f"client_a/xml/{name}.xml"] == expected[f"client_a/xml/{name}.xml.gz"]
    assert len([r for r in rows if r.file_name == "client_a/xml/comments.xml"]) > 30
    ids = {r.transaction_id for r in lines}
    assert "T0" not in ids and {"T1", "T39", "T50", "T61", "T62", "T63", "T64", "T67"} <= ids


# Made-up lines, some deliberately corrupted: (line, status, fields).
LINES = [
    (b"O1,C1,2025-01-02,NEW,web", "loaded", ["O1", "C1", "2025-01-02", "NEW", "web"]),
    (b'"O,2",NULL,,x,UNKNOWN', "loaded", ["O,2", None, None, "x", None]),
    (b"O3,C1,2025-01-02,NEW", "wrong_width", None),
    (b"O4,C1,2025-01-02,NEW,web,", "wrong_width", None),
    (b'O5,"C1,2025-01-02,NEW,web', "unclosed_quote", None),
    (b"O6,C\xff,2025-01-02,NEW,web", "invalid_utf8", None),
]


def test_strict_and_tolerant_csv_loads(spark, scratch):
    content = b"\n".join([b"----- START OF FILE", b"header", *(line for line, *_ in LINES), b"----- END OF FILE"])
    _write(scratch, "in/client_a/csv/orders/x.csv", content)
    _write(scratch, "in/client_b/csv/orders/x.csv", b"header\n1,2,3,4,5")
    strict = landing.csv_strict_load(spark, f"{scratch}/in", f"{scratch}/strict")
    rows = {(r.file_name[:8], r.line_num): (r.status, r.field_count, r.fields) for r in strict.collect()}
    counts = [5, 5, 4, 6, None, None]
    assert rows == {("client_a", i): (status, n, fields) for i, ((_, status, fields), n) in enumerate(zip(LINES, counts), 3)} | {("client_b", 2): ("wrong_width", 5, None)}
    assert [r.order_id for r in layers.read_table(spark, f"{scratch}/strict/raw_a_orders").orderBy("line_num").collect()] == ["O1", "O,2"]
    quarantine = layers.read_table(spark, f"{scratch}/strict/csv_quarantine").collect()
    assert sorted(r.reason for r in quarantine) == ["invalid_utf8", "unclosed_quote", "wrong_width", "wrong_width", "wrong_width"]

    tolerant = landing.bronze_csv_feeds(spark, f"{scratch}/in", f"{scratch}/tolerant").orderBy("line_num").collect()
    assert [r.fields for r in tolerant] == [LINES[0][2], LINES[1][2], ["O3", "C1", "2025-01-02", "NEW", None], ["O4", "C1", "2025-01-02", "NEW", "web"]]


def test_each_load_reads_back_only_its_own_documents(spark, scratch):
    """Loads of bronze documents lie in partitions of their own, also one without any file, until the table is replaced."""
    _write(scratch, "one/client_a/xml/a.xml", b"<a/>")
    _write(scratch, "two/client_a/xml/b.xml", b"<b/>")
    _write(scratch, "two/client_c/json/c.json", b"[1]")
    _write(scratch, "none/other.txt", b"-")
    bronze = f"{scratch}/bronze"
    loads = [landing.bronze_xml(spark, f"{scratch}/{name}", bronze) for name in ("one", "none", "two")]
    assert [[r.raw_data for r in load.collect()] for load in loads] == [["<a/>"], [], ["<b/>"]]
    assert all(len({os.path.dirname(f) for f in load.inputFiles()}) == 1 for load in loads)
    table = layers.read_table(spark, f"{bronze}/raw_xml_docs")
    assert sorted((r.raw_data, r.file_name) for r in table.collect()) == [("<a/>", "client_a/xml/a.xml"), ("<b/>", "client_a/xml/b.xml")]
    for _ in range(2):
        assert [r.parsed for r in landing.bronze_json(spark, f"{scratch}/two", bronze, replace=True).collect()] == [True]
    assert layers.read_table(spark, f"{bronze}/raw_json_docs").count() == 1
    landing.bronze_xml(spark, f"{scratch}/two", bronze, replace=True)
    assert [r.raw_data for r in layers.read_table(spark, f"{bronze}/raw_xml_docs").collect()] == ["<b/>"]


def test_compaction_keeps_every_row(spark, scratch):
    draw = random.Random(1)
    rows = [(draw.choice(["A", "B", None]), draw.randrange(5), None if draw.random() < 0.2 else "x") for _ in range(400)]
    path = f"{scratch}/facts"
    for part in range(4):
        spark.createDataFrame(rows[part::4], "client string, n int, note string").repartition(3).write.mode("append").partitionBy("client").parquet(path)
    for _ in range(2):
        layers.compact_table(spark, path, ["client"])
        table = layers.read_table(spark, path)
        assert sorted(map(str, rows)) == sorted(str((r.client, r.n, r.note)) for r in table.collect())
        assert len(table.inputFiles()) == 3
    layers.compact_table(spark, path, ["client"], file_bytes=200)
    assert layers.read_table(spark, path).count() == len(rows)
