"""Property tests: column rules against plain-Python versions on generated odd text."""

from __future__ import annotations

import random

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedforge.functions import json as J
from feedforge.functions import xml as X
from feedforge.operators.dedupe import keep_best
from feedforge.sources import csv as CSV
from tests import brute

CSV_ALPHABET = st.sampled_from(list('ab ,"x-1\t'))
JSON_ALPHABET = st.sampled_from(list('a/"\\ :{}1'))
XML_PIECES = st.sampled_from([
    "<Transaction>", "</Transaction>", "<Transaction id=\"1\">", "<TransactionID>", "</TransactionID>",
    "<!--", "-->", "x", " ", "<Items>", "</Items>",
])
PROFILE = settings(max_examples=25, deadline=None)


def _py_csv(line):
    """Fields of one line; None when a quoted field is not closed ("" inside quotes is a quote)."""
    fields, i, n = [], 0, len(line)
    while True:
        if line.startswith('"', i):
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k == -1:
                    return None
                buf.append(line[j:k])
                if line.startswith('"', k + 1):
                    buf.append('"')
                    j = k + 2
                    continue
                j = k + 1
                break
            rest = line.find(",", j)
            value = "".join(buf) + (line[j:] if rest == -1 else line[j:rest])
        else:
            rest = line.find(",", i)
            value = line[i:] if rest == -1 else line[i:rest]
        fields.append(None if value in ("", "NULL", "null", "UNKNOWN") else value)
        if rest == -1:
            return fields
        i = rest + 1


@PROFILE
@given(st.lists(st.text(CSV_ALPHABET, max_size=12), min_size=1, max_size=8))
@example(['"a"b,c', '"a,b', '"a""', '""', 'a"b', '"x,y",,"",NULL', ',', '"a""b"'])
def test_csv_tokenizer_matches_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select("line", CSV.reject_reason(F.col("line"), F.lit(True)).alias("r"), CSV.parse_fields(F.col("line")).alias("f")).collect()
    for r in rows:
        expected = _py_csv(r.line)
        if expected is None:
            assert r.r == "unclosed_quote"
        else:
            assert r.r is None and r.f == expected


def _py_strip(line):
    i, in_str = 0, False
    while i < len(line):
        ch = line[i]
        if in_str:
            if ch == "\\":
                i += 2
                continue
            in_str = ch != '"'
        elif ch == '"':
            in_str = True
        elif line.startswith("//", i):
            return line[:i]
        i += 1
    return line


@PROFILE
@given(st.lists(st.text(JSON_ALPHABET, max_size=16), min_size=1, max_size=8))
def test_json_comment_stripping_matches_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    for r in df.select("line", J.strip_line_comment(F.col("line")).alias("s")).collect():
        assert r.s == _py_strip(r.line)


@PROFILE
@given(st.lists(st.lists(XML_PIECES, max_size=12).map("".join), min_size=1, max_size=6))
def test_xml_records_match_python(spark, docs):
    df = spark.createDataFrame([(x,) for x in docs], "t string")
    for r in df.select("t", X.records(X.strip_comments(F.col("t"))).alias("recs")).collect():
        assert r.recs == brute.xml_records(r.t)


@PROFILE
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.one_of(st.none(), st.integers(-3, 3)), st.sampled_from(["a", "b", None])),
                min_size=1, max_size=20))
def test_keep_best_ignores_order_and_repeats(spark, rows):
    schema = "k string, v int, t string"
    order = [("v", "desc"), ("t", "asc")]
    base = {tuple(r) for r in keep_best(spark.createDataFrame(rows, schema), ["k"], order).collect()}
    shuffled = rows * 2
    random.Random(len(rows)).shuffle(shuffled)
    again = keep_best(spark.createDataFrame(shuffled, schema), ["k"], order)
    assert {tuple(r) for r in again.collect()} == base
    assert {tuple(r) for r in keep_best(again, ["k"], order).collect()} == base
    for k, v, t in base:
        group = [r for r in rows if r[0] == k]
        best = min(group, key=lambda r: (r[1] is None, -(r[1] or 0), r[2] is None, r[2] or ""))
        assert (k, v, t) == best
