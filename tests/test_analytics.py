"""Keys, coverage, drift, identity clusters, learned models and layer writes."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedforge import jobs, schemas
from tests import brute
from tests.helpers import assert_same_bag

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(spark, tables, name):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


def _trim(v):
    return None if v is None else v.strip(" ")


def test_orphans_and_coverage(spark, tables):
    dim_keys = {r.customer_key for r in jobs.dim_customers(spark, tables).collect()}
    facts = [tuple(r) for r in jobs.facts(spark, tables).collect()]
    refs = Counter()
    for f in facts:
        if f[2] not in dim_keys:
            refs[("fact", f[2])] += 1
    for src, table in (("orders_a", "raw_a_orders"), ("orders_c", "raw_c_orders")):
        for r in _rows(spark, tables, table):
            key = _trim(r["customer_id"]) or None
            if key not in dim_keys:
                refs[(src, key)] += 1
    assert_same_bag([tuple(r) for r in jobs.orphan_key_report(spark, tables).collect()], [k + (v,) for k, v in refs.items()])

    orders = {_trim(r["order_id"]) for r in _rows(spark, tables, "raw_a_orders") if _trim(r["order_id"])}
    fact_orders = {f[1] for f in facts if f[11] == "CLIENT_A_XML" and f[1] != "UNKNOWN_ORD"}
    expected = [(o, True, False) for o in orders - fact_orders] + [(o, False, True) for o in fact_orders - orders]
    assert_same_bag([tuple(r) for r in jobs.order_fact_coverage(spark, tables).collect()], expected)


def _paths(el, prefix, out):
    for c in el:
        p = f"{prefix}/{c.tag}" if prefix else c.tag
        out.add(p)
        _paths(c, p, out)


def _json_paths(v, prefix, out):
    if isinstance(v, dict):
        for k, c in v.items():
            p = f"{prefix}.{k}" if prefix else k
            out.add(p)
            _json_paths(c, p, out)
    elif isinstance(v, list):
        for c in v:
            _json_paths(c, prefix, out)


def test_schema_drift_report(spark, tables):
    counts = Counter()
    for r in _rows(spark, tables, "raw_xml_docs"):
        for rec in brute.xml_records(r["raw_data"]):
            try:
                root = ET.fromstring(rec)
            except ET.ParseError:
                continue
            paths = set()
            _paths(root, "", paths)
            for p in paths - set(schemas.XML_KNOWN_PATHS):
                counts[("CLIENT_A_XML", p)] += 1
    for r in _rows(spark, tables, "raw_json_docs"):
        doc = brute.parse_json(r["raw_data"])
        txns = doc.get("transactions") if isinstance(doc, dict) else None
        for tx in txns if isinstance(txns, list) else []:
            paths = set()
            _json_paths(tx, "", paths)
            for p in paths - set(schemas.JSON_KNOWN_PATHS):
                counts[("CLIENT_C_JSON", p)] += 1
    assert_same_bag([tuple(r) for r in jobs.schema_drift_report(spark, tables).collect()], [k + (v,) for k, v in counts.items()])


def test_customer_identity_clusters(spark, tables):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = defaultdict(set)
    for name in ("raw_a_customers", "raw_c_customers"):
        for r in _rows(spark, tables, name):
            cid = _trim(r["customer_id"])
            if not cid:
                continue
            parent.setdefault(cid, cid)
            email = _trim(r["email"])
            if email is not None and EMAIL.fullmatch(email):
                by_email[email.lower()].add(cid)
    for ids in by_email.values():
        ids = list(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for cid in parent:
        comps[find(cid)].append(cid)
    expected = [(c, min(m, key=lambda s: s.encode("utf-8")), len(m)) for m in comps.values() for c in m]
    assert_same_bag([tuple(r) for r in jobs.customer_identity_clusters(spark, tables).collect()], expected)


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_payment_failure_model_auc(spark, tables):
    scored = {}
    for r in jobs.payment_failure_model(spark, tables).collect():
        scored.setdefault(r.payment_id, []).append(r.p_failed)
    rows = {tuple(sorted(r.items())) for r in map(dict, _rows(spark, tables, "raw_c_payments"))}
    labels, scores = [], []
    for row in rows:
        r = dict(row)
        status = (_trim(r["status"]) or "").split(" ")[0].upper()
        pid = r["payment_id"] or ""
        if status in ("FAILED", "SETTLED") and pid[-1:] in ("0", "5"):
            labels.append(status == "FAILED")
            scores.append(scored[r["payment_id"]].pop())
    assert all(0.0 <= s <= 1.0 for s in scores)
    assert _auc(scores, labels) >= 0.62


def test_product_category_classifier_accuracy(spark, tables):
    cats = {c.lower(): c for c in ("Accessories", "Electronics", "Home", "Office", "Audio", "Wearables", "Kitchen", "Outdoor")}
    truth = {}
    for name in ("raw_a_products", "raw_c_products"):
        for r in _rows(spark, tables, name):
            sku, pname = _trim(r["sku"]), _trim(r["product_name"])
            cat = cats.get((_trim(r["category"]) or "").lower())
            if sku and pname and cat and sku.endswith("0"):
                truth.setdefault((sku, pname), set()).add(cat)
    preds = [r for r in jobs.product_category_classifier(spark, tables).collect()]
    held = [(r.predicted_category in truth[(r.sku, r.product_name)]) for r in preds if (r.sku, r.product_name) in truth]
    assert held and sum(held) / len(held) >= 0.85


def test_layer_writes(spark, tables):
    fj = Counter(tuple(r) for r in jobs.fact_from_json(spark, tables).drop("processed_at").collect())
    appended = jobs.append_layer_table(spark, tables)
    assert appended.columns == list(schemas.FACT_COLUMNS)
    assert Counter(tuple(r) for r in appended.drop("processed_at").collect()) == Counter({k: 2 * v for k, v in fj.items()})
    stamped = jobs.stamp_audit_time(spark, tables)
    pairs = {(r.file_name, r.raw_data) for r in spark.read.parquet(f"{tables}/raw_xml_docs.parquet").collect()}
    assert stamped.count() == len(pairs)
    assert stamped.select(F.count_distinct("ingested_at"), F.count_if(F.col("ingested_at").isNull())).first() == (1, 0)


def test_customer_segments_kmeans(spark, tables):
    """RFM inputs agree with the purchase summary; segments form a converged, useful k-means partition."""
    import numpy as np

    summary = {(r.client_source, r.customer_key): r for r in jobs.customer_purchase_summary(spark, tables).collect()}
    rows = jobs.customer_segments_kmeans(spark, tables).collect()
    keys = [(r.client_source, r.customer_key) for r in rows]
    assert len(keys) == len(set(keys)) and set(keys) == set(summary)
    latest = max(r.last_order_date for r in summary.values() if r.last_order_date is not None)
    for r in rows:
        s = summary[(r.client_source, r.customer_key)]
        assert r.frequency == s.transactions and r.spend == s.spend
        assert r.recency_days == (None if s.last_order_date is None else (latest - s.last_order_date).days)
        assert 0 <= r.segment < 4

    x = np.array([[np.log1p(r.recency_days or 0), np.log1p(r.frequency), np.log1p(float(r.spend or 0))] for r in rows])
    x = (x - x.mean(0)) / x.std(0, ddof=1)
    seg = np.array([r.segment for r in rows])
    labels = sorted(set(seg))
    assert len(labels) >= 2
    centroids = np.array([x[seg == s].mean(0) for s in labels])
    nearest = np.array(labels)[((x[:, None, :] - centroids[None]) ** 2).sum(-1).argmin(1)]
    # Lloyd's fixed point: every customer sits nearest its own segment's centroid.
    assert (nearest == seg).mean() >= 0.99
    within = sum(((x[seg == s] - c) ** 2).sum() for s, c in zip(labels, centroids))
    assert within <= 0.6 * ((x - x.mean(0)) ** 2).sum()
