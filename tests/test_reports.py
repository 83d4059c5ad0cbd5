"""Reports over facts against plain-Python computations on reference facts."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from feedforge import jobs
from tests import brute
from tests.helpers import assert_same_bag

SENT = brute.SENTINEL


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def ctx(request, spark, data_dir):
    tables = os.path.join(data_dir, request.param)
    def read(n):
        return [r.raw_data for r in spark.read.parquet(f"{tables}/{n}.parquet").select("raw_data").collect()]

    facts = brute.dedupe(brute.xml_fact_lines(read("raw_xml_docs"))) + brute.dedupe(brute.json_fact_lines(read("raw_json_docs")))
    return tables, facts


T, O, K, SKU, D, Q, P, TOT, CUR, M, ST, SRC = range(12)


def _txn_totals(facts):
    tot = {}
    for f in facts:
        if f[T] is None:
            continue
        key = (f[SRC], f[T])
        cur = tot.get(key)
        if key not in tot or (f[TOT] is not None and (cur is None or f[TOT] > cur)):
            tot[key] = f[TOT] if f[TOT] is not None or key not in tot else cur
    return tot


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def daily(facts):
    groups = defaultdict(list)
    for f in facts:
        groups[(f[SRC], f[D])].append(f)
    out = []
    for (src, day), rows in groups.items():
        per_txn = defaultdict(list)
        for r in rows:
            if r[T] is not None:
                per_txn[r[T]].append(r[TOT])
        revenue = _sum(max((v for v in vals if v is not None), default=None) for vals in per_txn.values())
        out.append((src, day, len(per_txn), len(rows), _sum(r[Q] for r in rows), revenue))
    return out


def test_daily_and_rolling(spark, ctx):
    tables, facts = ctx
    d = daily(facts)
    assert_same_bag([tuple(r) for r in jobs.daily_revenue_by_client(spark, tables).collect()], d)
    real = [r for r in d if r[1] is not None and r[1] != SENT]
    rolling = []
    for src, day, *_rest, rev in real:
        window = [x[5] for x in real if x[0] == src and day - dt.timedelta(days=6) <= x[1] <= day]
        rolling.append((src, day, rev, _sum(window)))
    assert_same_bag([tuple(r) for r in jobs.rolling_7day_revenue(spark, tables).collect()], rolling)


def test_paid_by_payment_method(spark, ctx):
    tables, facts = ctx
    best = {}
    for f in facts:
        if f[SRC] != "CLIENT_A_XML" or f[T] is None:
            continue
        cur = best.get(f[T])
        if cur is None or (f[TOT] is not None and (cur[0] is None or f[TOT] > cur[0])):
            best[f[T]] = (f[TOT], f[M])
    per = defaultdict(list)
    for total, method in best.values():
        per[method].append(total)
    expected = [(m, len(v), _sum(v)) for m, v in per.items()]
    assert_same_bag([tuple(r) for r in jobs.paid_by_payment_method(spark, tables).collect()], expected)


def test_top_skus_and_pairs(spark, ctx):
    tables, facts = ctx
    qty = defaultdict(int)
    for f in facts:
        if f[SKU] is not None:
            qty[(f[SRC], f[SKU])] += f[Q] or 0
    expected = []
    for src in {k[0] for k in qty}:
        ranked = sorted(((s, q) for (c, s), q in qty.items() if c == src), key=lambda x: (-x[1], x[0].encode("utf-8")))
        expected += [(src, i, s, q) for i, (s, q) in enumerate(ranked[:10], 1)]
    assert_same_bag([tuple(r) for r in jobs.top_skus_by_quantity(spark, tables).collect()], expected)
    baskets = defaultdict(set)
    for f in facts:
        if f[T] is not None and f[SKU] is not None:
            baskets[(f[SRC], f[T])].add(f[SKU])
    pairs = Counter()
    for (src, _), skus in baskets.items():
        s = sorted(skus, key=lambda x: x.encode("utf-8"))
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(src, s[i], s[j])] += 1
    assert_same_bag([tuple(r) for r in jobs.sku_pair_counts(spark, tables).collect()], [k + (v,) for k, v in pairs.items()])


def test_approximations_within_bounds(spark, ctx):
    tables, facts = ctx
    exact = defaultdict(set)
    for f in facts:
        exact[(f[SRC], f[D])].add(f[K])
    est = {(r.client_source, r.order_date): r.customers_est for r in jobs.approx_distinct_customers_by_day(spark, tables).collect()}
    assert set(est) == set(exact)
    errors = []
    for k, ids in exact.items():
        n = len(ids)
        if n <= 100:
            assert est[k] == n
        err = abs(est[k] - n) / n
        assert err <= 0.15
        errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    totals = defaultdict(list)
    for (src, _), total in _txn_totals(facts).items():
        if total is not None:
            totals[src].append(float(total))
    for r in jobs.approx_total_percentiles(spark, tables).collect():
        vals = sorted(totals[r.client_source])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_q = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(got - exact_q) <= 0.05 * abs(exact_q)
            assert vals[0] <= got <= vals[-1]


def test_outliers_reconciliation_and_summary(spark, ctx):
    tables, facts = ctx
    prices = defaultdict(list)
    for f in facts:
        if f[SKU] is not None and f[P] is not None:
            prices[(f[SRC], f[SKU])].append(f[P])
    med = {k: sorted(v)[math.ceil(len(v) / 2) - 1] for k, v in prices.items()}
    flagged = [(f[SRC], f[T], f[SKU], f[P], med[(f[SRC], f[SKU])]) for f in facts
               if f[SKU] is not None and f[P] is not None and f[P] > 3 * med[(f[SRC], f[SKU])]]
    assert_same_bag([tuple(r) for r in jobs.price_outlier_flags(spark, tables).collect()], flagged)

    totals = _txn_totals(facts)
    lines = defaultdict(list)
    for f in facts:
        if f[T] is not None:
            lines[(f[SRC], f[T])].append(None if f[Q] is None or f[P] is None else f[Q] * f[P])
    recon = []
    for k, parts in lines.items():
        lt = None if any(p is None for p in parts) else sum(parts, Decimal(0))
        if lt is not None and totals[k] is not None and lt != totals[k]:
            recon.append((k[0], k[1], lt, totals[k], totals[k] - lt))
    assert_same_bag([tuple(r) for r in jobs.payment_reconciliation(spark, tables).collect()], recon)

    per = defaultdict(list)
    for f in facts:
        per[(f[SRC], f[K])].append(f)
    summary = []
    for (src, key), rows in per.items():
        txns = {r[T] for r in rows if r[T] is not None}
        dates = [r[D] for r in rows if r[D] is not None and r[D] != SENT]
        spend = _sum(totals[(src, t)] for t in txns)
        summary.append((src, key, len(txns), len(rows), _sum(r[Q] for r in rows), spend, min(dates, default=None), max(dates, default=None)))
    assert_same_bag([tuple(r) for r in jobs.customer_purchase_summary(spark, tables).collect()], summary)


def test_duplicates_and_lineage(spark, ctx):
    tables, _ = ctx
    xml_docs = [(r.file_name, r.raw_data) for r in spark.read.parquet(f"{tables}/raw_xml_docs.parquet").collect()]
    json_docs = [(r.file_name, r.raw_data) for r in spark.read.parquet(f"{tables}/raw_json_docs.parquet").collect()]
    import xml.etree.ElementTree as ET
    copies = defaultdict(list)
    lineage = {}
    for f, raw in xml_docs:
        recs = brute.xml_records(raw)
        items = 0
        for rec in recs:
            try:
                root = ET.fromstring(rec)
            except ET.ParseError:
                continue
            tid = brute._text(root.find("TransactionID"))
            n = sum(len(x.findall("Item")) for x in root.findall("Items"))
            if tid is not None:
                items += n
                copies[("CLIENT_A_XML", tid)].append((brute.absn(brute.money(brute._text(root.find("Payment/Amount")))), n == 0))
        d, r, i = lineage.get(("CLIENT_A_XML", f), (0, 0, 0))
        lineage[("CLIENT_A_XML", f)] = (d + 1, r + len(recs), i + items)
    for f, raw in json_docs:
        doc = brute.parse_json(raw)
        txns = doc.get("transactions") if isinstance(doc, dict) else None
        txns = txns if isinstance(txns, list) else []
        items = 0
        for tx in txns:
            its = tx.get("items") if isinstance(tx, dict) else None
            n = len(its) if isinstance(its, list) else 0
            items += n
            tid = tx.get("id") if isinstance(tx, dict) else None
            if isinstance(tid, str) and tid != "":
                copies[("CLIENT_C_JSON", tid)].append((brute.absn(brute.money(brute._num_text(brute._get(tx, "payment.total")))), n == 0))
        d, r, i = lineage.get(("CLIENT_C_JSON", f), (0, 0, 0))
        lineage[("CLIENT_C_JSON", f)] = (d + 1, r + len(txns), i + items)
    dup = [(k[0], k[1], len(v), len({t for t, _ in v if t is not None}), sum(e for _, e in v)) for k, v in copies.items() if len(v) >= 2]
    assert_same_bag([tuple(r) for r in jobs.duplicate_transaction_report(spark, tables).collect()], dup)
    assert_same_bag([tuple(r) for r in jobs.fact_lineage_by_file(spark, tables).collect()], [k + v for k, v in lineage.items()])


def test_currency_mix(spark, ctx):
    tables, facts = ctx
    groups = defaultdict(list)
    for f in facts:
        groups[(f[SRC], f[CUR])].append(f)
    expected = []
    for (src, cur), rows in groups.items():
        per_txn = defaultdict(list)
        for r in rows:
            if r[T] is not None:
                per_txn[r[T]].append(r[TOT])
        revenue = _sum(max((v for v in vals if v is not None), default=None) for vals in per_txn.values())
        expected.append((src, cur, len(per_txn), len(rows), revenue))
    assert_same_bag([tuple(r) for r in jobs.currency_mix_by_client(spark, tables).collect()], expected)


def test_payment_fact_match(spark, ctx):
    tables, facts = ctx
    payments = {tuple(sorted(r.asDict().items())) for r in spark.read.parquet(f"{tables}/raw_c_payments.parquet").collect()}
    pay = {}
    for row in payments:
        r = dict(row)
        oid = (r["order_id"] or "").strip(" ")
        if not oid:
            continue
        status = (r["status"] or "").strip(" ").split(" ")[0].upper()
        amount = brute.absn(brute.money(r["amount"]))
        n, settled = pay.get(oid, (0, Decimal("0.00")))
        pay[oid] = (n + 1, settled + (amount if status == "SETTLED" and amount is not None else 0))
    totals = defaultdict(dict)
    for f in facts:
        if f[SRC] == "CLIENT_C_JSON" and f[T] is not None and f[O] != "UNKNOWN_ORD":
            cur = totals[f[O]].get(f[T])
            totals[f[O]][f[T]] = f[TOT] if cur is None else (cur if f[TOT] is None else max(cur, f[TOT]))
    expected = []
    for oid in set(pay) | set(totals):
        n, settled = pay.get(oid, (0, None))
        txns = totals.get(oid, {})
        fact_total = _sum(txns.values()) if txns else None
        diff = settled - fact_total if settled is not None and fact_total is not None else None
        expected.append((oid, n, settled, len(txns), fact_total, oid in pay, oid in totals, diff))
    assert_same_bag([tuple(r) for r in jobs.payment_fact_match(spark, tables).collect()], expected)


def test_unit_currency_mismatch(spark, ctx):
    import xml.etree.ElementTree as ET

    tables, _ = ctx
    docs = spark.read.parquet(f"{tables}/raw_xml_docs.parquet").select("file_name", "raw_data").collect()
    expected = []
    for doc in docs:
        for pos, rec in enumerate(brute.xml_records(doc.raw_data), start=1):
            try:
                root = ET.fromstring(rec)
            except ET.ParseError:
                continue
            tid = brute._text(root.find("TransactionID"))
            if tid is None:
                continue
            amount = root.find("Payment/Amount")
            pay = (amount.get("currency") or "").strip() if amount is not None else ""
            fact_currency = pay or "USD"
            items = root.find("Items")
            for ipos, item in enumerate(items.findall("Item") if items is not None else [], start=1):
                price = item.find("UnitPrice")
                cur = ((price.get("currency") or "").strip() or None) if price is not None else None
                if cur is not None and cur != fact_currency:
                    expected.append((doc.file_name, pos, ipos, tid, brute._text(item.find("SKU")),
                                     brute.absn(brute.money(brute._text(price))), cur, fact_currency))
    actual = [tuple(r) for r in jobs.unit_currency_mismatch(spark, tables).collect()]
    assert expected and Counter(actual) == Counter(expected)
