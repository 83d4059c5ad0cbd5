"""Plain-Python reference implementations of the document flatteners, for tests.

They follow the written rules directly (standard-library XML and JSON parsers,
exact decimals) and share no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
OPEN = re.compile(r"<Transaction(?:\s[^>]*)?>")
CLOSE = "</Transaction>"
SENTINEL = dt.date(1900, 1, 1)


def money(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUM.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) <= Decimal("99999999.99") else None


def whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUM.fullmatch(t):
        return None
    try:
        v = int(Decimal(t).quantize(Decimal("1"), rounding=ROUND_HALF_UP))
    except InvalidOperation:
        return None
    return v if -(2**63) <= v < 2**63 else None


def date_or_sentinel(text):
    if text is None or text == "":
        return SENTINEL
    if not DATE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def absn(v):
    return None if v is None else abs(v)


def xml_records(text):
    text = re.sub(r"<!--.*?-->", "", text, flags=re.S)
    opens = list(OPEN.finditer(text))
    out = []
    for i, m in enumerate(opens):
        end = text.find(CLOSE, m.end())
        nxt = opens[i + 1].start() if i + 1 < len(opens) else len(text)
        if end != -1 and end < nxt:
            out.append(text[m.start(): end + len(CLOSE)])
    return out


def _text(el):
    if el is None or el.text is None:
        return None
    t = el.text.strip()
    return t or None


def xml_fact_lines(raw_docs):
    lines = []
    for raw in raw_docs:
        for rec in xml_records(raw):
            try:
                root = ET.fromstring(rec)
            except ET.ParseError:
                continue
            tid = _text(root.find("TransactionID"))
            if tid is None:
                continue
            items = root.find("Items")
            amount = root.find("Payment/Amount")
            cur = amount.get("currency") if amount is not None else None
            cur = cur.strip() if cur is not None else None
            for item in (items.findall("Item") if items is not None else []):
                lines.append((
                    tid,
                    _text(root.find("Order/OrderID")) or "UNKNOWN_ORD",
                    _text(root.find("Order/Customer/CustomerID")) or "UNKNOWN_CUST",
                    _text(item.find("SKU")),
                    date_or_sentinel(_text(root.find("Order/OrderDate")) or ""),
                    absn(whole(_text(item.find("Quantity")))),
                    absn(money(_text(item.find("UnitPrice")))),
                    absn(money(_text(amount))),
                    cur or "USD",
                    _text(root.find("Payment/Method")) or "UNKNOWN",
                    "COMPLETED",
                    "CLIENT_A_XML",
                ))
    return lines


class _Duplicate(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def _reject(_):
    raise ValueError("not JSON")


def parse_json(text):
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal, parse_constant=_reject)
    except (ValueError, _Duplicate, RecursionError):
        return None


def _get(obj, path):
    for part in path.split("."):
        if not isinstance(obj, dict) or part not in obj:
            return None
        obj = obj[part]
    return obj


def _s(obj, path):
    v = _get(obj, path)
    return v if isinstance(v, str) and v != "" else None


def _num_text(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        return str(v)
    if isinstance(v, str):
        return v
    return None


def json_fact_lines(raw_docs):
    lines = []
    for raw in raw_docs:
        doc = parse_json(raw)
        if not isinstance(doc, dict) or not isinstance(doc.get("transactions"), list):
            continue
        for t in doc["transactions"]:
            items = t.get("items") if isinstance(t, dict) else None
            if not isinstance(items, list):
                continue
            for item in items:
                lines.append((
                    _s(t, "id"),
                    _s(t, "order.id") or "UNKNOWN_ORD",
                    _s(t, "order.customer.id") or "UNKNOWN_CUST",
                    _s(item, "sku"),
                    date_or_sentinel(_s(t, "order.date") or ""),
                    absn(whole(_num_text(_get(item, "qty")))),
                    absn(money(_num_text(_get(item, "price.amount")))),
                    absn(money(_num_text(_get(t, "payment.total")))),
                    _s(item, "price.currency") or "USD",
                    _s(t, "payment.method") or "UNKNOWN",
                    "COMPLETED",
                    "CLIENT_C_JSON",
                ))
    return lines


def _order_key(row):
    total = row[7]
    rest = [row[i] for i in (1, 2, 4, 5, 6, 8, 9, 10, 11)]
    return ((total is None, -(total or 0)),) + tuple((v is None, v if v is not None else 0) for v in rest)


def dedupe(lines):
    best = {}
    for row in lines:
        key = (row[0], row[3])
        if key not in best or _order_key(row) < _order_key(best[key]):
            best[key] = row
    return list(best.values())
