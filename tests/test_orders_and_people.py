"""Order and payment tables, master records, dollar revenue and segments as of a date, against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import reduce

from feedforge.plans import customers, orders, sales

CENT, EXACT = Decimal("0.01"), Context(prec=60)


def _last(values):
    return [(v is None, v or "") for v in values]


def _same(found, expected):
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def _value(text, default=None):
    return (text or "").strip(" ") or default


def _noted(text):
    return _value((text or "").split("<--")[0])


def test_orders(spark):
    draw = random.Random(5)
    dates = {"2025-03-01": dt.date(2025, 3, 1), "2025-04-30": dt.date(2025, 4, 30), "2025-02-30": None, " 2025-03-01": None, "": dt.date(1900, 1, 1), None: dt.date(1900, 1, 1)}

    def row():
        return (draw.choice(["O1", " O1 ", "o1", "O2", " ", None]), draw.choice(["K1", " K2", " ", None]), draw.choice(list(dates)),
                draw.choice(["Paid", " paid  <-- check <-- twice", "NEW", "<-- note", None]), draw.choice(["Web", "web ", "shop <-- new", None]))

    a, c = [row() for _ in range(80)], [row()[:4] for _ in range(40)]
    groups = defaultdict(list)
    for source, rows in (("CLIENT_A_CSV", a), ("CLIENT_C_CSV", c)):
        for key, customer, date, status, *channel in rows:
            if _value(key):
                label = _noted(status)
                groups[_value(key)].append((_value(key), _value(customer, "UNKNOWN_CUST"), dates[date], label and label.upper(), _noted(channel[0]) if channel else None, source))
    expected = [min(g, key=lambda r: (r[2] is None, -(r[2] or dt.date.min).toordinal(), _last([r[1], *r[3:]]))) for g in groups.values()]
    columns = "order_id string, customer_id string, order_date string, order_status string"
    _same(orders.fact_orders(spark.createDataFrame(a, columns + ", channel string"), spark.createDataFrame(c, columns)), expected)


def test_payments(spark):
    draw = random.Random(6)
    amounts = {"-7.50": Decimal("7.50"), " 7.5": Decimal("7.50"), "12,50": None, "1e2": Decimal("100.00"), None: None}
    rows = [
        (draw.choice(["P1", "P1 ", "P2", "P3", "", None]), draw.choice(["O1", " ", None]), draw.choice([" Card ", "", None]), draw.choice(list(amounts)),
         draw.choice([" EUR", "EURO", " ", None]), draw.choice(["settled", "SETTLED   <-- twice", " ", None]))
        for _ in range(60)
    ]
    groups = defaultdict(list)
    for key, order, method, amount, currency, status in rows:
        if _value(key):
            code, label = _value(currency, "USD"), _noted(status)
            groups[_value(key)].append((_value(key), _value(order, "UNKNOWN_ORD"), _value(method, "UNKNOWN"), amounts[amount], code if len(code) <= 3 else None, label and label.upper(), "CLIENT_C_CSV"))
    expected = [min(g, key=lambda r: (r[3] is None, -(r[3] or 0), _last([*r[1:3], *r[4:]]))) for g in groups.values()]
    columns = "payment_id string, order_id string, payment_method string, amount string, currency string, status string"
    _same(orders.fact_payments(spark.createDataFrame(rows, columns)), expected)


def test_golden_customers(spark):
    draw = random.Random(7)
    a = [(f" K{draw.randrange(6)}", draw.choice(["Ann", "Bo", "", None]), draw.choice(["Lee", None]), draw.choice(["x@y.org", "z@y.org", "@@"]), "GOLD", draw.choice(["yes", "no", None])) for _ in range(40)]
    c = [(f"C{draw.randrange(4)}", draw.choice(["Ann Lee", "Cy", "Unknown User"]), "x@y.org", "VIP", None) for _ in range(15)]
    people = {f"K{n}": f"K{n % 3}" for n in range(6)} | {f"C{n}": ("K1" if n < 3 else "C3") for n in range(4)}
    people = {k: p for k, p in people.items() if k in {r[0].strip() for r in a + c}}
    purchases = [("K0", 2, Decimal("5.00"), dt.date(2025, 1, 2)), ("C0", 1, None, None), ("K1", 3, Decimal("7.25"), dt.date(2025, 3, 2)), ("other", 9, Decimal("1.00"), None)]

    columns = "customer_id string, {} email string, {} string, is_active string"
    found = customers.golden_customers(
        spark.createDataFrame(a, columns.format("first_name string, last_name string,", "loyalty_tier")),
        spark.createDataFrame(c, columns.format("customer_name string,", "segment")),
        spark.createDataFrame(list(people.items()), "customer_id string, cluster_id string"),
        spark.createDataFrame(purchases, "customer_key string, transactions long, spend decimal(20,2), last_order_date date"),
    )
    rows = [(k.strip(), f, l, None if e == "@@" else e, {"yes": True, "no": False}.get(active)) for k, f, l, e, _, active in a]
    rows += [(k, *(name.split(" ") + [""])[:2], e, None) for k, name, e, _, _ in c if name != "Unknown User"]
    expected = []
    for person in set(people.values()):
        ids = {k for k, p in people.items() if p == person}
        own, bought = [r for r in rows if r[0] in ids], [p for p in purchases if p[0] in ids]

        def best(n):
            counts = Counter(r[n] for r in own if r[n])
            return min(counts, key=lambda v: (-counts[v], v)) if counts else None

        flags = {r[4] for r in own} - {None}
        spend, dates = [p[2] for p in bought if p[2] is not None], [p[3] for p in bought if p[3]]
        expected.append((person, sum(i[0] == "K" for i in ids), sum(i[0] == "C" for i in ids), best(1), best(2), best(3), max(flags) if flags else None,
                         sum(p[1] for p in bought), sum(spend) if spend else None, max(dates) if dates else None))
    _same(found, expected)


DATES = [dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 3, 9), dt.date(1900, 1, 1), None]


def test_revenue_in_usd(spark):
    draw = random.Random(8)
    facts = [(draw.choice("AC"), draw.choice(DATES), draw.choice([1, 3, 2**62, None]), draw.choice([Decimal("0.05"), Decimal("99999999.99"), None]), draw.choice(["USD", "EUR", "XYZ", "usd", None])) for _ in range(200)]
    # 3 x 0.05 x 0.9 = 0.135: half a cent rounds up
    rates = [("EUR", dt.date(2025, 1, 1), Decimal("0.9")), ("EUR", dt.date(2025, 2, 1), Decimal("1.234567")), ("XYZ", dt.date(2025, 2, 1), Decimal("2")), ("USD", dt.date(2025, 1, 1), Decimal("3"))]
    groups = defaultdict(list)
    for source, date, quantity, price, currency in facts:
        known = [r for c, since, r in rates if c == currency and date and since <= date]
        rate = 1 if currency == "USD" else known[-1] if known else None
        complete = None not in (quantity, price, rate)
        groups[source, date and date.replace(day=1)].append(EXACT.multiply(EXACT.multiply(quantity, price), rate).quantize(CENT, ROUND_HALF_UP, EXACT) if complete else None)
    expected = []
    for key, values in groups.items():
        present = [v for v in values if v is not None]
        total = reduce(EXACT.add, present, Decimal("0.00")) if present else None
        expected.append((*key, len(values), len(values) - len(present), total))
    columns = "client_source string, order_date date, quantity long, unit_price decimal(10,2), currency string"
    _same(sales.revenue_in_usd(spark.createDataFrame(facts, columns), spark.createDataFrame(rates, "currency string, valid_from date, rate decimal(8,6)")), expected)


def test_segments_as_of(spark):
    day = dt.datetime
    versions = [
        ("K1", "GOLD", day(1900, 1, 1), day(2025, 1, 1)), ("K1", None, day(2025, 1, 1), day(2025, 1, 31, 0, 1)), ("K1", "VIP", day(2025, 1, 31, 0, 1), None),
        ("K2", "NEW", day(2025, 1, 31, 12), day(2025, 3, 1)), ("K2", None, day(2025, 3, 1), None),
    ]
    facts = [("A", str(n), "s", key, date) for n, (key, date) in enumerate((k, d) for k in ("K1", "K2", "k1", None) for d in DATES)]
    expected = []
    for fact in facts:
        own, date = [v for v in versions if v[0] == fact[3]], fact[4]
        real = date and date.year > 1900 and day(date.year, date.month, date.day)
        then = [v for v in own if real and v[2] <= real and (v[3] is None or v[3] > real)]
        expected.append((*fact, then[0][2] if then else None, then[0][1] if then else None, own[-1][1] if own else None))
    found = sales.segments_as_of(
        spark.createDataFrame(facts, "client_source string, transaction_id string, sku string, customer_key string, order_date date"),
        spark.createDataFrame(versions, "customer_key string, customer_segment string, valid_from timestamp_ntz, valid_to timestamp_ntz"),
    )
    _same(found, expected)
