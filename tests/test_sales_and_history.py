"""Customer versions, lost values, monthly sales and cohorts against plain-Python readings of small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from feedforge.plans import customers, facts, sales

DETAILS = "customer_key string, first_name string, last_name string, email string, customer_segment string, is_active boolean, client_source string"


def _customer(draw, key):
    return (key, draw.choice(["Ann", "Bo", None, ""]), "Lee", None, draw.choice(["GOLD", None]), draw.choice([True, None]), "CLIENT_A_CSV")


def _last(v):
    return (v is None, v or "")


def test_customer_versions(spark):
    draw = random.Random(3)
    existing = [_customer(draw, f"K{draw.randrange(8)}") for _ in range(20)]
    times = [dt.datetime(2025, 1, day) for day in range(1, 9)]
    delivered = [_customer(draw, f"K{draw.randrange(12)}") + (draw.choice("ab"), n, draw.choice(times)) for n in range(150)]
    found = customers.customer_versions(
        spark.createDataFrame(existing, DETAILS),
        spark.createDataFrame(delivered, DETAILS + ", file_name string, line_num long, delivered_at timestamp_ntz"),
    ).collect()

    events = defaultdict(dict)
    for row in sorted(existing, key=lambda r: tuple(map(_last, r[1:])), reverse=True):
        events[row[0]][dt.datetime(1900, 1, 1)] = row
    for row in sorted(delivered, key=lambda r: (r[7], r[8])):
        events[row[0]][row[9]] = row[:7]
    expected = []
    for by_time in events.values():
        kept = []
        for time, row in sorted(by_time.items(), key=lambda e: e[0]):
            if not kept or kept[-1][1] != row:
                kept.append((time, row))
        ends = [time for time, _ in kept[1:]] + [None]
        expected += [(*row, time, end, end is None) for (time, row), end in zip(kept, ends)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_lost_values(spark):
    # Made-up documents with deliberately corrupted values.
    xml = (
        "<Transaction><Order><OrderDate>2025/03/14</OrderDate></Order><Payment><Amount>12,50</Amount></Payment></Transaction>"
        "<Transaction><TransactionID>1</TransactionID><Order><OrderDate> </OrderDate></Order><Items><Item><Quantity>two</Quantity><UnitPrice>1e99</UnitPrice></Item>"
        "<Item><Quantity>x</Quantity><UnitPrice> 1.5 </UnitPrice></Item></Items><Payment><Amount/></Payment></Transaction>"
    )
    json = """{"transactions": [
        {"order": {"date": "2025-02-30"}, "payment": {"total": true}, "items": [{"qty": "", "price": {"amount": null}}, {"qty": [1], "price": {"amount": "$4"}}]},
        {"order": {"date": null}, "payment": {"total": 5}}, {}]}"""
    docs = [spark.createDataFrame(rows, "raw_data string, file_name string") for rows in ([(xml, "a"), (xml, "a"), ("", "b")], [(json, "c"), ("{", "d")])]
    assert {tuple(r) for r in facts.value_losses(*docs).collect()} == {
        ("CLIENT_A_XML", "a", "order_date", 2), ("CLIENT_A_XML", "a", "total_amount", 2), ("CLIENT_A_XML", "a", "quantity", 4), ("CLIENT_A_XML", "a", "unit_price", 2),
        ("CLIENT_C_JSON", "c", "order_date", 1), ("CLIENT_C_JSON", "c", "total_amount", 1), ("CLIENT_C_JSON", "c", "quantity", 1), ("CLIENT_C_JSON", "c", "unit_price", 1),
    }


FACTS = "transaction_id string, customer_key string, sku string, order_date date, quantity long, unit_price decimal(10,2), currency string, client_source string"


def _facts(n: int) -> list[tuple]:
    draw = random.Random(n)
    dates = [dt.date(2025, m, d) for m in range(1, 7) for d in (1, 28)] + [None, dt.date(1900, 1, 1)]
    return [
        (draw.choice(["t1", "t2", "t3", None]), draw.choice(["c1", "c2", "c3", "UNKNOWN_CUST"]), draw.choice(["s1", "s2", None]), draw.choice(dates),
         draw.choice([1, 3, None]), draw.choice([Decimal("2.50"), None]), draw.choice(["USD", None]), draw.choice(["A", "C"]))
        for _ in range(n)
    ]


def test_monthly_sales(spark):
    rows = _facts(150)
    segments = [("c1", None), ("c1", "VIP"), ("c1", "GOLD"), ("c2", ""), ("c9", "VIP")]
    products = [("s1", "toys"), ("s9", "x")]
    found = sales.monthly_sales(spark.createDataFrame(rows, FACTS), spark.createDataFrame(segments, "customer_key string, customer_segment string"), spark.createDataFrame(products, "sku string, category string"))
    groups = defaultdict(list)
    for row in rows:
        month = row[3] and row[3].replace(day=1)
        groups[month, row[7], {"c1": "GOLD"}.get(row[1]), {"s1": "TOYS"}.get(row[2]), row[6]].append(row)
    expected = []
    for key, own in groups.items():
        quantities = [r[4] for r in own if r[4] is not None]
        amounts = [r[4] * r[5] for r in own if r[4] is not None and r[5] is not None]
        expected.append((*key, len({r[0] for r in own} - {None}), sum(quantities) if quantities else None, sum(amounts) if amounts else None))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_retention_cohorts(spark):
    rows = _facts(60)
    months = defaultdict(set)
    for row in rows:
        if row[1] != "UNKNOWN_CUST" and row[3] and row[3].year > 1900:
            months[row[7], row[1]].add(row[3].replace(day=1))
    counts = defaultdict(int)
    for (client, _), seen in months.items():
        for month in seen:
            counts[client, min(seen), month.month - min(seen).month] += 1
    expected = {(*key, n, counts[(*key[:2], 0)], n / counts[(*key[:2], 0)]) for key, n in counts.items()}
    assert {tuple(r) for r in sales.retention_cohorts(spark.createDataFrame(rows, FACTS)).collect()} == expected
