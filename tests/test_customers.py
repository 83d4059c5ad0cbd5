"""Customer cleaning and the customer dimension against a plain-Python reading of the stored bronze rows."""

from __future__ import annotations

import os
import re

import pytest

from feedforge import jobs
from tests.helpers import assert_same_bag

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
WORDS = dict.fromkeys(("true", "t", "yes", "y", "on", "1"), True) | dict.fromkeys(("false", "f", "no", "n", "off", "0"), False)


def trim(value):
    return None if value is None else value.strip(" ")


def part(value, n):
    """The n-th of the words that single spaces separate."""
    words = None if value is None else trim(value).split(" ")
    return None if words is None else words[n] if n < len(words) else ""


def email(value):
    return trim(value) if EMAIL.fullmatch(trim(value) or "") else None


def flag(value):
    return WORDS.get((part(value, 0) or "").lower())


def client_a(r):
    tier = (trim(r.loyalty_tier) or "STANDARD").upper()
    return (trim(r.customer_id), trim(r.first_name), trim(r.last_name), email(r.email), tier, flag(r.is_active), "CLIENT_A_CSV")


def client_c(r):
    segment = None if r.segment is None else trim(r.segment).upper()
    return (trim(r.customer_id), part(r.customer_name, 0), part(r.customer_name, 1), email(r.email), segment, flag(r.is_active), "CLIENT_C_CSV")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    a, c = (spark.read.parquet(f"{tables}/raw_{client}_customers.parquet").collect() for client in "ac")
    rows_a = [client_a(r) for r in a if trim(r.customer_id)]
    rows_c = [client_c(r) for r in c if trim(r.customer_id) and r.customer_name not in (None, "Unknown User")]
    assert_same_bag(list(map(tuple, jobs.conform_customers_a(spark, tables).collect())), rows_a)
    assert_same_bag(list(map(tuple, jobs.conform_customers_c(spark, tables).collect())), rows_c)
    assert_same_bag(list(map(tuple, jobs.union_sources(spark, tables).collect())), rows_a + rows_c)
    best = {}
    for row in sorted(rows_a + rows_c, key=lambda r: [(v is None, v or type(v or "")()) for v in r], reverse=True):
        best[row[0]] = row
    for job in (jobs.dim_customers, jobs.replace_layer_table):
        assert_same_bag(list(map(tuple, job(spark, tables).collect())), list(best.values()))
