"""Physical-plan checks: the shapes the jobs are designed to have."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedforge import jobs
from feedforge.operators import nested
from feedforge.plans import customers
from feedforge.sources import files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(plan: str, token: str) -> int:
    return plan.count(token)


def test_fact_flatteners_parse_once_shuffle_once_and_stay_in_the_jvm(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    xml = _plan(jobs.fact_from_xml(spark, tables))
    assert _count(xml, "from_xml(") == 1
    assert _count(xml, "Exchange hashpartitioning") == 1
    js = _plan(jobs.fact_from_json(spark, tables))
    assert _count(js, "Exchange hashpartitioning") == 1
    for plan in (xml, js):
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "Window" not in plan


def test_reports_have_no_python_and_topk_is_partial(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    for job in (jobs.daily_revenue_by_client, jobs.customer_purchase_summary, jobs.sku_pair_counts, jobs.payment_reconciliation):
        assert "EvalPython" not in _plan(job(spark, tables))
    top = _plan(jobs.top_skus_by_quantity(spark, tables))
    assert "WindowGroupLimit" in top and "Partial" in top


def test_line_numbering_never_sorts_lines(spark, scratch):
    root = os.path.join(scratch, "lines")
    os.makedirs(root)
    with open(os.path.join(root, "f.txt"), "w") as fh:
        fh.write("a\nb\n")
    plan = files.read_lines(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    physical = _plan(files.read_lines(spark, root))
    # The only sort is inside the per-split offset window over the tiny split table.
    assert _count(physical, "Sort [") <= 1
    assert "Join" in plan


def test_json_documents_are_parsed_once(spark):
    docs = spark.createDataFrame([("{}", "a.json")], "raw_data string, file_name string").withColumn("ingested_at", F.current_timestamp())
    after, found, parsing = _plan(nested.explode_json_records(docs)).partition("Generate inline")
    assert found and "parseJson" in parsing and "parseJson" not in after


def test_dim_customers_can_keep_repeated_keys(spark):
    a = spark.createDataFrame([("C1", "Ann", "Lee", None, None, None, "yes")] * 2, "customer_id string, first_name string, last_name string, email string, loyalty_tier string, signup_source string, is_active string")
    c = spark.createDataFrame([("C2", "Bo Ray", None, None, "no")], "customer_id string, customer_name string, email string, segment string, is_active string")
    assert customers.dim_customers(a, c).count() == 2
    assert customers.dim_customers(a, c, dedupe=False).count() == 3
