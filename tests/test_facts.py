"""The fact flatteners agree with plain-Python references on the stored documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedforge import jobs
from tests import brute
from tests.helpers import assert_same_bag

SCALES = ("sf0.01", "odd")


def _docs(spark, tables, name):
    return [r.raw_data for r in spark.read.parquet(f"{tables}/{name}.parquet").select("raw_data").collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_fact_from_xml_matches_reference(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    expected = brute.dedupe(brute.xml_fact_lines(_docs(spark, tables, "raw_xml_docs")))
    actual = jobs.fact_from_xml(spark, tables).drop("processed_at").collect()
    assert_same_bag([tuple(r) for r in actual], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_fact_from_json_matches_reference(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    expected = brute.dedupe(brute.json_fact_lines(_docs(spark, tables, "raw_json_docs")))
    actual = jobs.fact_from_json(spark, tables).drop("processed_at").collect()
    assert_same_bag([tuple(r) for r in actual], expected)


def test_processed_at_is_one_value(spark, data_dir):
    df = jobs.fact_from_xml(spark, os.path.join(data_dir, "sf0.01"))
    assert df.select(F.count_distinct("processed_at")).first()[0] == 1
