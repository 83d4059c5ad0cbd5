"""Each job with reference SQL returns the same multiset of rows as DuckDB on the stored tables."""

from __future__ import annotations

import os

import pytest

from feedforge import jobs
from feedforge.reference_sql import QUERIES
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows

SCALES = ("sf0.01", "odd")


def _tables(data_dir, scale):
    if scale == "odd":
        return os.path.join(data_dir, "odd")
    return os.path.join(data_dir, scale)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    tables = _tables(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no tables at {tables}")
    actual = spark_rows(getattr(jobs, name)(spark, tables))
    expected = duckdb_rows(tables, QUERIES[name])
    assert_same_bag(actual, expected)
