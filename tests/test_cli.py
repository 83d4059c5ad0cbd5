"""The command line lists jobs and runs one over stored tables."""

from __future__ import annotations

import os

from feedforge import __main__ as cli


def test_list_jobs(capsys):
    assert cli.main(["list-jobs"]) == 0
    names = capsys.readouterr().out.split()
    assert "fact_from_xml" in names and "daily_revenue_by_client" in names


def test_run_job_writes_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "paid")
    assert cli.main(["job", "paid_by_payment_method", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
