"""The command line lists every job and writes a report."""

import os
import tempfile

from orderlens.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == job_names()
    assert "refresh_all" in names and "top_demand_cancelled_products" in names and len(names) >= 70


def test_run_writes_a_report(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="orderlens-cli-"), "totals")
    assert main(["run", "market_order_totals", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
