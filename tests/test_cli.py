"""The command line lists the jobs and runs one of them."""

import os

from tillroll.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"clean_transactions", "build_mart", "refresh_warehouse", "stream_mart"} <= set(listed)


def test_runs_a_job_to_parquet(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "cli-total-revenue")
    assert main(["run", "total_revenue", "--raw", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
