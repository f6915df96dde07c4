"""The command line lists jobs and runs one."""

import os
import tempfile

from paylens.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) >= 70
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_the_result(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="paylens-cli-"), "fee_band")
    assert main(["fee_band", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small}/fee_schedule.parquet").count()
