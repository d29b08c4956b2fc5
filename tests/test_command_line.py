"""The command-line entry runs a report and writes it."""

import os
import subprocess
import sys
from pathlib import Path

from shopledger.__main__ import available_jobs


def test_every_job_is_offered():
    names = available_jobs()
    assert {"sales_vs_deposits", "import_file_report", "run_batch_reports"} <= set(names)


def test_writes_a_report(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "monthly")
    repo = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=str(repo))
    done = subprocess.run(
        [sys.executable, "-m", "shopledger", "monthly_reconciliation", os.path.join(data_dir, "sf0.001"), "--out", out, "--format", "csv"],
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["account_id", "month", "sales_total", "bank_total", "difference"]
    assert written.count() > 0
