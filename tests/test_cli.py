"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import os
import tempfile

from forecourt.__main__ import available_jobs, main
from tests.conftest import tables_dir


def test_every_job_is_runnable_from_the_command_line():
    jobs = available_jobs()
    assert "price_cycle_by_suburb" in jobs and "refresh_build_test_export" in jobs
    assert "register_views" not in jobs


def test_runs_a_job_and_writes_its_result(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-", dir="/tmp"), "result")
    main(["empty_mart_check", "--tables", tables_dir(), "--out", out, "--show", "3"])
    assert "latest_price_by_station" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 3
