"""Warehouse jobs that run one after another as processes of their own, without a shared metastore."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from hrlake.plans import jobs
from hrlake.plans.warehouse import Warehouse
from hrlake.runtime import run_id
from hrlake.schemas import landing_schema
from hrlake.sources.csv_files import read_typed_csv

# Records made up for the test.
UPLOADS = {"departments": "1,Sales\n", "jobs": "1,Analyst\n", "hired_employees": "1,Ana,2021-02-01T00:00:00Z,1,1\n2,Bo,2019-02-01T00:00:00Z,1,1\n"}
DAY = "2021-03-01"


def test_each_job_finds_the_tables_of_the_ones_before(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"), f"sdz_{run_id()}", f"rdz_{run_id()}")
    uploads = []
    for obj, text in UPLOADS.items():
        (tmp_path / f"{obj}.csv").write_text(text)
        uploads += ["--upload", f"{obj}={tmp_path}/{obj}.csv"]
    command = [sys.executable, "-m", "hrlake", "--warehouse", wh.root, "--landing-db", wh.landing_db, "--report-db", wh.report_db]
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    for job in (["load", *uploads], ["backup", "--day", DAY], ["restore", "--day", DAY], ["build-reports"]):
        done = subprocess.run([*command, *job], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=180)
        assert done.returncode == 0, done.stdout + done.stderr[-2000:]
    assert [wh.row_count(wh.landing_db, obj) for obj in UPLOADS] == [2, 2, 4]  # the restore adds every row again
    assert [tuple(r) for r in wh.table(wh.report_db, "rdz_new_hires_qtr").collect()] == [("Sales", "Analyst", 1, 0, 0, 0)]
    assert [tuple(r) for r in wh.table(wh.report_db, "rdz_total_hires_above_mean").collect()] == [(1, "Sales", 2, 1)]


def test_only_misfit_records_make_a_bad_upload(spark, tmp_path):
    wh = Warehouse.fresh(spark)
    (tmp_path / "jobs.csv").write_text("1,Analyst\n")
    (tmp_path / "bad.csv").write_text("x,Sales\n")
    assert not jobs.load_upload(wh, "departments", str(tmp_path / "bad.csv")).loaded
    with pytest.raises(ExceptionGroup) as failure:
        jobs.load_all(wh, {"departments": str(tmp_path / "missing.csv"), "jobs": str(tmp_path / "jobs.csv")})
    assert [e.getCondition() for e in failure.value.exceptions] == ["PATH_NOT_FOUND"]
    assert wh.row_count(wh.landing_db, "jobs") == 1


def test_a_count_fails_on_a_misfit_record(spark, tmp_path):
    (tmp_path / "departments.csv").write_text("1,Sales\n2,Legal,extra\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_typed_csv(spark, str(tmp_path / "departments.csv"), landing_schema("departments")).count()
