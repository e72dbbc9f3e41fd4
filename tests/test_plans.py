"""Plan shape: scans read only the columns a job needs, filters reach the
scan, reports run without Python, and top-k avoids a full sort."""

from __future__ import annotations

import re

from hrlake import runs
from hrlake.operators import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_department_report_prunes_columns_and_reads_hires_once(spark, sf001):
    df = runs.departments_above_mean(spark, sf001)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    hires_scans = [line for line in final.splitlines() if "hired_employees.parquet" in line and "FileScan" in line]
    assert len(hires_scans) == 1
    assert "ReadSchema: struct<id:bigint,datetime:string,department_id:bigint>" in hires_scans[0]
    assert "PushedFilters: [IsNotNull(department_id)]" in hires_scans[0]
    assert "ReusedExchange" in final


def test_reports_run_without_python(spark, sf001):
    for name in ("hires_per_quarter", "departments_above_mean", "orphan_hires", "upload_verdicts"):
        text = plan_text(getattr(runs, name)(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_top_k_is_not_a_full_sort(spark, sf001):
    text = plan_text(runs.top_departments_in_year(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_quarterly_report_aggregates_before_shuffling(spark, sf001):
    text = formatted(runs.hires_per_quarter(spark, sf001))
    assert text.count("HashAggregate") >= 4
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


def test_yearly_hires_are_spread_over_more_tasks_as_they_grow(spark, sf001, monkeypatch):
    hires = spark.read.parquet(f"{sf001}/hired_employees.parquet").where("datetime IS NOT NULL").count()
    monkeypatch.setattr(reports, "HIRES_PER_TASK", hires // 20)
    text = plan_text(runs.department_yearly_hires(spark, sf001))
    assert re.search(r"hashpartitioning\(hire_id.*, 2[01]\), REPARTITION_BY_NUM", text)
    assert text.index("REPARTITION_BY_NUM") > text.rindex("keys=[hire_id")  # no copies are sought before the shuffle
