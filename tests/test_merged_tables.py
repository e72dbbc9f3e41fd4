"""Merged landing tables and reports kept current, against full loads and rebuilds.

All uploads, names and hire times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from hrlake.operators import reports
from hrlake.plans.live_reports import LiveReports, refresh_reports
from hrlake.plans.merges import MergedTables, merge_uploads
from hrlake.plans.warehouse import Warehouse
from hrlake.runtime import fresh_folder
from hrlake.schemas import landing_schema
from hrlake.streaming.upload_stream import UPLOAD_RECORD_SCHEMA

HIRES = [f"{i},P{i},2021-{1 + i % 12:02}-03T00:00:00Z,{1 + i % 3},{1 + i % 2}" for i in range(1, 13)]
UPLOADS = [  # in delivery order, one a day
    (11, "departments", ["1,Sales", "2,Legal", "3,Sales", "3,"]),
    (31, "hired_employees", [*HIRES, HIRES[0], HIRES[0]]),
    (21, "jobs", ["1,Clerk", "1,Clerk", "2,Analyst"]),
    (32, "hired_employees", [HIRES[0], *HIRES[1:8], "9,Renamed,2021-10-03T00:00:00Z,1,2", *HIRES[9:], "99,,,1,"]),  # one repeat less
    (33, "hired_employees", ["x,not loadable"]),
    (12, "departments", ["1,Sales", "2,Law", "3,Sales", '4,""']),
    (22, "jobs", ["1,Clerk", "2,Clerk"]),
    (34, "hired_employees", [HIRES[0], *HIRES[1:8], "9,Renamed,2021-10-03T00:00:00Z,1,2", *HIRES[9:], "99,,,1,"]),  # nothing new
    (35, "hired_employees", [HIRES[2], "100,New,2020-01-01T00:00:00Z,4,7"]),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(u, obj, dt.datetime(2022, 1, 1 + i), f"f{u}.csv", n, text + "\n") for i, (u, obj, texts) in enumerate(UPLOADS) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], UPLOAD_RECORD_SCHEMA)


def parsed(obj: str, texts: list[str]) -> Counter:
    kinds = [f.dataType.simpleString() for f in landing_schema(obj)]
    return Counter(tuple(None if v == "" else "" if v == '""' else int(v) if k == "bigint" else v for v, k in zip(t.split(","), kinds)) for t in texts)


def expected_merges() -> list[tuple]:
    now, out = {}, []
    for upload, obj, texts in UPLOADS:
        if upload == 33:
            continue
        old, new = now.get(obj, Counter()), parsed(obj, texts)
        ids = [{r[0]: Counter({k: n for k, n in side.items() if k[0] == r[0]}) for r in side} for side in (old, new)]
        both = ids[0].keys() & ids[1].keys()
        same = sum(ids[0][i] == ids[1][i] for i in both)
        out.append((upload, obj, len(ids[1].keys() - both), len(both) - same, len(ids[0].keys() - both), same, new.total()))
        now[obj] = new
    return out


def test_merges_leave_files_without_changes_alone(spark, records):
    tables = MergedTables(spark, fresh_folder(spark, "merge-test"), rows_per_file=3)
    assert sorted(map(tuple, merge_uploads(tables, records.where("upload_id NOT IN (34, 35)")).collect())) == sorted(r for r in expected_merges() if r[0] < 34)
    assert Counter(map(tuple, tables.table("hired_employees").collect())) == parsed("hired_employees", UPLOADS[3][2])
    before = dict(map(tuple, tables.state["files"]["hired_employees"]))
    assert len(before) >= 3
    # One changed row, whose file alone is written anew.
    rows = tables.table("hired_employees")
    done = tables.merge("hired_employees", rows.where("id <> 12").union(spark.createDataFrame([(12, "Other", None, 1, 1)], rows.schema)))
    after = dict(map(tuple, tables.state["files"]["hired_employees"]))
    assert (done.inserted_ids, done.updated_ids, done.deleted_ids) == (0, 1, 0) and len(before.keys() - after.keys()) == 1
    # Without saving, the merge never happened.
    again = MergedTables(spark, tables.root, rows_per_file=3)
    assert dict(map(tuple, again.state["files"]["hired_employees"])) == before
    assert sorted(map(tuple, merge_uploads(again, records).collect())) == sorted(r for r in expected_merges() if r[0] >= 34)


def test_reports_follow_changes_and_survive_a_stop(spark, records, monkeypatch):
    wh, root = Warehouse.fresh(spark), fresh_folder(spark, "live-test")
    stopped, applied, previous = [], [], {}

    def checked(live, upload_id, obj, rows, apply=LiveReports.apply):
        if upload_id == 32 and not stopped:
            stopped.append(upload_id)
            monkeypatch.setattr(live.tables, "save", lambda: 1 / 0)  # stops after the reports are stored
        out = apply(live, upload_id, obj, rows)
        hires, departments, jobs = (live.tables.table(o) for o in ("hired_employees", "departments", "jobs"))
        rebuilt = {"rdz_new_hires_qtr": reports.hires_per_quarter(hires, departments, jobs), "rdz_total_hires_above_mean": reports.departments_above_mean(hires, departments)}
        for _, name, inserted, updated, deleted, row_count in out:
            want = {tuple(r)[:2]: tuple(r)[2:] for r in rebuilt[name].collect()}
            assert {tuple(r)[:2]: tuple(r)[2:] for r in wh.table("rdz", name).collect()} == want, (upload_id, name)
            old = previous.get(name, {})
            changed = sum(old[k] != want[k] for k in old.keys() & want.keys())
            assert (inserted, updated, deleted, row_count) == (len(want.keys() - old.keys()), changed, len(old.keys() - want.keys()), len(want))
            previous[name] = want
        applied.append(upload_id)
        return out

    monkeypatch.setattr(LiveReports, "apply", checked)
    with pytest.raises(ZeroDivisionError):
        refresh_reports(LiveReports(wh, MergedTables(spark, root)), records)
    assert refresh_reports(LiveReports(wh, MergedTables(spark, root)), records).count() == 2 * 5
    assert applied == [11, 31, 21, 32, 12, 22, 34, 35]
