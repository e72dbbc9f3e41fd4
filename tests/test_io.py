"""CSV loads, exports, Avro snapshots, restores and stored reports on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from hrlake.functions.hire_time import hire_time
from hrlake.operators import reports, stamp
from hrlake.plans import jobs
from hrlake.plans.warehouse import Warehouse
from hrlake.schemas import landing_schema
from hrlake.sources import avro
from hrlake.sources.csv_files import read_header_csv, read_inferred_csv, read_typed_csv, write_header_csv
from tests.fixtures import EXPECTED_R1, golden_tables, write_text
from tests.helpers import rows_of


def read_departments(spark, tmp_path, text, encoding="utf-8"):
    path = write_text(tmp_path / "departments.csv", text, encoding)
    return read_typed_csv(spark, path, landing_schema("departments"))


def test_csv_values_are_kept_exactly(spark, tmp_path):
    text = '1,"a\nb"\n2,"say ""hi"", ok"\n3,""\n4,\n5, padded \n6,back\\slash\n'
    assert sorted(rows_of(read_departments(spark, tmp_path, text))) == [
        (1, "a\nb"),
        (2, 'say "hi", ok'),
        (3, ""),
        (4, None),
        (5, " padded "),
        (6, "back\\slash"),
    ]


def test_crlf_and_byte_order_mark(spark, tmp_path):
    text = "\ufeff1,Sales\r\n2,Legal\r\n"
    assert sorted(rows_of(read_departments(spark, tmp_path, text))) == [(1, "Sales"), (2, "Legal")]


@pytest.mark.parametrize("bad", ["x,a\n", "1\n", "1,a,b\n", "id,department\n1,a\n"])
def test_misfit_records_fail_the_read(spark, tmp_path, bad):
    with pytest.raises(Exception):
        read_departments(spark, tmp_path, "7,ok\n" + bad).collect()


def load_text(wh, tmp_path, obj, name, text):
    return jobs.load_upload(wh, obj, write_text(tmp_path / name, text))


@pytest.mark.parametrize("bad", [",x\n", "x,a\n", "1\n", "1,a,b\n", "id,department\n"])
def test_failed_load_keeps_old_rows(spark, tmp_path, bad):
    wh = Warehouse.fresh(spark)
    first = load_text(wh, tmp_path, "departments", "a.csv", "1,Sales\n2,Legal\n")
    assert first.loaded and first.row_count == 2
    failed = load_text(wh, tmp_path, "departments", "b.csv", "3,Support\n" + bad)
    assert not failed.loaded and failed.error
    assert sorted(rows_of(wh.landing("departments"))) == [(1, "Sales"), (2, "Legal")]


def test_second_upload_replaces_first_and_rerun_is_stable(spark, tmp_path):
    wh = Warehouse.fresh(spark)
    load_text(wh, tmp_path, "jobs", "a.csv", "1,Analyst\n")
    second = load_text(wh, tmp_path, "jobs", "b.csv", "2,Manager\n3,\n")
    assert second.loaded and second.row_count == 2
    again = load_text(wh, tmp_path, "jobs", "b.csv", "2,Manager\n3,\n")
    assert again.row_count == 2
    assert sorted(rows_of(wh.landing("jobs"))) == [(2, "Manager"), (3, None)]


def test_new_table_failing_first_load_is_empty(spark, tmp_path):
    wh = Warehouse.fresh(spark)
    out = load_text(wh, tmp_path, "jobs", "a.csv", "x,Analyst\n")
    assert (out.loaded, out.row_count) == (False, 0)
    assert wh.landing("jobs").schema == landing_schema("jobs")


def seeded(spark, tmp_path):
    wh = Warehouse.fresh(spark)
    for obj, df in golden_tables(spark, tmp_path).items():
        wh.put_landing(obj, df)
    return wh


def test_backup_restore_round_trip(spark, tmp_path):
    wh = seeded(spark, tmp_path)
    day = "2027-01-01"
    backups = {o.table_name: o for o in jobs.backup_all(wh, day)}
    assert {k: (v.snapshot, v.row_count, v.column_count) for k, v in backups.items()} == {
        "departments": ("departments-2027-01-01", 6, 2),
        "jobs": ("jobs-2027-01-01", 3, 2),
        "hired_employees": ("hired_employees-2027-01-01", 18, 5),
    }
    original = {obj: sorted(rows_of(wh.landing(obj)), key=repr) for obj in backups}
    fresh = Warehouse(spark, wh.root + "-restored", wh.landing_db + "_r", wh.report_db + "_r", wh.snapshot_root)
    outcomes = jobs.restore_all(fresh, day)
    assert all(o.error is None for o in outcomes)
    for obj, rows in original.items():
        assert sorted(rows_of(fresh.landing(obj)), key=repr) == rows
        assert fresh.landing(obj).schema == landing_schema(obj)


def test_restore_over_live_table_appends_or_replaces(spark, tmp_path):
    wh = seeded(spark, tmp_path)
    day = "2027-01-02"
    jobs.backup_all(wh, day)
    appended = {o.table_name: (o.rows_before, o.rows_after) for o in jobs.restore_all(wh, day)}
    assert appended == {"departments": (6, 12), "jobs": (3, 6), "hired_employees": (18, 36)}
    # A restore over live tables doubles them; the report de-duplicates its base.
    assert rows_of(reports.hires_per_quarter(wh.landing("hired_employees"), wh.landing("departments"), wh.landing("jobs"))) == EXPECTED_R1
    replaced = {o.table_name: (o.rows_before, o.rows_after) for o in jobs.restore_all(wh, day, "overwrite")}
    assert replaced == {"departments": (12, 6), "jobs": (6, 3), "hired_employees": (36, 18)}
    twice = {o.table_name: o.rows_after for o in jobs.restore_all(wh, day, "overwrite")}
    assert twice == {"departments": 6, "jobs": 3, "hired_employees": 18}


def test_restore_of_missing_day_fails_and_keeps_table(spark, tmp_path):
    wh = seeded(spark, tmp_path)
    outcome = jobs.restore_table(wh, "jobs", "1999-01-01")
    assert outcome.error and outcome.rows_before == outcome.rows_after == 3


def test_same_day_backup_replaces_snapshot(spark, tmp_path):
    root = str(tmp_path / "snaps")
    df1 = spark.createDataFrame([(1, "a")], "id bigint, job string")
    df2 = spark.createDataFrame([(2, "b"), (3, None)], "id bigint, job string")
    avro.write_snapshot(df1, root, "jobs-2027-01-03")
    avro.write_snapshot(df2, root, "jobs-2027-01-03")
    assert sorted(rows_of(avro.read_snapshot(spark, root, "jobs-2027-01-03"))) == [(2, "b"), (3, None)]


def test_empty_snapshot_keeps_schema(spark, tmp_path):
    root = str(tmp_path / "snaps")
    empty = spark.createDataFrame([], landing_schema("departments"))
    avro.write_snapshot(empty, root, "departments-2027-01-04")
    back = avro.read_snapshot(spark, root, "departments-2027-01-04")
    assert back.count() == 0
    assert [(f.name, f.dataType) for f in back.schema.fields] == [
        (f.name, f.dataType) for f in landing_schema("departments").fields
    ]


def test_restore_rejects_null_id(spark, tmp_path):
    wh = seeded(spark, tmp_path)
    bad = spark.createDataFrame([(None, "x")], landing_schema("jobs"))
    avro.write_snapshot(bad, wh.snapshot_root, "jobs-2027-01-05")
    outcome = jobs.restore_table(wh, "jobs", "2027-01-05")
    assert outcome.error and outcome.rows_after == 3


def test_malformed_datetime_loads_as_text_then_reports_fail(spark, tmp_path):
    wh = Warehouse.fresh(spark)
    load_text(wh, tmp_path, "departments", "d.csv", "1,Sales\n")
    load_text(wh, tmp_path, "jobs", "j.csv", "1,Analyst\n")
    out = load_text(wh, tmp_path, "hired_employees", "h.csv", "1,Ana,2021-02-30T00:00:00Z,1,1\n")
    assert out.loaded
    before = wh.location(wh.report_db, "rdz_new_hires_qtr") if wh.exists(wh.report_db, "rdz_new_hires_qtr") else None
    with pytest.raises(Exception):
        jobs.build_reports(wh)
    # A failed build keeps whatever report table was there before.
    after = wh.location(wh.report_db, "rdz_new_hires_qtr") if wh.exists(wh.report_db, "rdz_new_hires_qtr") else None
    assert after == before


def test_hire_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2021-03-14T02:30:00Z",), ("2021-01-01T00:00:00Z",)], "d string")
        got = [r[0] for r in df.select(hire_time("d")).collect()]
        assert got == [dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 1, 1, 0, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_build_reports_stores_clustered_tables(spark, tmp_path):
    wh = seeded(spark, tmp_path)
    out = jobs.build_reports(wh, "rdz")
    assert [(o.report, o.cluster_columns) for o in out] == [
        ("rdz_new_hires_qtr", "department,job"),
        ("rdz_total_hires_above_mean", "department"),
    ]
    assert [o.row_count for o in out] == [4, 3]
    assert jobs.build_reports(wh, "nothing") == []
    assert [o.report for o in jobs.build_reports(wh, None)] == [o.report for o in out]
    stored = wh.table(wh.report_db, "rdz_new_hires_qtr")
    assert sorted(rows_of(stored), key=repr) == sorted(EXPECTED_R1, key=repr)
    # Each data file is sorted by the cluster keys and files hold disjoint ranges.
    location = wh.location(wh.report_db, "rdz_new_hires_qtr").removeprefix("file:")
    ranges = []
    for path in sorted(glob.glob(os.path.join(location, "part-*.parquet"))):
        keys = [(r[0] or "", r[1] or "") for r in spark.read.parquet(path).select("department", "job").collect()]
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2 or hi2 <= lo1


def test_run_timestamp_is_one_second_for_all_rows(spark):
    started = stamp.run_started_at()
    df = spark.createDataFrame([(1, "a", dt.datetime(2000, 1, 1)), (1, "a", dt.datetime(2000, 1, 1))], "id bigint, job string, __exec_ts__ timestamp_ntz")
    out = stamp.add_run_timestamp(df, started)
    assert out.columns == ["id", "job", "__exec_ts__"]
    values = {r[0] for r in out.select("__exec_ts__").collect()}
    assert values == {started} and started.microsecond == 0
    assert started <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def test_header_csv_export_round_trip(spark, tmp_path):
    # Made-up awkward values: commas, quotes, line breaks, padding, empty and NULL.
    rows = [
        (1, 'Ana, "the" first', "2021-01-01T00:00:00Z", 1, None),
        (2, " padded ", None, None, 2),
        (3, "", "", 3, 3),
        (4, None, "x", 4, 4),
        (5, "line\nbreak", "2021-01-01T00:00:00Z", 5, 5),
        (5, "line\nbreak", "2021-01-01T00:00:00Z", 5, 5),
        (6, "José é", "t", 6, 6),
    ]
    df = spark.createDataFrame(rows, landing_schema("hired_employees"))
    path = write_header_csv(df, str(tmp_path / "export"))
    parts = glob.glob(os.path.join(path, "part-*"))
    assert parts
    texts = []
    for part in parts:
        with open(part, encoding="utf-8", newline="") as f:
            text = f.read()
        if text:
            assert text.startswith("id,name,datetime,department_id,job_id\n")
            assert text.count("id,name,datetime,department_id,job_id") == 1
            assert "\r\n" not in text
            texts.append(text)
    joined = "".join(texts)
    assert '2," padded ",,,2\n' in joined
    assert '3,"","",3,3\n' in joined
    assert '4,,x,4,4\n' in joined
    assert '1,"Ana, ""the"" first",2021-01-01T00:00:00Z,1,\n' in joined
    back = read_header_csv(spark, path, landing_schema("hired_employees"))
    assert sorted(rows_of(back), key=repr) == sorted(rows, key=repr)


def test_inferred_scan_picks_input_by_key(spark, tmp_path):
    df = spark.createDataFrame([(1, "2021-01-01T00:00:00Z", "NA")], "id bigint, t string, s string")
    path = write_header_csv(df, str(tmp_path / "inf"))
    got = read_inferred_csv(spark, {"a": path, "b": "/nonexistent"}, input_key="a", single_input=False)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["int", "timestamp", "string"]
    assert read_inferred_csv(spark, path).count() == 1
    with pytest.raises(ValueError):
        read_inferred_csv(spark, {"a": path}, input_key=None, single_input=False)
    with pytest.raises(TypeError):
        read_inferred_csv(spark, path, input_key="a")


def test_datetime_check_flags_bad_text_without_failing(spark):
    rows = [(1, None), (2, ""), (3, "2021-02-30T00:00:00Z"), (4, "2021-01-01T24:00:00Z"), (5, "soon"), (6, "2021-01-01T00:00:00Z"), (7, "2024-02-29T12:00:00Z")]
    df = spark.createDataFrame([(i, "n", d, 1, 1) for i, d in rows], landing_schema("hired_employees"))
    from hrlake.operators import quality

    assert sorted(rows_of(quality.hire_datetime_check(df))) == [
        (1, None, "missing"), (2, "", "malformed"), (3, "2021-02-30T00:00:00Z", "malformed"),
        (4, "2021-01-01T24:00:00Z", "malformed"), (5, "soon", "malformed"),
    ]


def test_backup_of_missing_table_fails_alone(spark, tmp_path):
    wh = Warehouse.fresh(spark)
    jobs.load_upload(wh, "jobs", write_text(tmp_path / "j.csv", "1,Analyst\n"))
    out = {o.table_name: o for o in jobs.backup_all(wh, "2027-01-06")}
    assert out["jobs"].error is None and out["jobs"].row_count == 1
    assert out["departments"].error and out["hired_employees"].error


def test_schema_from_json_and_required_check(spark):
    from hrlake.schemas import fields_from_json, required_check, struct_type

    fields = fields_from_json('[{"name": "id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "job", "type": "STRING", "mode": "NULLABLE"}]')
    assert struct_type(fields) == landing_schema("jobs")
    ok = spark.createDataFrame([(1, "a"), (2, None)], landing_schema("jobs"))
    assert sorted(rows_of(required_check(ok, fields, "jobs"))) == [(1, "a"), (2, None)]
    bad = spark.createDataFrame([(None, "a")], landing_schema("jobs"))
    with pytest.raises(Exception):
        required_check(bad, fields, "jobs").collect()


def test_tolerant_hire_time(spark):
    from hrlake.functions.hire_time import try_hire_time

    df = spark.createDataFrame([("2021-7-5T1:2:3Z",), ("2021-02-30T00:00:00Z",), (None,), ("x",)], "d string")
    assert [r[0] for r in df.select(try_hire_time("d")).collect()] == [dt.datetime(2021, 7, 5, 1, 2, 3), None, None, None]


def test_report_dataset_rule_and_no_tag(spark, tmp_path):
    assert jobs.report_dataset(" rdz ") == "rdz"
    assert jobs.report_dataset(None) == "sdz"
    assert jobs.select_reports("<NA>") == jobs.select_reports(None) == list(jobs.REPORTS)
    wh = seeded(spark, tmp_path)
    assert wh.database("sdz") == wh.landing_db and wh.database("rdz") == wh.report_db
    assert wh.database("other") == "other"


def test_command_line_jobs(spark, tmp_path):
    from hrlake.__main__ import main

    root = str(tmp_path / "cli-warehouse")
    upload = write_text(tmp_path / "jobs.csv", "1,Analyst\n2,Manager\n")
    args = ["--warehouse", root, "--landing-db", "sdz_cli", "--report-db", "rdz_cli"]
    assert main(args + ["load", "--upload", f"jobs={upload}"]) == 0
    assert main(args + ["backup", "--day", "2027-01-07"]) == 1
    assert main(args + ["restore", "--day", "2027-01-07", "--mode", "overwrite"]) == 1
    assert spark.table("sdz_cli.jobs").count() == 2


def test_snapshot_inventory_counts_versions(spark, tmp_path):
    root = str(tmp_path / "inventory")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], landing_schema("jobs"))
    jobs.backup_tables({"jobs": df}, root, "2027-01-08")
    jobs.backup_tables({"jobs": df.limit(1)}, root, "2027-01-08")
    jobs.backup_tables({"jobs": df}, root, "2027-01-09")
    os.makedirs(os.path.join(root, "not-a-snapshot"))
    got = sorted(rows_of(avro.snapshot_inventory(spark, root)))
    assert got == [
        ("jobs-2027-01-08", "jobs", dt.date(2027, 1, 8), 2, 1),
        ("jobs-2027-01-09", "jobs", dt.date(2027, 1, 9), 1, 3),
    ]


def test_command_line_builds_reports(spark, tmp_path, capsys):
    import json

    from hrlake.__main__ import main

    wh = seeded(spark, tmp_path)
    args = ["--warehouse", wh.root, "--landing-db", wh.landing_db, "--report-db", "rdz_cli_reports"]
    assert main(args + ["build-reports", "--tag", "<NA>"]) == 0
    lines = [line for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert [json.loads(line)["report"] for line in lines] == ["rdz_new_hires_qtr", "rdz_total_hires_above_mean"]
    assert spark.table("rdz_cli_reports.rdz_new_hires_qtr").count() == len(EXPECTED_R1)


def test_rows_are_counted_by_version_over_all_its_files(spark):
    rows = spark.range(300).selectExpr("concat('file:/a b/t/v-', id % 3, '/part-', id % 7) AS file").where("file NOT LIKE '%v-2/%'")
    assert avro.rows_by_version(rows, "file") == {"v-0": 100, "v-1": 100}
    assert avro.rows_by_version(rows.limit(0), "file") == {}
