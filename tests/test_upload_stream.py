"""The streaming upload processor on made-up uploads, with a stop and restart.

All records are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from hrlake.operators import reports, uploads
from hrlake.plans import jobs
from hrlake.plans.warehouse import Warehouse
from hrlake.runtime import fresh_folder, run_id
from hrlake.streaming import upload_stream
from hrlake.streaming.upload_stream import UploadStream, upload_record_stream
from tests.helpers import rows_of

SCHEMA = "upload_id bigint, object string, uploaded_at timestamp, file_name string, record_no bigint, record string"
T = [dt.datetime(2021, 1, 4, 8), dt.datetime(2021, 1, 4, 8, 5), dt.datetime(2021, 4, 1, 6), dt.datetime(2021, 7, 1, 6), dt.datetime(2021, 10, 1, 6)]

ARRIVALS = [
    [(11, "departments", T[0], "d1.csv", 1, "\ufeff1,Sales\n"), (11, "departments", T[0], "d1.csv", 2, "2,Legal\n")],
    [(21, "jobs", T[1], "j1.csv", 1, "1,Analyst\r\n"), (21, "jobs", T[1], "j1.csv", 2, "2,\r\n")],
    [(31, "hired_employees", T[2], "h1.csv", 2, "2,Bo,2021-05-01T00:00:00Z,1,2\n")],
    [
        (31, "hired_employees", T[2], "h1.csv", 1, '1,"Ana, A",2021-02-01T00:00:00Z,1,1\n'),
        (31, "hired_employees", T[2], "h1.csv", 1, '1,"Ana, A",2021-02-01T00:00:00Z,1,1\n'),
    ],
    [(32, "hired_employees", T[3], "h2.csv", 1, "1,Ana,2021-02-01T00:00:00Z,1,1\n"), (32, "hired_employees", T[3], "h2.csv", 2, ",bad,,,\n")],
    [
        (33, "hired_employees", T[4], "h3.csv", 1, "1,Ana,2021-02-01T00:00:00Z,1,1\n"),
        (33, "hired_employees", T[4], "h3a.csv", 1, "3,Cy,2021-08-01T00:00:00Z,2,9\n"),
        (33, "hired_employees", T[4], "h3.csv", 2, "4,Di,,1,1\n"),
        (33, "hired_employees", T[4], "h3.csv", 2, "4,Di,,1,1\n"),
    ],
]


def write_arrivals(spark, zone, batches):
    for i, rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{zone}/arrival-{i:04d}")


def all_records(spark):
    return spark.createDataFrame([r for batch in ARRIVALS for r in batch], SCHEMA)


def final_state(proc):
    wh = proc.wh
    return (
        sorted(rows_of(proc.verdicts())),
        sorted(rows_of(wh.landing("hired_employees")), key=repr),
        sorted(rows_of(wh.table(wh.report_db, "rdz_new_hires_qtr")), key=repr),
    )


def test_stream_with_restart_matches_batch(spark):
    zone = fresh_folder(spark, "arrivals")
    state = fresh_folder(spark, "stream-state")
    wh = Warehouse.fresh(spark)
    write_arrivals(spark, zone, list(enumerate(ARRIVALS))[:4])
    first = UploadStream(wh, state)
    first.start(upload_record_stream(spark, zone, max_files_per_trigger=1)).awaitTermination()
    # Stopped before the input ended: upload 31 is not yet known to be complete.
    assert not wh.exists(wh.landing_db, "hired_employees")
    write_arrivals(spark, zone, list(enumerate(ARRIVALS))[4:])
    UploadStream(wh, state).run(upload_record_stream(spark, zone, max_files_per_trigger=1))
    verdicts, landing, report = final_state(UploadStream(wh, state))

    batch_verdicts = sorted(rows_of(uploads.upload_verdicts(all_records(spark))))
    assert verdicts == batch_verdicts
    assert [(v[0], v[4], v[5], v[6]) for v in verdicts] == [
        (11, 2, 0, True), (21, 2, 0, True), (31, 2, 0, True), (32, 2, 1, False), (33, 3, 0, True)
    ]
    assert landing == sorted(
        [(1, "Ana", "2021-02-01T00:00:00Z", 1, 1), (3, "Cy", "2021-08-01T00:00:00Z", 2, 9), (4, "Di", None, 1, 1)],
        key=repr,
    )
    expected = reports.hires_per_quarter(wh.landing("hired_employees"), wh.landing("departments"), wh.landing("jobs"))
    assert report == sorted(rows_of(expected), key=repr)
    assert report == sorted([("Sales", "Analyst", 1, 0, 0, 0), ("Legal", None, 0, 0, 1, 0)], key=repr)


def test_stream_in_one_run_gives_the_same(spark):
    zone = fresh_folder(spark, "arrivals")
    wh = Warehouse.fresh(spark)
    write_arrivals(spark, zone, list(enumerate(ARRIVALS)))
    proc = UploadStream(wh, fresh_folder(spark, "stream-state"))
    proc.run(upload_record_stream(spark, zone, max_files_per_trigger=2))
    verdicts, landing, report = final_state(proc)
    assert verdicts == sorted(rows_of(uploads.upload_verdicts(all_records(spark))))
    assert len(landing) == 3 and len(report) == 2


class Crash(RuntimeError):
    pass


@pytest.mark.parametrize("sum_every", [2, 20])
def test_stream_survives_crashes_inside_a_batch(spark, monkeypatch, sum_every):
    monkeypatch.setattr(upload_stream, "SUM_EVERY", sum_every)
    zone = fresh_folder(spark, "arrivals")
    state = fresh_folder(spark, "stream-state")
    wh = Warehouse.fresh(spark)
    write_arrivals(spark, zone, list(enumerate(ARRIVALS)))

    class CrashBeforeCounts(UploadStream):
        def _add_file_counts(self, batch_counts, batch_id):
            if batch_id == 2:
                raise Crash("stopped after the staging append")
            super()._add_file_counts(batch_counts, batch_id)

    class CrashAfterCounts(UploadStream):
        def refresh(self):
            if self.wh.exists(self.wh.landing_db, "upload_file_counts"):
                last = self.spark.read.parquet(self.count_log).agg({"batch_id": "max"}).collect()[0][0]
                if last == 3 and not self._finishing:
                    raise Crash("stopped after logging the counts")
            super().refresh()

    for cls in (CrashBeforeCounts, CrashAfterCounts):
        query = cls(wh, state).start(upload_record_stream(spark, zone, max_files_per_trigger=1))
        try:
            query.awaitTermination()
        except Exception as exc:
            assert "stopped after" in str(exc)
        else:
            raise AssertionError("the stream did not stop")
    UploadStream(wh, state).run(upload_record_stream(spark, zone, max_files_per_trigger=1))
    verdicts, landing, report = final_state(UploadStream(wh, state))
    assert verdicts == sorted(rows_of(uploads.upload_verdicts(all_records(spark))))
    assert len(landing) == 3
    assert report == sorted([("Sales", "Analyst", 1, 0, 0, 0), ("Legal", None, 0, 0, 1, 0)], key=repr)


def test_late_record_and_a_stop_before_the_report(spark, monkeypatch):
    """A record that comes after its upload was loaded still counts, and a stop leaves no stale report."""
    wh = Warehouse.fresh(spark, report_db=f"rdz_{run_id()}")
    state = fresh_folder(spark, "stream-state")
    late = spark.createDataFrame(ARRIVALS[3], SCHEMA)
    for i, rows in enumerate([ARRIVALS[0] + ARRIVALS[1], ARRIVALS[2], ARRIVALS[5]]):
        UploadStream(wh, state).process_batch(spark.createDataFrame(rows, SCHEMA), i)
    assert [r.id for r in wh.landing("hired_employees").collect()] == [2]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "build_report", stop)
        with pytest.raises(KeyboardInterrupt):
            UploadStream(wh, state).process_batch(late, 3)
    restarted = UploadStream(wh, state)
    restarted.process_batch(late, 3)
    assert {r.upload_id: r.records for r in restarted.verdicts().collect()}[31] == 2
    assert sorted(r.id for r in wh.landing("hired_employees").collect()) == [1, 2]
    # The first job has a name, the second none.
    assert {(r.department, r.job) for r in wh.table(wh.report_db, "rdz_new_hires_qtr").collect()} == {("Sales", "Analyst"), ("Sales", None)}
