"""Uploads that load once all their announced files are there. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from hrlake.plans.warehouse import Warehouse
from hrlake.runtime import fresh_folder, run_id
from hrlake.streaming.announced_uploads import AnnouncedUploadStream
from hrlake.streaming.upload_stream import UPLOAD_RECORD_SCHEMA, upload_record_stream

ANNOUNCED = [(1, "jobs", "a", 1), (1, "jobs", "b", 1), (1, "jobs", "b", 1), (2, "jobs", "c", 2), (3, "jobs", "d", 1), (4, "jobs", "e", 5)]


def row(upload: int, file: str, number: int, text: str) -> tuple:
    return (upload, "jobs", dt.datetime(2022, 1, upload), file, number, text)


def test_uploads_load_when_complete_and_never_before(spark, tmp_path):
    announced = spark.createDataFrame(ANNOUNCED, "upload_id long, object string, file_name string, records long")
    wh = Warehouse.fresh(spark, report_db=f"rdz_{run_id()}")
    state = fresh_folder(spark, "announced-state")

    def arrive(*rows: tuple) -> dict:
        """One delivery, handled by a newly started stream."""
        spark.createDataFrame(list(rows), UPLOAD_RECORD_SCHEMA).write.mode("append").parquet(str(tmp_path / "zone"))
        stream = AnnouncedUploadStream(wh, state, announced)
        stream.start(upload_record_stream(spark, str(tmp_path / "zone"))).awaitTermination()
        return {r["upload_id"]: tuple(r)[2:] for r in stream.status().collect()}

    got = arrive(row(1, "a", 0, "1,Analyst\n"), row(1, "a", 0, "1,Analyst\n"), row(2, "c", 0, "5,Clerk\n"))
    assert got[1] == (2, 1, "incomplete", False) and not wh.exists(wh.landing_db, "jobs")
    got = arrive(row(2, "c", 1, "6,Cook\n"), row(3, "d", 0, "x,Bad id\n"), row(9, "z", 0, "1,Not announced\n"))
    assert got[2] == (2, 2, "valid", True) and got[3] == (1, 1, "invalid", False)
    assert got[9] == (0, 1, "incomplete", False) and got[4] == (5, 0, "incomplete", False)
    got = arrive(row(1, "b", 0, "2,Baker\n"))  # an older upload, completed late
    assert got[1] == (2, 2, "valid", False)
    assert sorted(map(tuple, wh.landing("jobs").collect())) == [(5, "Clerk"), (6, "Cook")]
