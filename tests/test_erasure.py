"""Erasing employees from every stored copy. All people and hire times are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from hrlake.plans import erasure
from hrlake.plans.warehouse import Warehouse
from hrlake.sources import avro
from hrlake.streaming.upload_stream import UPLOAD_RECORD_SCHEMA

ANA, ANA_AGAIN, ANA_UNDATED = "1,Ana,2018-02-01T00:00:00Z,1,1\n", "1,Ana,2019-02-01T00:00:00Z,1,1\n", "1,Ana,,1,1\n"
BO, BO_AGAIN = "2,Bo,2018-05-01T00:00:00Z,1,1\n", "2,Bo,2021-05-01T00:00:00Z,1,1\n"
CY = "3,Cy,,2,\n"  # never dated, so never past the retention date
UPLOADS = [  # upload, day and hour of arrival, records
    (31, (1, 23), [ANA, BO, CY]),
    (32, (2, 6), [ANA_AGAIN, ANA_UNDATED, BO]),
    (33, (2, 7), [ANA_UNDATED, BO_AGAIN, CY, CY]),  # replaces the snapshot of that day
    (34, (3, 6), ["no fields\n"]),  # doesn't load
    (35, (4, 6), [BO_AGAIN, CY]),
]
DAY_1, DAY_2, DAY_4 = (f"hired_employees-2022-01-0{day}" for day in (1, 2, 4))


@pytest.fixture(scope="module")
def records(spark):
    rows = [(u, "hired_employees", dt.datetime(2022, 1, day, hour), f"f{u}.csv", n, text) for u, (day, hour), texts in UPLOADS for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, UPLOAD_RECORD_SCHEMA)


@pytest.fixture
def loaded(spark, records):
    wh = Warehouse.fresh(spark)
    erasure.load_with_backups(wh, records)
    return wh


def erased(wh, records):
    return {r.copy: (r.rows_before, r.rows_after) for r in erasure.erase_employees(wh, erasure.employees_hired_before(records)).collect()}


def everything_stored(wh):
    """Sorted ids of each complete version, by copy."""
    return {
        name: [sorted(r.id for r in erasure._read(wh, name, [path]).collect()) for path in paths]
        for name, paths in erasure._stored(wh).items()
    }


CLEAN = {
    "hired_employees": [[], [2, 3], [2], [2, 3, 3], [2, 3]],  # the first version is the empty table
    DAY_1: [[2, 3]],
    DAY_2: [[2], [2, 3, 3]],
    DAY_4: [[2, 3]],
}


def test_only_employees_past_the_date_in_all_uploads_are_erased(records):
    assert [r.id for r in erasure.employees_hired_before(records).collect()] == [1]


def test_known_loadable_uploads_are_not_checked_again(spark, records, monkeypatch):
    loaded = erasure.load_with_backups(Warehouse.fresh(spark), records)
    assert loaded == [31, 32, 33, 35]
    monkeypatch.setattr(erasure, "delivered_uploads", None)
    assert [r.id for r in erasure.employees_hired_before(records, loadable=loaded).collect()] == [1]
    assert erasure.employees_hired_before(records, loadable=[]).count() == 0


def test_no_stored_copy_keeps_an_erased_employee(loaded, records):
    assert erased(loaded, records) == {"hired_employees": (2, 2), DAY_1: (3, 2), DAY_2: (4, 3), DAY_4: (2, 2)}
    assert everything_stored(loaded) == CLEAN
    assert erased(loaded, records) == {"hired_employees": (2, 2), DAY_1: (2, 2), DAY_2: (3, 3), DAY_4: (2, 2)}
    assert everything_stored(loaded) == CLEAN


def test_live_table_reads_its_clean_copy(loaded, records):
    loaded.put_landing("hired_employees", avro.read_snapshot(loaded.spark, loaded.snapshot_root, DAY_1))
    assert erased(loaded, records)["hired_employees"] == (3, 2)
    rows = sorted(map(tuple, loaded.landing("hired_employees").collect()))
    assert rows == [(2, "Bo", "2018-05-01T00:00:00Z", 1, 1), (3, "Cy", None, 2, None)]


@pytest.mark.parametrize("stop_at", [1, 3])
def test_a_rerun_completes_a_stopped_erasure(loaded, records, monkeypatch, stop_at):
    remove, calls = avro.remove_folder, []

    def stopping(spark, path):
        calls.append(path)
        if len(calls) == stop_at:
            raise OSError("stopped")
        remove(spark, path)

    monkeypatch.setattr(avro, "remove_folder", stopping)
    with pytest.raises(OSError, match="stopped"):
        erased(loaded, records)
    monkeypatch.undo()
    erased(loaded, records)
    assert everything_stored(loaded) == CLEAN


def test_copies_of_another_process_are_named_and_left(loaded, records):
    other = Warehouse(loaded.spark, loaded.root, loaded.landing_db, loaded.report_db)
    with pytest.raises(RuntimeError, match="still hold erased employees") as failure:
        erased(other, records)
    assert DAY_1 in str(failure.value)
    assert [r.id for r in avro.read_snapshot(other.spark, other.snapshot_root, DAY_1).orderBy("id").collect()] == [2, 3]
