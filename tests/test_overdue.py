"""Alerts of overdue trips: the same whatever the batches, raised as soon as the stream reaches the due time."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from pitflow import schemas
from pitflow.plans.sql_statements import INPUT_SQL
from pitflow.sources import storage
from pitflow.sources.tables import read_topic
from pitflow.streaming import overdue

from helpers import assert_same_rows, us

FIELDS = len(schemas.ROW_FIELDS)


def _record(trip, offset, op, at, status="LOADING", load=None, dump=None):
    """A made-up change committed at ``at`` on 2 March."""
    day = lambda time: us(f"2025-03-02 {time}") if time else None
    image = (trip, f"truck {trip}", None, None, None, day(load), day(dump), None, status, None)
    assert len(image) == FIELDS
    return ("t", 0, offset, (trip,), (image if op == "d" else None, None if op == "d" else image, op, day(at) // 1000), None)


@pytest.mark.parametrize("order", ["asc", "desc"])
def test_alerts_do_not_depend_on_batches(spark, data_root, scratch, order):
    records = read_topic(spark, f"{data_root}/odd")
    inbox = f"{scratch}/inbox"
    records.repartitionByRange(3, getattr(F.col("offset"), order)()).write.parquet(inbox)
    overdue.overdue_trip_stream(spark, inbox, f"{scratch}/alerts", f"{scratch}/ck", max_files_per_trigger=1)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW haulage_trip_changes AS SELECT * FROM '{data_root}/odd/haulage_trip_changes.parquet'")
    want = con.sql(INPUT_SQL["overdue_trip_alerts"]).fetchall()
    assert want
    assert_same_rows(overdue.alerts(spark, f"{scratch}/alerts").collect(), want, order)


def test_alerts_come_while_the_stream_runs_and_survive_a_crash(spark, scratch, monkeypatch):
    folder, inbox = f"{scratch}/alerts", f"{scratch}/inbox"

    def arrive(*records):
        spark.createDataFrame(list(records), schemas.TOPIC_RECORD).coalesce(1).write.mode("append").parquet(inbox)

    def run():
        overdue.overdue_trip_stream(spark, inbox, folder, f"{scratch}/ck")
        return sorted((r.trip_id, r.last_status) for r in overdue.alerts(spark, folder).collect())

    arrive(_record(1, 1, "c", "08:00", load="08:00"), _record(2, 2, "c", "08:01", load="08:01"), _record(3, 3, "c", "08:30", load="08:30"),
           _record(4, 4, "c", "08:00"))
    assert run() == []
    # Another trip's change moves the clock to the minute at which trip 1 falls due; the alerts' write fails at first.
    arrive(_record(5, 5, "c", "10:00", load="10:00"))
    with monkeypatch.context() as broken:
        broken.setattr(storage, "write_progress", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            run()
    assert run() == [(1, "LOADING")]
    # A dump after the due time leaves trip 1's alert; trip 2 falls due; trip 3 was deleted in time.
    arrive(_record(1, 6, "u", "10:05", "DUMPING", "08:00", "10:05"), _record(3, 7, "d", "10:02"), _record(5, 8, "u", "10:40", "HAULING", "10:00"))
    assert run() == [(1, "LOADING"), (2, "LOADING")]
    # Late deliveries: trip 1 was hauling by then, and trip 2 had dumped in time.
    arrive(_record(1, 9, "u", "09:00", "HAULING", "08:00"), _record(2, 10, "u", "09:50", "DUMPING", "08:01", "09:50"))
    assert run() == [(1, "HAULING")]
