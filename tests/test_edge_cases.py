"""Edge cases of the bronze and silver rules on small hand-made rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from pitflow import jobs
from pitflow.plans import bronze as bronze_plan
from pitflow.plans import gold
from pitflow.plans import silver as silver_plan
from pitflow.plans.history_reports import trip_attribute_changes
from pitflow.sources import  storage

from helpers import assert_same_rows, lifecycle, payload, raw_frame, tombstone

D = "2025-03-02 "
F0 = "t/2025/03/02/00/0-00000000000000000000.avro"


def _raw(spark, payloads, ingested="2025-03-02 12:00:00", file=F0):
    return raw_frame(spark, [(p, file, i + 1, ingested) for i, p in enumerate(payloads)])


def test_deletes_tombstones_and_missing_fields_give_no_bronze_row(spark):
    rows = [payload(1, "LOADING", D + "01:00:00"),
            payload(1, "IDLE", D + "01:00:00", D + "01:20:00", deleted="true"),
            tombstone(1),
            payload(2, "LOADING", D + "02:00:00", omit=("__deleted",)),
            payload(None, "LOADING", D + "03:00:00"),
            payload(3, "LOADING", D + "03:00:00", omit=("trip_id",))]
    out = bronze_plan.bronze_changes(_raw(spark, rows)).collect()
    assert [(r.trip_id, r.current_status, r.is_deleted) for r in out] == [(1, "LOADING", False)]


def test_same_change_twice_keeps_later_ingest(spark):
    p = payload(7, "HAULING", D + "04:00:00")
    raw = raw_frame(spark, [(p, F0, 1, "2025-03-02 05:00:00"), (p, "t/b.avro", 3, "2025-03-03 05:00:00"),
                            (p, F0, 1, "2025-03-02 05:00:00")])
    out = bronze_plan.bronze_changes(raw).collect()
    assert len(out) == 1
    assert (out[0].source_file, str(out[0].ingested_at)) == ("t/b.avro", "2025-03-03 05:00:00")
    assert str(out[0].event_timestamp) == "2025-03-02 04:00:01"


def test_unknown_statuses_order_zero_and_timed_at_ingest(spark):
    rows = lifecycle(8, D + "05:00:00", D + "05:30:00") + [payload(8, "PARKED", D + "05:00:00", D + "05:30:00"),
                                                          payload(8, "idle", D + "05:00:00", D + "05:30:00")]
    silver = silver_plan.silver_full(bronze_plan.bronze_changes(_raw(spark, rows)), "2025-03-03 06:00:00")
    got = {r.current_status: r for r in silver.collect()}
    assert got["PARKED"].status_order == 0 and got["idle"].status_order == 0
    assert str(got["PARKED"].valid_from) == "2025-03-02 12:00:00"
    # Unknown statuses sort first, so they are closed by LOADING: durations may be negative.
    assert got["idle"].valid_to is not None and got["idle"].status_duration_minutes < 0
    assert got["IDLE"].is_current
    assert gold.truck_performance(silver).agg(F.sum("total_trips")).first()[0] == 1


def test_null_load_time(spark):
    rows = [payload(10, "IDLE", None, D + "07:00:00")]
    r = silver_plan.silver_full(bronze_plan.bronze_changes(_raw(spark, rows)), "2025-03-03 06:00:00").first()
    assert (r.trip_date, r.cycle_time_minutes, r.shift, r.is_anomalus_cycle_time) == (None, None, "NIGHT", False)


def test_rolling_mean_covers_seven_rows(spark):
    rows = []
    for day in range(8):
        load = f"2025-03-{day + 1:02d} 08:00:00"
        dump = f"2025-03-{day + 1:02d} 08:{10 + day:02d}:00"
        rows += lifecycle(100 + day, load, dump)
    silver = silver_plan.silver_full(bronze_plan.bronze_changes(_raw(spark, rows)), "2025-03-10 06:00:00")
    mart = sorted(gold.truck_performance(silver).collect(), key=lambda r: r.trip_date)
    assert len(mart) == 8
    assert mart[6].rolling_7d_truck_avg_minutes == 13.0    # mean of 10..16
    assert mart[7].rolling_7d_truck_avg_minutes == 14.0    # first row (10) left the frame


def test_late_hauling_restates_history(spark, scratch):
    layers = jobs.Layers(scratch)
    first = lifecycle(13, D + "10:00:00", D + "10:30:00")
    hauling = first.pop(1)
    bronze_plan.load_bronze(spark, _raw(spark, first, ingested="2025-03-02 11:00:00"), layers.bronze)
    silver_plan.load_silver(spark, layers.bronze, layers.silver, "2025-03-03 06:00:00")
    before = {r.current_status: r for r in silver_plan.read_silver(spark, layers.silver).collect()}
    assert str(before["LOADING"].valid_to) == "2025-03-02 10:30:00"
    raw2 = _raw(spark, [hauling], ingested="2025-03-04 11:00:00", file="t/late.avro")
    bronze_plan.load_bronze(spark, raw2, layers.bronze)
    silver_plan.load_silver(spark, layers.bronze, layers.silver, "2025-03-05 06:00:00")
    after = {r.current_status: r for r in silver_plan.read_silver(spark, layers.silver).collect()}
    assert len(after) == 4
    assert str(after["LOADING"].valid_to) == "2025-03-02 10:00:01"
    assert str(after["LOADING"].dbt_timestamp) == "2025-03-03 06:00:00"
    assert str(after["HAULING"].dbt_timestamp) == "2025-03-05 06:00:00"
    assert after["IDLE"].is_current


def test_equal_ingest_time_is_skipped_and_empty_target_loads(spark, scratch):
    layers = jobs.Layers(scratch)
    a = _raw(spark, [payload(14, "LOADING", D + "11:00:00")], ingested="2025-03-02 12:00:00")
    bronze_plan.load_bronze(spark, a, layers.bronze)
    b = _raw(spark, [payload(15, "LOADING", D + "11:00:00")], ingested="2025-03-02 12:00:00", file="t/x.avro")
    bronze_plan.load_bronze(spark, b, layers.bronze)
    assert [r.trip_id for r in bronze_plan.read_bronze(spark, layers.bronze).collect()] == [14]
    empty = f"{scratch}/empty"
    storage.overwrite_table(bronze_plan.with_partition(bronze_plan.bronze_changes(a)).limit(0), empty,
                            [bronze_plan.PARTITION_COL])
    bronze_plan.load_bronze(spark, b, empty)
    assert [r.trip_id for r in bronze_plan.read_bronze(spark, empty).collect()] == [15]


def test_new_column_is_added_with_nulls_on_old_rows(spark, scratch):
    path = f"{scratch}/bronze"
    bronze_plan.load_bronze(spark, _raw(spark, [payload(16, "LOADING", D + "12:00:00")],
                                        ingested="2025-03-02 13:00:00"), path)
    raw2 = _raw(spark, [payload(17, "LOADING", D + "12:00:00", tonnes=210.5)], ingested="2025-03-02 14:00:00")
    bronze_plan.load_bronze(spark, raw2, path, extra_fields=("payload_tonnes",))
    got = {r.trip_id: r.payload_tonnes for r in bronze_plan.read_bronze(spark, path, ("payload_tonnes",)).collect()}
    assert got == {16: None, 17: 210.5}


def test_interrupted_publish_is_finished_before_the_next_mark(spark, scratch, monkeypatch):
    path = f"{scratch}/bronze"
    bronze_plan.load_bronze(spark, _raw(spark, [payload(18, "LOADING", D + "13:00:00")],
                                        ingested="2025-03-02 14:00:00"), path)
    late = _raw(spark, [payload(19, "LOADING", D + "13:00:00")], ingested="2025-03-02 15:00:00")

    def fail(*_args, **_kwargs):
        raise RuntimeError("simulated crash while publishing")

    monkeypatch.setattr(storage, "_publish", fail)
    try:
        bronze_plan.load_bronze(spark, late, path)
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert str(storage.high_water_mark(spark, path)) == "2025-03-02 15:00:00"
    assert sorted(r.trip_id for r in bronze_plan.read_bronze(spark, path).collect()) == [18, 19]


def test_attribute_change_mid_trip_is_reported(spark):
    rows = (lifecycle(20, D + "14:00:00", D + "14:30:00", last="HAULING")
            + [payload(20, "DUMPING", D + "14:00:00", D + "14:30:00", site="LOC-STOCKPILE-B"),
               payload(20, "IDLE", D + "14:00:00", D + "14:30:00", site="loc-stockpile-b ")])
    silver = silver_plan.silver_full(bronze_plan.bronze_changes(_raw(spark, rows)), "2025-03-03 06:00:00")
    got = [(r.trip_id, r.attribute, r.distinct_values, r.min_value, r.max_value)
           for r in trip_attribute_changes(silver).collect()]
    assert got == [(20, "dump_location", 2, "LOC-CRUSHER-01", "LOC-STOCKPILE-B")]


def test_recorded_mark_follows_every_merge(spark, scratch):
    path = f"{scratch}/bronze"
    for hour, trip in ((1, 21), (2, 22), (3, 23)):
        raw = _raw(spark, [payload(trip, "LOADING", D + "00:30:00")], ingested=f"2025-03-03 0{hour}:00:00")
        bronze_plan.load_bronze(spark, raw, path)
        mark = storage.high_water_mark(spark, path)
        scanned = storage.read_layer(spark, path).agg(F.max("ingested_at")).first()[0]
        assert mark == scanned
    assert str(storage.high_water_mark(spark, path)) == "2025-03-03 03:00:00"


def test_a_load_writes_only_the_dates_its_trips_were_under_way_on(spark, scratch):
    layers = jobs.Layers(scratch)
    trips = [lifecycle(n, f"2025-03-0{n} 01:00:00", f"2025-03-0{n} 02:00:00") for n in (1, 2, 3)]
    first = [(p, "t/a.avro", i, "2025-03-03 10:00:00") for i, p in enumerate(trips[0] + trips[1][:2] + trips[2])]
    second = [(p, "t/b.avro", i, "2025-03-04 10:00:00") for i, p in enumerate(trips[1][2:])]

    def files() -> dict[str, set[str]]:
        return {day: {f for f in os.listdir(f"{layers.silver}/{day}") if f.endswith(".parquet")} for day in os.listdir(layers.silver) if "=" in day}

    found = []
    for rows in (first, first + second):
        bronze_plan.load_bronze(spark, raw_frame(spark, rows), layers.bronze)
        silver_plan.load_silver(spark, layers.bronze, layers.silver, "2025-03-05 06:00:00")
        found.append(files())
    assert {day for day in found[1] if found[0][day] == found[1][day]} == {"valid_date=2025-03-01", "valid_date=2025-03-03"}
    want = silver_plan.silver_full(bronze_plan.bronze_changes(raw_frame(spark, first + second)), "2025-03-05 06:00:00")
    assert_same_rows(silver_plan.read_silver(spark, layers.silver).collect(), want.collect(), "silver")


def test_sorts_get_more_tasks_as_tables_grow(spark):
    small, large = (storage.sorting_tasks(spark.range(rows)) for rows in (10**8, 10**9))
    assert 9 * small <= large <= 10 * small
    assert storage.sorting_tasks(spark.range(10)) == spark.sparkContext.defaultParallelism


def test_rows_kept_by_the_caller_are_not_kept_again_by_a_merge(spark, scratch, monkeypatch):
    path, held = f"{scratch}/trips", []
    storage.merge_upsert(spark, spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], "id long, part int, v string"), path, ["id"], "part")
    put = storage.replace_partitions
    monkeypatch.setattr(storage, "replace_partitions", lambda *a, **k: (held.append(spark.sparkContext._jsc.getPersistentRDDs().size()), put(*a, **k)))
    rows = spark.createDataFrame([(2, 0, "c"), (3, 1, None)], "id long, part int, v string").persist()
    rows.count()
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    storage.merge_upsert(spark, rows, path, ["id"], "part")
    assert held == [before] and rows.storageLevel.useMemory
    rows.unpersist()
    assert {tuple(r) for r in storage.read_layer(spark, path).select("id", "v").collect()} == {(1, "a"), (2, "c"), (3, None)}
