"""Queries without an exact SQL statement: approximate aggregates checked against exact
counts, and hand-worked cases of sessions, windows, stored tables and whole-warehouse runs."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitflow import jobs, schemas
from pitflow.plans import bronze as bronze_plan
from pitflow.plans import fleet_reports, gold, raw_reports
from pitflow.plans import silver as silver_plan
from pitflow.sources import storage
from pitflow.sources.tables import read_raw

from helpers import payload, raw_frame


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return jobs.silver_frame(spark, data_dir).cache()


def test_approx_distinct_within_five_percent(silver):
    approx = {r.trip_date: r for r in fleet_reports.approx_daily_distinct_counts(silver).collect()}
    exact = gold.completed_trips(silver).groupBy("trip_date").agg(
        F.count_distinct("trip_id").alias("trips"), F.count_distinct("truck_id").alias("trucks"),
        F.count_distinct("operator_id").alias("operators")).collect()
    assert len(approx) == len(exact)
    for e in exact:
        a = approx[e.trip_date]
        for col in ("trips", "trucks", "operators"):
            assert abs(a[col] - e[col]) <= 0.05 * e[col]


def test_percentiles_have_valid_ranks(silver):
    values = defaultdict(list)
    for r in gold.completed_trips(silver).filter("cycle_time_minutes IS NOT NULL").select(
            "truck_id", "cycle_time_minutes").collect():
        values[r.truck_id].append(r.cycle_time_minutes)
    out = fleet_reports.cycle_time_percentiles_approx(silver).collect()
    assert len(out) == len(values)
    for r in out:
        xs = sorted(values[r.truck_id])
        n = len(xs)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_frequent_trucks_are_the_exact_heavy_hitters(spark, data_dir):
    raw = read_raw(spark, data_dir)
    got = {r.truck_id: r.est_records for r in jobs.frequent_trucks_approx(spark, data_dir).collect()}
    counts = Counter()
    total = 0
    for r in raw_reports.valued_records(raw).select(F.col("p.value.equipment_id").alias("e")).collect():
        total += 1
        counts[r.e.strip(" ").upper() if r.e is not None else None] += 1
    heavy = {t for t, c in counts.items() if t is not None and c >= 0.05 * total}
    assert heavy <= set(got)
    for t, est in got.items():
        assert counts[t] >= 0.045 * total and abs(est - counts[t]) <= 0.001 * total


def test_daily_runs_equal_a_full_rebuild(spark, data_root, scratch):
    raw = read_raw(spark, f"{data_root}/sf0.001")
    early = F.col("ingested_at") < F.lit("2025-03-10").cast("timestamp_ntz")
    jobs.continue_warehouse(spark, scratch, raw.filter(~early), "2025-03-29 06:00:00")
    layers = jobs.continue_warehouse(spark, scratch, raw, "2025-03-29 06:00:00")  # late files, and many loaded before
    want = gold.material_performance(silver_plan.silver_full(bronze_plan.bronze_changes(raw), "2025-03-29 06:00:00"))
    rows = sorted(map(str, storage.read_layer(spark, layers.material_mart).collect()))
    assert rows == sorted(map(str, want.collect()))
    assert storage.read_layer(spark, layers.raw).count() == raw.count()
    jobs.continue_warehouse(spark, scratch, raw, "2025-03-30 06:00:00")
    assert storage.last_load(spark, layers.raw) == 2
    assert rows == sorted(map(str, storage.read_layer(spark, layers.material_mart).collect()))


def test_interrupted_first_write_is_finished(spark, scratch, monkeypatch):
    raw = raw_frame(spark, [(payload(i, "LOADING", f"2025-03-0{i} 01:00:00"), "t/a.avro", i, "2025-03-09 02:00:00") for i in (1, 2, 3)])
    path, publish = f"{scratch}/bronze", storage._publish

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(storage, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        bronze_plan.load_bronze(spark, raw, path)
    monkeypatch.setattr(storage, "_publish", publish)
    assert str(storage.high_water_mark(spark, path)) == "2025-03-09 02:00:00"
    assert bronze_plan.read_bronze(spark, path).count() == 3


def test_sessions_and_windows_by_hand(spark):
    at = lambda text: datetime.fromisoformat(f"2025-03-{text}:00")
    trips = [("A", 1, at("01 08:00"), at("01 12:00")), ("A", 2, at("01 09:00"), at("01 09:30")), ("A", 3, at("01 12:20"), at("02 00:10")),
             ("A", 4, at("02 00:30"), at("02 01:00")), ("A", 5, at("02 01:31"), at("02 02:00")), ("A", 6, at("03 01:00"), None)]
    facts = spark.createDataFrame(trips, "truck_id string, trip_id bigint, load_timestamp timestamp_ntz, dump_timestamp timestamp_ntz")
    got = sorted(tuple(r) for r in fleet_reports.truck_work_sessions(facts).collect())
    assert got == [("A", at("01 08:00"), at("02 01:00"), 4), ("A", at("02 01:31"), at("02 02:00"), 1)]

    used = sorted(tuple(r) for r in fleet_reports.truck_daily_utilisation(facts).collect())
    assert used == [("A", at("01 00:00").date(), 3, 14_400 + 42_000, 65.28), ("A", at("02 00:00").date(), 3, 600 + 1800 + 1740, 4.79)]

    days = [(1, 1), (1, 2), (2, 2), (1, 9), (3, 9), (4, 8)]
    silver = spark.createDataFrame([("A", t, "IDLE", at(f"{d:02d} 00:00").date()) for t, d in days], "truck_id string, trip_id bigint, current_status string, trip_date date")
    got = sorted((r.trip_date.day, r.finished_trips, r.trips_7d) for r in fleet_reports.truck_trips_7day_window(silver).collect())
    assert got == [(1, 1, 1), (2, 2, 2), (8, 1, 3), (9, 2, 3)]


def test_far_off_dump_time_keeps_the_mart(spark):
    rows = [(payload(i, "IDLE", "2025-03-02 01:00:00", dump), "t/a.avro", i, "2025-03-02 04:00:00") for i, dump in ((1, "2025-03-02 02:00:00"), (2, "9999-12-31 00:00:00"))]
    mart = gold.truck_performance(silver_plan.silver_full(bronze_plan.bronze_changes(raw_frame(spark, rows)), "2025-03-29 06:00:00"))
    assert mart.first().total_trips == 2 and mart.first().stddev_cycle_time_minutes > 1e9


def test_warehouse_refresh_reports_layer_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = {r.table_name: r for r in jobs.warehouse_refresh(spark, data_dir).collect()}
    bronze = bronze_plan.bronze_changes(read_raw(spark, data_dir))
    silver = silver_plan.silver_full(bronze, "2025-03-29 06:00:00")
    assert rows["bronze_haulage_trips"].row_count == bronze.count()
    assert rows["silver_haulage_trips"].row_count == silver.count()
    assert rows["gold_truck_performance"].row_count == gold.truck_performance(silver).count()
    assert rows["gold_material_performance"].row_count == gold.material_performance(silver).count()


def test_replayed_bronze_run_changes_nothing(spark, scratch):
    raw = raw_frame(spark, [(payload(1, "LOADING", "2025-03-02 01:00:00"), "t/a.avro", 1, "2025-03-02 02:00:00"),
                            (payload(1, "HAULING", "2025-03-02 01:00:00"), "t/a.avro", 2, "2025-03-02 02:00:00")])
    path = f"{scratch}/bronze"
    bronze_plan.write_bronze(spark, bronze_plan.bronze_changes(raw), path)
    first = bronze_plan.read_bronze(spark, path).collect()
    bronze_plan.write_bronze(spark, bronze_plan.bronze_changes(raw), path)
    assert sorted(map(tuple, first)) == sorted(map(tuple, bronze_plan.read_bronze(spark, path).collect()))


def _change(trip, offset, op, status, ts_ms):
    image = (trip, "TRK-1", "OP-1", "PIT", "SITE", None, None, "ORE", status, None)
    return ("t", 0, offset, (trip,), (image if op == "d" else None, None if op == "d" else image, op, ts_ms), datetime(2025, 3, 23))


def test_inputs_without_finished_trips_or_rows(spark, scratch):
    spark.createDataFrame([_change(1, 5, "c", "LOADING", 500)], schemas.TOPIC_RECORD).write.parquet(f"{scratch}/haulage_trip_changes.parquet")
    spark.createDataFrame([], schemas.RAW_TABLE).write.parquet(f"{scratch}/raw_haulage_trips.parquet")
    assert tuple(jobs.running_trip_counts(spark, scratch).first()) == (0, 0, 0)
    assert jobs.sliding_idle_throughput_stream(spark, scratch).count() == 0
    for job in (jobs.bronze_full_refresh, jobs.silver_full_refresh, jobs.silver_incremental_restate, jobs.gold_truck_performance):
        assert job(spark, scratch).count() == 0


def test_landing_manifest_counts_files(spark, scratch):
    records = [_change(1, o, "u", "HAULING", o) for o in (3, 99, 100, 101)]
    spark.createDataFrame(records, schemas.TOPIC_RECORD).write.parquet(f"{scratch}/haulage_trip_changes.parquet")
    got = sorted((r.records, r.first_offset, r.last_offset) for r in jobs.landing_file_manifest(spark, scratch).collect())
    assert got == [(2, 3, 99), (2, 100, 101)]
