"""Taking faulty loads and deleted trips back out of a stored warehouse, and comparing it with the source."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitflow import jobs, schemas
from pitflow.plans import bronze as bronze_plan
from pitflow.plans import corrections, gold
from pitflow.plans import silver as silver_plan
from pitflow.sources import storage
from pitflow.sources.tables import read_raw

from helpers import assert_same_rows, lifecycle, payload, raw_frame

NO_STAMP = [c for c in schemas.SILVER_COLUMNS if c != "dbt_timestamp"]
RUN = "2025-03-29 06:00:00"


def silver_of(raw):
    return silver_plan.silver_full(bronze_plan.bronze_changes(raw), RUN)


def stored_silver(spark, layers):
    return silver_plan.read_silver(spark, layers.silver).select(NO_STAMP).collect()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_withdrawal_equals_a_warehouse_without_the_loads(spark, data_root, scratch, dataset):
    raw = read_raw(spark, f"{data_root}/{dataset}")
    jobs.continue_warehouse(spark, scratch, raw, RUN)
    layers = jobs.withdraw_loads(spark, scratch, "2025-03-10", RUN)
    left = raw.filter(~corrections.loaded_on("2025-03-10"))
    silver = silver_of(left)
    assert left.count() < raw.count()
    assert_same_rows(stored_silver(spark, layers), silver.select(NO_STAMP).collect(), "silver")
    assert_same_rows(bronze_plan.read_bronze(spark, layers.bronze).collect(), bronze_plan.bronze_changes(left).collect(), "bronze")
    assert_same_rows(storage.read_layer(spark, layers.truck_mart).collect(), gold.truck_performance(silver).collect(), "truck mart")
    assert storage.read_layer(spark, layers.withdrawn).count() == raw.count() - left.count()


def test_replaced_rows_return_and_repeats_change_nothing(spark, scratch):
    # Made-up loads: the one of 2 March repeats trip 1 with a wrong truck and brings trip 2, which nothing else has.
    first = [(p, "t/a.avro", i, "2025-03-01 10:00:00") for i, p in enumerate(lifecycle(1, "2025-03-01 01:00:00", "2025-03-01 02:00:00"))]
    faulty = [(p, "t/b.avro", i, "2025-03-02 10:00:00") for i, p in enumerate(lifecycle(1, "2025-03-01 01:00:00", "2025-03-01 02:00:00", truck="WRONG")
                                                                                + lifecycle(2, "2025-03-02 01:00:00", "2025-03-02 02:00:00"))]
    raw = raw_frame(spark, first + faulty)
    jobs.continue_warehouse(spark, scratch, raw, RUN)
    for _ in range(2):
        layers = jobs.withdraw_loads(spark, scratch, "2025-03-02", RUN)
        silver = silver_plan.read_silver(spark, layers.silver)
        assert {(r.trip_id, r.truck_id) for r in silver.collect()} == {(1, "TRK-CAT-797-01")} and silver.count() == 4
        assert storage.read_layer(spark, layers.withdrawn).count() == 8
    jobs.continue_warehouse(spark, scratch, raw, RUN)  # withdrawn files don't come back
    assert silver_plan.read_silver(spark, layers.silver).count() == 4
    jobs.withdraw_loads(spark, scratch, "2025-03-01", RUN)
    assert silver_plan.read_silver(spark, layers.silver).count() == storage.read_layer(spark, layers.truck_mart).count() == 0


@pytest.mark.parametrize("stop_at", [1, 2, 3])  # while the raw table, bronze or silver is put in place
def test_interrupted_withdrawal_can_be_repeated(spark, scratch, monkeypatch, stop_at):
    rows = [(p, f"t/{day}.avro", i, f"2025-03-0{day} 10:00:00") for day in (1, 2) for i, p in enumerate(lifecycle(day, "2025-03-01 01:00:00", "2025-03-01 02:00:00"))]
    jobs.continue_warehouse(spark, scratch, raw_frame(spark, rows), RUN)
    publish, calls = storage._publish, []

    def stop(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        return publish(*args)

    monkeypatch.setattr(storage, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        jobs.withdraw_loads(spark, scratch, "2025-03-02", RUN)
    monkeypatch.setattr(storage, "_publish", publish)
    layers = jobs.withdraw_loads(spark, scratch, "2025-03-02", RUN)
    assert {r.trip_id for r in silver_plan.read_silver(spark, layers.silver).collect()} == {1}
    assert {r.trip_id for r in bronze_plan.read_bronze(spark, layers.bronze).collect()} == {1}
    assert storage.read_layer(spark, layers.raw).count() == storage.read_layer(spark, layers.withdrawn).count() == 4
    assert not any(storage.finish_pending(spark, p) for p in (layers.raw, layers.bronze, layers.silver))


def test_deleted_trips_leave_the_warehouse_for_good(spark, data_root, scratch):
    raw = read_raw(spark, f"{data_root}/sf0.001")
    # A made-up change that arrives after its trip's delete.
    deleted = {r[0] for r in bronze_plan.parse_raw(raw).filter("p.value.__deleted = 'true'").select("p.value.trip_id").collect()}
    late = raw_frame(spark, [(payload(min(deleted), "IDLE", "2025-03-02 01:00:00", "2025-03-02 02:00:00"), "t/late.avro", 1, "2025-03-27 10:00:00")])
    early = F.col("ingested_at") <= F.lit("2025-03-20").cast("timestamp_ntz")
    for part in (raw.filter(early), raw.filter(~early), late, late):
        layers = jobs.load_and_drop_deleted(spark, scratch, part, RUN)
    want = silver_of(raw.union(late)).filter(~F.col("trip_id").isin(deleted))
    assert_same_rows(stored_silver(spark, layers), want.select(NO_STAMP).collect(), "silver")
    assert_same_rows(storage.read_layer(spark, layers.truck_mart).collect(), gold.truck_performance(want).collect(), "truck mart")


def test_a_load_with_deletes_writes_silver_once(spark, scratch, monkeypatch):
    # Made-up loads: the first deletes one of its own trips, the second a stored one.
    def load(day, trips, deleted):
        rows = [p for t in trips for p in lifecycle(t, f"2025-03-0{day} 01:00:00", f"2025-03-0{day} 02:00:00")] + [payload(deleted, "IDLE", deleted="true")]
        return raw_frame(spark, [(p, f"t/{day}.avro", i, f"2025-03-0{day} 10:00:00") for i, p in enumerate(rows)])

    written, replace = [], storage.replace_partitions
    monkeypatch.setattr(storage, "replace_partitions", lambda spark, rows, path, *args, **kw: (written.append(path), replace(spark, rows, path, *args, **kw)))
    for runs, (part, left) in enumerate([(load(1, [1, 2, 3], 3), {1, 2}), (load(2, [4, 5], 1), {2, 4, 5})], 1):
        layers = jobs.load_and_drop_deleted(spark, scratch, part, RUN)
        assert {r.trip_id for r in silver_plan.read_silver(spark, layers.silver).collect()} == left
        assert written.count(layers.silver) == runs
