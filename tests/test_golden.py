"""Five hand-worked trips through bronze, silver and both marts (times on 2024-01-01)."""

from __future__ import annotations

import pytest

from pitflow.plans import bronze as bronze_plan
from pitflow.plans import gold
from pitflow.plans import silver as silver_plan

from helpers import lifecycle, raw_frame

D = "2024-01-01 "


@pytest.fixture(scope="module")
def layers(spark):
    trips = [
        lifecycle(1, D + "06:00:59", D + "06:30:00"),
        lifecycle(2, D + "07:00:00", D + "09:01:00", truck="  trk-cat-797-01 "),
        lifecycle(3, D + "17:59:59", D + "19:59:00", truck="TRK-CAT-797-02", operator="OP-4417",
                  pit="LOC-PIT-BRAVO", site="LOC-STOCKPILE-A", material="WASTE"),
        lifecycle(4, D + "18:00:00", D + "18:00:20", truck="TRK-CAT-797-02", operator="OP-4417",
                  pit="LOC-PIT-BRAVO", site="LOC-TIP-09"),
        lifecycle(5, D + "23:50:00", None, last="HAULING"),
    ]
    rows, n = [], 0
    for t in trips:
        for p in t:
            n += 1
            rows.append((p, "t/2024/01/01/00/0-00000000000000000000.avro", n, "2024-01-02 00:00:00"))
    raw = raw_frame(spark, rows)
    bronze = bronze_plan.bronze_changes(raw)
    silver = silver_plan.silver_full(bronze, "2024-01-02 06:00:00").cache()
    return bronze, silver


def test_row_counts(layers):
    bronze, silver = layers
    assert bronze.count() == 18
    assert silver.count() == 18


def test_silver_trip_one(layers):
    _, silver = layers
    got = {r.current_status: r for r in silver.filter("trip_id = 1").collect()}
    expect = {
        "LOADING": ("8b5e82fa2e881bc422b0b1a0201e16d0", "06:00:59", "06:01:00", False, 1, None),
        "HAULING": ("91b73e897b91b1cea14a708e3421929d", "06:01:00", "06:30:00", False, 29, None),
        "DUMPING": ("2580498e317ad9eab05f8f0f9b14ba2c", "06:30:00", "06:30:01", False, 0, None),
        "IDLE": ("bf0e067e18087c98ec8b5eeee7eec60f", "06:30:01", None, True, None, 30),
    }
    for status, (key, start, end, current, duration, cycle) in expect.items():
        r = got[status]
        assert r.surrogate_key == key
        assert r.valid_from.strftime("%H:%M:%S") == start
        assert (r.valid_to.strftime("%H:%M:%S") if r.valid_to else None) == end
        assert r.is_current is current
        assert r.status_duration_minutes == duration
        assert r.cycle_time_minutes == cycle


def test_truck_mart(layers):
    _, silver = layers
    rows = {(r.truck_id, r.shift, r.material_type): r for r in gold.truck_performance(silver).collect()}
    assert len(rows) == 3
    a = rows[("TRK-CAT-797-01", "DAY", "ORE")]
    assert (a.total_trips, a.ore_trips, a.waste_trips, a.crusher_trips, a.stockpile_trips) == (2, 2, 0, 2, 0)
    assert (a.avg_cycle_time_minutes, a.min_cycle_time_minutes, a.max_cycle_time_minutes) == (75.5, 30, 121)
    assert (a.stddev_cycle_time_minutes, a.trips_per_hour, a.total_cycle_time_minutes) == (64.35, 0.67, 151)
    assert (a.total_anomalus_cycle_time, a.daily_truck_rank, a.rolling_7d_truck_avg_minutes) == (1, 1, 75.5)
    b = rows[("TRK-CAT-797-02", "DAY", "WASTE")]
    assert (b.total_trips, b.waste_trips, b.stockpile_trips, b.avg_cycle_time_minutes) == (1, 1, 1, 120.0)
    assert (b.stddev_cycle_time_minutes, b.trips_per_hour, b.total_anomalus_cycle_time) == (None, 0.5, 0)
    assert (b.daily_truck_rank, b.rolling_7d_truck_avg_minutes) == (2, 120.0)
    c = rows[("TRK-CAT-797-02", "NIGHT", "ORE")]
    assert (c.total_trips, c.crusher_trips, c.stockpile_trips, c.avg_cycle_time_minutes) == (1, 0, 0, 0.0)
    assert (c.trips_per_hour, c.daily_truck_rank, c.rolling_7d_truck_avg_minutes) == (None, 2, 60.0)


def test_material_mart(layers):
    _, silver = layers
    rows = {(r.pit_location, r.dump_type, r.material_type): r for r in gold.material_performance(silver).collect()}
    assert len(rows) == 3
    got = {k: (r.total_trips, r.unique_trucks, r.unique_operators, r.avg_cycle_time_minutes,
               r.total_haulage_minutes, r.day_shift_trips, r.night_shift_trips, r.pct_of_daily_trips)
           for k, r in rows.items()}
    assert got[("LOC-PIT-ALPHA", "CRUSHER", "ORE")] == (2, 1, 1, 75.5, 151, 2, 0, 50.0)
    assert got[("LOC-PIT-BRAVO", "STOCKPILE", "WASTE")] == (1, 1, 1, 120.0, 120, 1, 0, 25.0)
    assert got[("LOC-PIT-BRAVO", "UNKNOWN", "ORE")] == (1, 1, 1, 0.0, 0, 0, 1, 25.0)
