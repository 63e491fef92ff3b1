"""Physical plans stay JVM-side and distributed: no Python UDF evaluation, no window or sort that
gathers all rows into one partition, and the ingest filter reaches the Parquet scan."""

from __future__ import annotations

import pytest

from pitflow import jobs
from pitflow.plans import fleet_reports, gold, history_reports, raw_reports
from pitflow.plans import bronze as bronze_plan
from pitflow.sources import storage
from pitflow.sources.tables import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    return jobs.silver_frame(spark, data_dir), jobs.bronze_frame(spark, data_dir), read_raw(spark, data_dir)


PLANS = {
    "truck mart": lambda s, b, r: gold.truck_performance(s),
    "truck metrics": lambda s, b, r: gold.truck_metrics(s),
    "material mart": lambda s, b, r: gold.material_performance(s),
    "finished trip facts": lambda s, b, r: history_reports.finished_trip_facts(s),
    "fleet status per hour": lambda s, b, r: history_reports.hourly_fleet_status_counts(
        s, "2025-03-01 00:00:00", "2025-03-28 23:00:00"),
    "lifecycle check": lambda s, b, r: history_reports.lifecycle_check(s),
    "work sessions": lambda s, b, r: fleet_reports.truck_work_sessions(history_reports.finished_trip_facts(s)),
    "top trucks": lambda s, b, r: fleet_reports.daily_top_trucks(s),
    "median": lambda s, b, r: fleet_reports.cycle_time_median(s),
    "late changes": lambda s, b, r: raw_reports.out_of_order_arrivals(b),
    "rejected rows": lambda s, b, r: raw_reports.raw_rejected_rows(r),
    "tonnage": lambda s, b, r: raw_reports.daily_tonnage_by_pit(r),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_is_distributed_and_jvm_side(inputs, name):
    plan = _plan(PLANS[name](*inputs))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "SinglePartition" not in plan, name


def test_changes_are_shuffled_once_and_not_sorted_before(inputs):
    silver, bronze, _ = inputs
    assert _plan(silver).count("Exchange ") == 1
    after_shuffle, scanned = _plan(bronze).split("Exchange ")
    assert "Sort " in after_shuffle and "Sort " not in scanned


def test_ingest_mark_is_pushed_to_the_scan(spark, data_root):
    raw = read_raw(spark, f"{data_root}/sf0.001")
    plan = _plan(bronze_plan.bronze_changes(storage.past_mark(raw, "2025-03-10 00:00:00")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThan(ingested_at," in scan
    assert "ReadSchema: struct<raw_payload:string,file_name:string,row_number:bigint,ingested_at:timestamp_ntz>" in scan
