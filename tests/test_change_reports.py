"""Reports on what changed since: published figures, payload types, and layers read by name."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pitflow.plans import raw_reports
from pitflow.sources import storage
from pitflow.sources.tables import read_raw

from helpers import assert_same_rows, payload, raw_frame


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_restated_figures_match_a_look_at_each_day(spark, data_root, dataset):
    changes = raw_reports.finished_changes(read_raw(spark, f"{data_root}/{dataset}")).cache()
    rows = changes.collect()

    def figures(known, day=None):
        latest, out = {}, defaultdict(lambda: [0, 0])
        for r in known:
            if r.trip_id not in latest or tuple(r["at"]) > tuple(latest[r.trip_id]["at"]):
                latest[r.trip_id] = r
        for r in latest.values():
            if r.trip_date is not None and day in (None, r.trip_date):
                out[r.trip_date, r.truck_id][0] += 1
                out[r.trip_date, r.truck_id][1] += r.minutes or 0
        return out

    final, published = figures(rows), {}
    for day in {r.trip_date for r in rows} - {None}:
        cut = datetime.combine(day, datetime.min.time()) + timedelta(hours=30)
        published |= figures([r for r in rows if r.ingested_at <= cut], day)
    none = [0, 0]
    want = [(*k, published.get(k, none)[0], final.get(k, none)[0], published.get(k, none)[1], final.get(k, none)[1])
            for k in final.keys() | published.keys() if published.get(k, none) != final.get(k, none)]
    assert want
    assert_same_rows(raw_reports.restated_daily_figures(changes).collect(), want)


def test_correction_after_publication(spark):
    # Made-up changes: trip 1 gets a later dump time after 06:00, trip 2 is sent again unchanged, trip 3 moves to another day.
    load = "2025-03-02 01:00:00"
    rows = [(payload(1, "IDLE", load, "2025-03-02 02:00:00"), "a", 1, "2025-03-02 09:00:00"), (payload(1, "IDLE", load, "2025-03-02 02:30:00"), "b", 1, "2025-03-03 06:00:01"),
            (payload(2, "IDLE", load, "2025-03-02 02:00:00", truck="B"), "a", 2, "2025-03-03 06:00:00"), (payload(2, "IDLE", load, "2025-03-02 02:00:00", truck="B"), "b", 2, "2025-03-04 09:00:00"),
            (payload(3, "IDLE", load, "2025-03-02 03:00:00", truck="C"), "a", 3, "2025-03-02 09:00:00"), (payload(3, "IDLE", "2025-03-01 23:00:00", "2025-03-02 03:10:00", truck="C"), "b", 3, "2025-03-04 09:00:00")]
    found = raw_reports.restated_daily_figures(raw_reports.finished_changes(raw_frame(spark, rows)))
    assert_same_rows(found.collect(), [(date(2025, 3, 2), "TRK-CAT-797-01", 1, 1, 60, 90), (date(2025, 3, 2), "C", 1, 0, 120, 0), (date(2025, 3, 1), "C", 0, 1, 0, 250)])


def test_tasks_get_no_more_changes_as_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(storage, "SORTED_ROWS", 10)
    dealt = storage.deal_counted(spark.range(1000), "id")
    assert dealt.rdd.getNumPartitions() == 100
    rows = [(payload(t, "IDLE", "2025-03-02 01:00:00", "2025-03-02 02:00:00"), "a", t, "2025-03-02 09:00:00") for t in range(200)]
    found = raw_reports.restated_daily_figures(raw_reports.finished_changes(raw_frame(spark, rows)))
    assert "hashpartitioning(trip_id" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 20), REPARTITION_BY_NUM" in plan


def test_payload_types(spark):
    texts = ['{"a": 1, "b": {"c": "x"}}', '{"b": {"c": "y"}, "a": 2.5}', '{"a": "7", "b": null}', '{"a": true, "b": {"c": [1, {"d": 2}]}}', '{"A": 1e300}', "no json", "3", '{"a": null}', '{"a": 4}', "{}"]
    raw = raw_frame(spark, [(t, "f", i, f"2025-03-{min(i, 4) + 1:02d} 00:00:00") for i, t in enumerate(texts)])
    at = lambda day: datetime(2025, 3, day)
    want = [("$", "object", 8, at(1), at(5), None), ("$", "invalid", 1, at(5), at(5), "object"), ("$", "number", 1, at(5), at(5), "object"),
            ("$.a", "number", 3, at(1), at(5), None), ("$.a", "string", 1, at(3), at(3), "number"), ("$.a", "boolean", 1, at(4), at(4), "string"), ("$.a", "null", 1, at(5), at(5), None),
            ("$.b", "object", 3, at(1), at(4), None), ("$.b", "null", 1, at(3), at(3), None), ("$.A", "number", 1, at(5), at(5), None),
            ("$.b.c", "string", 2, at(1), at(2), None), ("$.b.c", "array", 1, at(4), at(4), "string")]
    assert_same_rows(raw_reports.payload_type_history(raw_reports.payload_shapes(raw)).collect(), want)
    assert raw_reports.payload_type_history(raw_reports.payload_shapes(raw.limit(0))).count() == 0
