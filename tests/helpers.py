"""Builders for small hand-made inputs (made up for the tests, not real fleet data), a DuckDB connection with the
project tables as views, and comparison of results without regard to order."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from datetime import datetime

import duckdb

from pitflow import schemas

TABLES = ("raw_haulage_trips", "haulage_trips", "haulage_trip_changes")

EPOCH = datetime(1970, 1, 1)


def us(ts: str | None) -> int | None:
    """Wall-clock text to epoch microseconds."""
    if ts is None:
        return None
    return int((datetime.fromisoformat(ts) - EPOCH).total_seconds()) * 1_000_000


def payload(trip_id, status, load=None, dump=None, truck="TRK-CAT-797-01", operator="OP-3821",
            pit="LOC-PIT-ALPHA", site="LOC-CRUSHER-01", material="ORE", deleted="false", tonnes=None,
            omit=()) -> str:
    value = {"trip_id": trip_id, "equipment_id": truck, "operator_id": operator, "source_location_id": pit,
             "destination_location_id": site, "load_timestamp": us(load), "dump_timestamp": us(dump),
             "material_type": material, "current_status": status, "__deleted": deleted}
    if tonnes is not None:
        value["payload_tonnes"] = tonnes
    for k in omit:
        value.pop(k, None)
    return json.dumps({"key": {"trip_id": trip_id}, "value": value})


def tombstone(trip_id) -> str:
    return json.dumps({"key": {"trip_id": trip_id}, "value": None})


def raw_frame(spark, rows):
    """rows: (payload, file_name, row_number, ingested_at text)."""
    data = [(p, f, n, datetime.fromisoformat(t)) for p, f, n, t in rows]
    return spark.createDataFrame(data, schemas.RAW_TABLE)


def lifecycle(trip_id, load, dump, last="IDLE", **kw) -> list[str]:
    """Payloads of a trip's status changes up to ``last``."""
    out = []
    for status in ("LOADING", "HAULING", "DUMPING", "IDLE"):
        d = dump if status in ("DUMPING", "IDLE") else None
        out.append(payload(trip_id, status, load, d, **kw))
        if status == last:
            break
    return out


def duck_for(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def canonical(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual_rows, expected_rows, label: str = "") -> None:
    a, b = canonical(actual_rows), canonical(expected_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [x for x in a if x not in sb][:3]
        only_b = [x for x in b if x not in sa][:3]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows; only actual {only_a}; only expected {only_b}")
