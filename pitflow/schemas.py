"""Declared schemas of every layer.  Every column is nullable; data checks enforce the rest."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The source trip table's row as carried in change records: timestamps are epoch microseconds.
ROW_FIELDS = [
    ("trip_id", LongType()),
    ("equipment_id", StringType()),
    ("operator_id", StringType()),
    ("source_location_id", StringType()),
    ("destination_location_id", StringType()),
    ("load_timestamp", LongType()),
    ("dump_timestamp", LongType()),
    ("material_type", StringType()),
    ("current_status", StringType()),
    ("payload_tonnes", DoubleType()),
]
ROW_IMAGE = _struct(*ROW_FIELDS)
ROW_FIELD_NAMES = [n for n, _ in ROW_FIELDS]

# Change envelope as it sits on a topic (key/value plus topic coordinates).
CHANGE_VALUE = _struct(("before", ROW_IMAGE), ("after", ROW_IMAGE), ("op", StringType()), ("ts_ms", LongType()))
TOPIC_RECORD = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("key", _struct(("trip_id", LongType()))),
    ("value", CHANGE_VALUE),
    ("timestamp", TimestampNTZType()),
)

# Flat change row after unwrapping, with the delete marker text the landing zone carries.
FLAT_VALUE = _struct(*ROW_FIELDS, ("__deleted", StringType()))

# JSON payload of a raw-table row: {"key": {...}, "value": {flat row image} | null}.
RAW_PAYLOAD = _struct(("key", _struct(("trip_id", LongType()))), ("value", FLAT_VALUE))

RAW_TABLE = _struct(
    ("raw_payload", StringType()),
    ("file_name", StringType()),
    ("row_number", LongType()),
    ("ingested_at", TimestampNTZType()),
)

SOURCE_TABLE = _struct(
    ("trip_id", LongType()),
    ("equipment_id", StringType()),
    ("operator_id", StringType()),
    ("source_location_id", StringType()),
    ("destination_location_id", StringType()),
    ("load_timestamp", TimestampNTZType()),
    ("dump_timestamp", TimestampNTZType()),
    ("material_type", StringType()),
    ("current_status", StringType()),
)

BRONZE = _struct(
    ("trip_id", LongType()),
    ("equipment_id", StringType()),
    ("operator_id", StringType()),
    ("source_location_id", StringType()),
    ("destination_location_id", StringType()),
    ("material_type", StringType()),
    ("current_status", StringType()),
    ("load_timestamp", TimestampNTZType()),
    ("dump_timestamp", TimestampNTZType()),
    ("is_deleted", BooleanType()),
    ("source_file", StringType()),
    ("source_row_number", LongType()),
    ("ingested_at", TimestampNTZType()),
    ("event_timestamp", TimestampNTZType()),
)
BRONZE_COLUMNS = BRONZE.fieldNames()
BRONZE_KEY = ["trip_id", "current_status", "event_timestamp"]

SILVER = _struct(
    ("surrogate_key", StringType()),
    ("trip_id", LongType()),
    ("current_status", StringType()),
    ("status_order", IntegerType()),
    ("truck_id", StringType()),
    ("operator_id", StringType()),
    ("pit_location", StringType()),
    ("dump_location", StringType()),
    ("dump_type", StringType()),
    ("material_type", StringType()),
    ("load_timestamp", TimestampNTZType()),
    ("dump_timestamp", TimestampNTZType()),
    ("trip_date", DateType()),
    ("shift", StringType()),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
    ("is_current", BooleanType()),
    ("status_duration_minutes", LongType()),
    ("cycle_time_minutes", LongType()),
    ("is_anomalus_cycle_time", BooleanType()),
    ("ingested_at", TimestampNTZType()),
    ("dbt_timestamp", TimestampNTZType()),
)
SILVER_COLUMNS = SILVER.fieldNames()
SILVER_KEY = ["trip_id", "current_status", "valid_from"]
# Columns silver stores per status change before the interval columns are derived.
SILVER_BASE_COLUMNS = ["trip_id", "current_status", "status_order", "truck_id", "operator_id", "pit_location",
                       "dump_location", "material_type", "load_timestamp", "dump_timestamp", "valid_from",
                       "ingested_at", "dbt_timestamp"]

TRUCK_MART = _struct(
    ("trip_date", DateType()),
    ("truck_id", StringType()),
    ("operator_id", StringType()),
    ("shift", StringType()),
    ("material_type", StringType()),
    ("total_trips", LongType()),
    ("ore_trips", LongType()),
    ("waste_trips", LongType()),
    ("crusher_trips", LongType()),
    ("stockpile_trips", LongType()),
    ("avg_cycle_time_minutes", DoubleType()),
    ("min_cycle_time_minutes", LongType()),
    ("max_cycle_time_minutes", LongType()),
    ("stddev_cycle_time_minutes", DoubleType()),
    ("trips_per_hour", DoubleType()),
    ("total_cycle_time_minutes", LongType()),
    ("total_anomalus_cycle_time", LongType()),
    ("daily_truck_rank", LongType()),
    ("rolling_7d_truck_avg_minutes", DoubleType()),
)
TRUCK_MART_KEY = ["trip_date", "truck_id", "operator_id", "shift", "material_type"]

MATERIAL_MART = _struct(
    ("trip_date", DateType()),
    ("pit_location", StringType()),
    ("dump_location", StringType()),
    ("dump_type", StringType()),
    ("material_type", StringType()),
    ("total_trips", LongType()),
    ("unique_trucks", LongType()),
    ("unique_operators", LongType()),
    ("avg_cycle_time_minutes", DoubleType()),
    ("total_haulage_minutes", LongType()),
    ("day_shift_trips", LongType()),
    ("night_shift_trips", LongType()),
    ("pct_of_daily_trips", DoubleType()),
)
MATERIAL_MART_KEY = ["trip_date", "pit_location", "dump_location", "dump_type", "material_type"]
