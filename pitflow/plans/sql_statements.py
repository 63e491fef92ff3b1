"""DuckDB SQL that states what the reports return, written independently of the Spark code.  The test
suite runs it over the input tables and over the layers that the library wrote, registered as views, and compares.
"""

from __future__ import annotations


def _minutes(a: str, b: str, unit: str = "minute") -> str:
    return f"date_diff('{unit}', date_trunc('{unit}', {a}), date_trunc('{unit}', {b}))"


def round_ratio_sql(n: str, d: str) -> str:
    """Half-away-from-zero rounding of n/d to two decimals, in exact integer arithmetic."""
    return (f"(CASE WHEN ({d}) <> 0 THEN (sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) "
            f"// (2 * abs({d}))))::DOUBLE / 100 END)")


def round_div_sql(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) <> 0 THEN sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"


def epoch_us_sql(expr: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + to_microseconds(CAST({expr} AS BIGINT)))"


def _ms_of(ts: str) -> str:
    return f"(epoch_ms({ts}))"


SILVER_IDLE = "(SELECT * FROM silver WHERE current_status = 'IDLE')"
AVG_CYCLE_SQL = round_ratio_sql("CAST(SUM(cycle_time_minutes) AS BIGINT)", "COUNT(cycle_time_minutes)")

FINISHED_TRIP_FACTS_SQL = f"""
SELECT trip_id, trip_date, truck_id, operator_id, shift, pit_location, dump_location, dump_type, material_type,
       load_timestamp, dump_timestamp, cycle_time_minutes, is_anomalus_cycle_time,
       count(*) OVER (PARTITION BY trip_id) AS idle_rows
FROM {SILVER_IDLE}
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY valid_from DESC) = 1
"""

TRIP_STATUS_AS_OF_SQL = """
SELECT trip_id, current_status, status_order, truck_id, valid_from, valid_to
FROM silver
WHERE valid_from <= TIMESTAMP '2025-03-10 12:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-03-10 12:00:00')
QUALIFY row_number() OVER (PARTITION BY trip_id
                           ORDER BY status_order DESC, valid_from DESC, current_status DESC NULLS LAST) = 1
"""

DAILY_TOP_TRUCKS_SQL = f"""
SELECT * FROM (
  SELECT trip_date, truck_id, COUNT(DISTINCT trip_id) AS finished_trips,
         CAST(rank() OVER (PARTITION BY trip_date ORDER BY COUNT(DISTINCT trip_id) DESC) AS INTEGER) AS rank_in_day
  FROM {SILVER_IDLE} WHERE trip_date IS NOT NULL
  GROUP BY trip_date, truck_id)
WHERE rank_in_day <= 3
"""

SHIFT_DAILY_SUMMARY_SQL = f"""
SELECT trip_date, shift, COUNT(DISTINCT trip_id) AS finished_trips, COUNT(DISTINCT truck_id) AS trucks,
       COUNT(DISTINCT operator_id) AS operators, {AVG_CYCLE_SQL} AS avg_cycle_time_minutes,
       COUNT(DISTINCT CASE WHEN is_anomalus_cycle_time THEN trip_id END) AS anomalous_trips
FROM {SILVER_IDLE} GROUP BY trip_date, shift
"""

OPERATOR_DAILY_PERFORMANCE_SQL = f"""
SELECT trip_date, operator_id, COUNT(DISTINCT trip_id) AS finished_trips, COUNT(DISTINCT truck_id) AS trucks,
       CAST(SUM(cycle_time_minutes) AS BIGINT) AS total_cycle_time_minutes,
       {AVG_CYCLE_SQL} AS avg_cycle_time_minutes,
       COUNT(DISTINCT CASE WHEN is_anomalus_cycle_time THEN trip_id END) AS anomalous_trips
FROM {SILVER_IDLE} GROUP BY trip_date, operator_id
"""

ROUTE_CYCLE_SUMMARY_SQL = f"""
SELECT pit_location, dump_location, material_type, COUNT(DISTINCT trip_id) AS finished_trips,
       {AVG_CYCLE_SQL} AS avg_cycle_time_minutes, MAX(cycle_time_minutes) AS max_cycle_time_minutes,
       COUNT(DISTINCT CASE WHEN is_anomalus_cycle_time THEN trip_id END) AS anomalous_trips
FROM {SILVER_IDLE} GROUP BY pit_location, dump_location, material_type
"""

HOURLY_FINISHED_TRIPS_SQL = f"""
SELECT date_trunc('hour', dump_timestamp) AS dump_hour, COUNT(DISTINCT trip_id) AS finished_trips,
       COUNT(DISTINCT CASE WHEN material_type = 'ORE' THEN trip_id END) AS ore_trips
FROM {SILVER_IDLE} WHERE dump_timestamp IS NOT NULL GROUP BY 1
"""

TRUCK_TRIPS_7DAY_WINDOW_SQL = f"""
SELECT d.truck_id, d.trip_date, d.finished_trips, COUNT(DISTINCT w.trip_id) AS trips_7d
FROM (SELECT truck_id, trip_date, COUNT(DISTINCT trip_id) AS finished_trips
      FROM {SILVER_IDLE} WHERE trip_date IS NOT NULL GROUP BY ALL) d
JOIN {SILVER_IDLE} w ON w.truck_id IS NOT DISTINCT FROM d.truck_id AND w.trip_date BETWEEN d.trip_date - 6 AND d.trip_date
GROUP BY ALL
"""

FLEET_CURRENT_STATUS_SQL = """
WITH latest AS (
  SELECT truck_id, trip_id, load_timestamp FROM silver WHERE load_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY load_timestamp DESC, trip_id DESC) = 1)
SELECT l.truck_id, l.trip_id, l.load_timestamp, c.current_status, c.valid_from
FROM latest l LEFT JOIN (SELECT trip_id, current_status, valid_from FROM silver WHERE is_current) c
  ON l.trip_id = c.trip_id
"""

OPEN_TRIPS_SQL = f"""
SELECT trip_id, current_status, truck_id, valid_from,
       {_minutes("valid_from", "TIMESTAMP '2025-03-29 00:00:00'", "hour")} AS hours_open
FROM silver WHERE is_current AND current_status IS DISTINCT FROM 'IDLE'
"""

CYCLE_TIME_ANOMALIES_SQL = """
SELECT trip_id, truck_id, operator_id, trip_date, shift, load_timestamp, dump_timestamp, cycle_time_minutes
FROM silver WHERE is_anomalus_cycle_time
"""

TRUCK_STATUS_TIME_SQL = """
SELECT truck_id, trip_date, current_status, COUNT(*) AS intervals,
       CAST(SUM(status_duration_minutes) AS BIGINT) AS total_minutes
FROM silver GROUP BY truck_id, trip_date, current_status
"""

STATUS_DURATION_STATS_SQL = f"""
SELECT current_status, COUNT(*) AS intervals, COUNT(status_duration_minutes) AS closed_intervals,
       {round_ratio_sql("CAST(SUM(status_duration_minutes) AS BIGINT)", "COUNT(status_duration_minutes)")}
         AS avg_minutes,
       MIN(status_duration_minutes) AS min_minutes, MAX(status_duration_minutes) AS max_minutes,
       COUNT(*) FILTER (WHERE status_duration_minutes < 0) AS negative_intervals
FROM silver GROUP BY current_status
"""

STATUS_TRANSITION_COUNTS_SQL = """
SELECT from_status, to_status, COUNT(*) AS transitions FROM (
  SELECT lag(current_status) OVER (PARTITION BY trip_id
                                   ORDER BY status_order, valid_from, current_status NULLS FIRST) AS from_status,
         current_status AS to_status
  FROM silver)
GROUP BY from_status, to_status
"""

LIFECYCLE_CHECK_SQL = """
SELECT trip_id, current_status, status_order, prev_status_order, valid_from FROM (
  SELECT *, CAST(lag(status_order, 1, 0) OVER (PARTITION BY trip_id
                 ORDER BY valid_from, status_order, current_status NULLS FIRST) AS INTEGER) AS prev_status_order
  FROM silver)
WHERE status_order <> prev_status_order + 1
"""

SILVER_DUPLICATE_SURROGATE_KEYS_SQL = """
SELECT surrogate_key, MIN(trip_id) AS trip_id, MIN(current_status) AS current_status, COUNT(*) AS copies,
       MIN(valid_from) AS first_valid_from, MAX(valid_from) AS last_valid_from
FROM silver WHERE surrogate_key IS NOT NULL GROUP BY surrogate_key HAVING COUNT(*) >= 2
"""

CORRECTED_DUMP_TIMES_SQL = f"""
SELECT trip_id, COUNT(*) AS idle_rows, MIN(dump_timestamp) AS min_dump_timestamp,
       MAX(dump_timestamp) AS max_dump_timestamp,
       CAST(epoch(MAX(dump_timestamp)) - epoch(MIN(dump_timestamp)) AS BIGINT) AS shift_seconds
FROM {SILVER_IDLE} GROUP BY trip_id HAVING COUNT(*) >= 2
"""

HOURLY_FLEET_STATUS_COUNTS_SQL = """
SELECT h.hour_start, s.current_status, COUNT(DISTINCT s.trip_id) AS trips
FROM (SELECT unnest(generate_series(TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-03-28 23:00:00',
                                    INTERVAL 1 HOUR)) AS hour_start) h
JOIN silver s ON s.valid_from <= h.hour_start AND (s.valid_to IS NULL OR s.valid_to > h.hour_start)
GROUP BY h.hour_start, s.current_status
"""

CYCLE_TIME_MEDIAN_SQL = f"""
SELECT trip_date, dump_type, COUNT(*) AS n, CAST(median(cycle_time_minutes) AS DOUBLE) AS median_minutes
FROM {SILVER_IDLE} WHERE cycle_time_minutes IS NOT NULL GROUP BY trip_date, dump_type
"""

CYCLE_TIME_HISTOGRAM_SQL = f"""
SELECT dump_type, CAST(floor(cycle_time_minutes / 10) * 10 AS BIGINT) AS bucket_start, COUNT(*) AS row_count
FROM {SILVER_IDLE} WHERE cycle_time_minutes IS NOT NULL GROUP BY 1, 2
"""

TRUCK_WORK_SESSIONS_SQL = f"""
SELECT truck_id, MIN(load_timestamp) AS session_start, MAX(dump_timestamp) AS session_end, COUNT(*) AS trips
FROM (
  SELECT *, SUM(CASE WHEN dumped IS NULL OR load_timestamp > dumped + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY truck_id ORDER BY load_timestamp, trip_id) AS session
  FROM (SELECT *, MAX(dump_timestamp) OVER (PARTITION BY truck_id ORDER BY load_timestamp, trip_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dumped
        FROM ({FINISHED_TRIP_FACTS_SQL}) WHERE load_timestamp IS NOT NULL AND dump_timestamp IS NOT NULL))
GROUP BY truck_id, session
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
WITH b AS (SELECT *, CASE current_status WHEN 'LOADING' THEN 1 WHEN 'HAULING' THEN 2 WHEN 'DUMPING' THEN 3
                                         WHEN 'IDLE' THEN 4 ELSE 0 END AS so FROM bronze)
SELECT x.trip_id, x.current_status, x.event_timestamp, x.ingested_at, CAST(MAX(y.so) AS INTEGER) AS overtaken_by
FROM b x JOIN b y ON x.trip_id = y.trip_id AND y.so > x.so AND y.ingested_at < x.ingested_at
WHERE x.so > 0
GROUP BY x.trip_id, x.current_status, x.event_timestamp, x.ingested_at
"""

LATE_CHANGE_REPORT_SQL = """
SELECT trip_id, current_status, event_timestamp, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(event_timestamp)) / 60000000) AS BIGINT) AS lag_minutes
FROM bronze WHERE epoch_us(ingested_at) - epoch_us(event_timestamp) > CAST(120 AS BIGINT) * 60000000
"""

_CHECKS = [("bronze_haulage_trips", "bronze", "not_null", c) for c in ("trip_id", "equipment_id", "current_status")] \
    + [("silver_haulage_trips", "silver", "not_null", c) for c in
       ("surrogate_key", "trip_id", "current_status", "truck_id", "operator_id", "pit_location", "dump_location")]
_LISTS = {"current_status": "('LOADING', 'HAULING', 'DUMPING', 'IDLE')", "material_type": "('ORE', 'WASTE')"}
_ACCEPTED = [(t, v, c) for t, v in (("bronze_haulage_trips", "bronze"), ("silver_haulage_trips", "silver"))
             for c in ("current_status", "material_type")]

QUALITY_REPORT_SQL = "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, "
     f"COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {v}" for t, v, _, c in _CHECKS]
    + ["SELECT 'silver_haulage_trips', 'unique', 'surrogate_key', COUNT(*) FROM "
       "(SELECT surrogate_key FROM silver WHERE surrogate_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)"]
    + [f"SELECT '{t}', 'accepted_values', '{c}', COUNT(DISTINCT {c}) FILTER (WHERE {c} NOT IN {_LISTS[c]}) FROM {v}"
       for t, v, c in _ACCEPTED]) + "\n)"

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, trip_id, current_status, "
    f"{'event_timestamp' if v == 'bronze' else 'valid_from'} AS event_time, ingested_at FROM {v} WHERE {c} IS NULL"
    for t, v, _, c in _CHECKS)

ACCEPTED_VALUES_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS bad_value, COUNT(*) AS row_count FROM {v} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN {_LISTS[c]} GROUP BY {c}" for t, v, c in _ACCEPTED)

LAYER_RECONCILIATION_SQL = """
SELECT load_date, CAST(SUM(b) AS BIGINT) AS bronze_trips, CAST(SUM(s) AS BIGINT) AS silver_trips,
       CAST(SUM(f) AS BIGINT) AS finished_trips, CAST(SUM(g) AS BIGINT) AS gold_total_trips FROM (
  SELECT CAST(load_timestamp AS DATE) AS load_date, COUNT(DISTINCT trip_id) AS b, 0 AS s, 0 AS f, 0 AS g
    FROM bronze GROUP BY 1
  UNION ALL SELECT trip_date, 0, COUNT(DISTINCT trip_id), 0, 0 FROM silver GROUP BY 1
  UNION ALL SELECT trip_date, 0, 0, COUNT(DISTINCT trip_id), 0 FROM silver WHERE current_status = 'IDLE' GROUP BY 1
  UNION ALL SELECT trip_date, 0, 0, 0, SUM(total_trips) FROM truck_mart GROUP BY 1)
GROUP BY load_date
"""

RAW_VALUE = "json_extract(raw_payload, '$.value')"

REDELIVERED_RAW_CHANGES_SQL = f"""
SELECT raw_payload, CAST(MIN(v->>'trip_id') AS BIGINT) AS trip_id, MIN(v->>'current_status') AS current_status,
       COUNT(*) AS copies, COUNT(DISTINCT file_name) AS files, MIN(ingested_at) AS first_ingested_at,
       MAX(ingested_at) AS last_ingested_at
FROM (SELECT *, {RAW_VALUE} AS v FROM raw_haulage_trips) WHERE json_type(v) = 'OBJECT'
GROUP BY raw_payload HAVING COUNT(*) >= 2
"""

INGEST_BATCHES_SUMMARY_SQL = """
SELECT ingested_at, COUNT(*) AS records, COUNT(DISTINCT file_name) AS files,
       COUNT(DISTINCT CASE WHEN h + INTERVAL 3 HOUR < ingested_at THEN file_name END) AS late_files,
       MIN(h) AS min_landing_hour, MAX(h) AS max_landing_hour
FROM (SELECT *, strptime(regexp_extract(file_name, '/(\\d{4}/\\d{2}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d/%H') AS h
      FROM raw_haulage_trips)
GROUP BY ingested_at
"""

_REASON = """CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN 'tombstone'
     WHEN v->>'trip_id' IS NULL THEN 'no_trip_id'
     WHEN v->>'__deleted' = 'true' THEN 'deleted'
     WHEN v->>'__deleted' IS NULL THEN 'no_deleted_flag' END"""

# A raw row that could be a bronze row is kept if bronze names it as its source; of exact copies one is.
RAW_CLASSIFIED_SQL = f"""
SELECT r.file_name, r.row_number, r.ingested_at, r.trip_id,
       COALESCE(reason, CASE WHEN b.source_file IS NOT NULL AND r.copy = 1 THEN 'kept' ELSE 'superseded' END) AS reason
FROM (SELECT file_name, row_number, ingested_at, {_REASON} AS reason,
             COALESCE(CAST(raw_payload->>'$.key.trip_id' AS BIGINT), CAST(v->>'trip_id' AS BIGINT)) AS trip_id,
             row_number() OVER (PARTITION BY file_name, row_number, ingested_at) AS copy
      FROM (SELECT *, {RAW_VALUE} AS v FROM raw_haulage_trips)) r
LEFT JOIN bronze b ON r.file_name = b.source_file AND r.row_number = b.source_row_number AND r.ingested_at = b.ingested_at
"""

RAW_REJECTED_ROWS_SQL = f"SELECT * FROM ({RAW_CLASSIFIED_SQL}) WHERE reason <> 'kept'"

RAW_REJECTS_BY_REASON_SQL = f"SELECT reason, COUNT(*) AS row_count FROM ({RAW_CLASSIFIED_SQL}) GROUP BY reason"

PAYLOAD_FIELD_DRIFT_SQL = f"""
SELECT k AS field_name, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE json_type(v, '$."' || k || '"') <> 'NULL') AS non_null_records,
       MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
FROM (SELECT ingested_at, v, unnest(json_keys(v)) AS k
      FROM (SELECT ingested_at, {RAW_VALUE} AS v FROM raw_haulage_trips) WHERE json_type(v) = 'OBJECT')
GROUP BY k
"""

# Bronze rows with the weight that their raw record carries.
WEIGHED_SQL = f"""
SELECT b.*, CAST(r.tonnes AS DOUBLE) AS payload_tonnes
FROM bronze b JOIN (SELECT DISTINCT file_name, row_number, ingested_at, {RAW_VALUE}->>'payload_tonnes' AS tonnes FROM raw_haulage_trips) r
  ON b.source_file = r.file_name AND b.source_row_number = r.row_number AND b.ingested_at = r.ingested_at
"""

DAILY_TONNAGE_BY_PIT_SQL = f"""
SELECT CAST(load_timestamp AS DATE) AS load_date, upper(trim(source_location_id, ' ')) AS pit_location,
       upper(trim(material_type, ' ')) AS material_type, COUNT(*) AS trips, SUM(payload_tonnes) AS total_tonnes,
       SUM(payload_tonnes) / COUNT(*) AS avg_tonnes
FROM (SELECT * FROM ({WEIGHED_SQL}) WHERE current_status = 'IDLE'
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY event_timestamp DESC) = 1)
WHERE payload_tonnes IS NOT NULL
GROUP BY 1, 2, 3
"""

DELETED_TRIPS_IN_MARTS_SQL = f"""
WITH d AS (
  SELECT CAST(v->>'trip_id' AS BIGINT) AS trip_id, MAX(ingested_at) AS deleted_ingested_at
  FROM (SELECT *, {RAW_VALUE} AS v FROM raw_haulage_trips)
  WHERE v->>'__deleted' = 'true' AND v->>'trip_id' IS NOT NULL GROUP BY 1),
i AS (SELECT trip_id, truck_id, trip_date, cycle_time_minutes FROM {SILVER_IDLE}
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY valid_from DESC) = 1)
SELECT d.trip_id, d.deleted_ingested_at, i.truck_id, i.trip_date, i.cycle_time_minutes
FROM d JOIN i ON d.trip_id = i.trip_id
"""

CDC_UNWRAP_SQL = """
SELECT topic, "partition", "offset", value.op AS op, value.ts_ms AS ts_ms, value.after.trip_id AS trip_id,
       value.after.equipment_id AS equipment_id, value.after.operator_id AS operator_id,
       value.after.source_location_id AS source_location_id,
       value.after.destination_location_id AS destination_location_id,
       value.after.load_timestamp AS load_timestamp, value.after.dump_timestamp AS dump_timestamp,
       value.after.material_type AS material_type, value.after.current_status AS current_status,
       value.after.payload_tonnes AS payload_tonnes
FROM haulage_trip_changes WHERE value IS NOT NULL
"""

_IMG = "CASE WHEN value.op = 'd' THEN value.before ELSE value.after END"
_FIELDS = ["trip_id", "equipment_id", "operator_id", "source_location_id", "destination_location_id",
           "load_timestamp", "dump_timestamp", "material_type", "current_status", "payload_tonnes"]

CDC_REWRITE_DELETES_SQL = f"""
SELECT topic, "partition", "offset", key.trip_id AS key_trip_id,
       {", ".join(f"({_IMG}).{f} AS {f}" for f in _FIELDS)},
       CASE WHEN value IS NULL THEN NULL WHEN value.op = 'd' THEN 'true' ELSE 'false' END AS __deleted
FROM haulage_trip_changes
"""

HOURLY_LAYOUT_SQL = """
SELECT topic, "partition", "offset", topic || '/' || strftime("timestamp", '%Y/%m/%d/%H') AS landed_dir,
       lpad(CAST("offset" AS VARCHAR), 20, '0') AS offset_label
FROM haulage_trip_changes
"""

SNAPSHOT_SCAN_SQL = """
SELECT trip_id, equipment_id, operator_id, source_location_id, destination_location_id,
       epoch_us(load_timestamp) AS load_timestamp, epoch_us(dump_timestamp) AS dump_timestamp,
       material_type, current_status, 'r' AS op, 'false' AS __deleted,
       epoch_ms(TIMESTAMP '2025-03-01 00:00:00') AS ts_ms
FROM haulage_trips
"""

CURRENT_TRIP_STATE_SQL = f"""
SELECT trip_id, equipment_id, operator_id, source_location_id, destination_location_id,
       {epoch_us_sql("load_timestamp")} AS load_timestamp, {epoch_us_sql("dump_timestamp")} AS dump_timestamp,
       material_type, current_status, payload_tonnes, last_change_ms, last_op
FROM (
  SELECT key.trip_id AS trip_id, value.after.equipment_id AS equipment_id, value.after.operator_id AS operator_id,
         value.after.source_location_id AS source_location_id,
         value.after.destination_location_id AS destination_location_id,
         value.after.load_timestamp AS load_timestamp, value.after.dump_timestamp AS dump_timestamp,
         value.after.material_type AS material_type, value.after.current_status AS current_status,
         value.after.payload_tonnes AS payload_tonnes, value.ts_ms AS last_change_ms, value.op AS last_op
  FROM haulage_trip_changes WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key.trip_id ORDER BY value.ts_ms DESC, "partition" DESC, "offset" DESC) = 1)
WHERE last_op <> 'd'
"""

TOPIC_DUPLICATE_CHANGES_SQL = """
SELECT topic, "partition", key.trip_id AS trip_id, value.op AS op, value.ts_ms AS ts_ms, COUNT(*) AS copies,
       MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       (epoch_us(MAX("timestamp")) - epoch_us(MIN("timestamp"))) // 1000 AS max_append_delay_ms
FROM haulage_trip_changes WHERE value IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING COUNT(*) >= 2
"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", COUNT(*) AS records, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS missing
FROM haulage_trip_changes GROUP BY 1, 2
"""

TOPIC_APPEND_LATENCY_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS append_hour, COUNT(*) AS records,
       AVG(epoch_us("timestamp") // 1000 - value.ts_ms) AS avg_latency_ms,
       MAX(epoch_us("timestamp") // 1000 - value.ts_ms) AS max_latency_ms
FROM haulage_trip_changes WHERE value IS NOT NULL GROUP BY 1, 2
"""

TOPIC_HOURLY_CHANGE_COUNTS_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS window_start, value.op AS op, COUNT(*) AS records
FROM haulage_trip_changes GROUP BY 1, 2, 3
"""

SLIDING_IDLE_THROUGHPUT_SQL = """
WITH r AS (
  SELECT topic, key.trip_id AS trip_id,
         TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(value.ts_ms) AS t
  FROM haulage_trip_changes WHERE value.op IN ('c', 'u') AND value.after.current_status = 'IDLE'),
w AS (SELECT topic, trip_id,
             unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, t) - INTERVAL 45 MINUTE,
                                    time_bucket(INTERVAL 15 MINUTE, t), INTERVAL 15 MINUTE)) AS window_start
      FROM r)
SELECT topic, window_start, COUNT(DISTINCT trip_id) AS finished_trips FROM w GROUP BY 1, 2
"""

OVERDUE_TRIP_ALERTS_SQL = """
WITH r AS (
  SELECT key.trip_id AS trip_id, value.op AS op, value.after AS image,
         TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(value.ts_ms) AS t, partition AS p, "offset" AS o
  FROM haulage_trip_changes WHERE value.ts_ms IS NOT NULL),
due AS (
  SELECT trip_id, make_timestamp(MIN(image.load_timestamp)) AS load_timestamp, load_timestamp + INTERVAL 2 HOUR AS due_at
  FROM r WHERE op = 'c' AND image.load_timestamp IS NOT NULL GROUP BY trip_id)
SELECT trip_id,
       arg_max({'truck': image.equipment_id}, {'t': t, 'p': p, 'o': o}) FILTER (t <= due_at).truck AS equipment_id,
       arg_max({'status': image.current_status}, {'t': t, 'p': p, 'o': o}) FILTER (t <= due_at).status AS last_status,
       load_timestamp, due_at
FROM r JOIN due USING (trip_id)
WHERE due_at <= (SELECT MAX(t) FROM r)
GROUP BY trip_id, load_timestamp, due_at
HAVING COUNT(*) FILTER (t <= due_at AND (op = 'd' OR image.dump_timestamp IS NOT NULL)) = 0
"""

RUNNING_TRIP_COUNTS_SQL = """
WITH f AS (
  SELECT key.trip_id AS trip_id, value.after.material_type AS m FROM haulage_trip_changes
  WHERE value.op IN ('c', 'u') AND value.after.current_status = 'IDLE'
  QUALIFY row_number() OVER (PARTITION BY key.trip_id ORDER BY value.ts_ms, "offset") = 1)
SELECT COUNT(*) AS total_trips, COUNT(*) FILTER (WHERE m = 'ORE') AS ore_trips,
       COUNT(*) FILTER (WHERE m IS DISTINCT FROM 'ORE') AS waste_trips
FROM f
"""

TOPIC_DEDUP_SQL = """
SELECT topic, "partition", "offset", key.trip_id AS trip_id, value.op AS op, value.ts_ms AS ts_ms
FROM haulage_trip_changes
QUALIFY row_number() OVER (PARTITION BY topic, key.trip_id, value.op, value.ts_ms
                           ORDER BY "offset", "partition") = 1
"""

_SILVER_COLS = ("surrogate_key, trip_id, current_status, status_order, truck_id, operator_id, pit_location, "
                "dump_location, dump_type, material_type, load_timestamp, dump_timestamp, trip_date, shift, "
                "valid_from, valid_to, is_current, status_duration_minutes, cycle_time_minutes, "
                "is_anomalus_cycle_time, ingested_at")

SILVER_INCREMENTAL_SQL = f"""
SELECT {_SILVER_COLS},
       CASE WHEN ingested_at > TIMESTAMP '2025-03-11 00:00:00' THEN TIMESTAMP '2025-03-29 06:00:00'
            ELSE TIMESTAMP '2025-03-11 06:00:00' END AS dbt_timestamp
FROM silver
"""

SILVER_DAILY_SQL = f"""
SELECT {_SILVER_COLS},
       CAST(CAST(ingested_at AS DATE) + INTERVAL 1 DAY + INTERVAL 6 HOUR AS TIMESTAMP) AS dbt_timestamp
FROM silver
"""

BRONZE_EVOLUTION_SQL = f"""
SELECT * REPLACE (CASE WHEN ingested_at > TIMESTAMP '2025-03-18 00:00:00' THEN payload_tonnes END AS payload_tonnes)
FROM ({WEIGHED_SQL})
"""

WAREHOUSE_REFRESH_SQL = """
SELECT 'bronze_haulage_trips' AS table_name, COUNT(*) AS row_count FROM bronze
UNION ALL SELECT 'silver_haulage_trips', COUNT(*) FROM silver
UNION ALL SELECT 'gold_truck_performance', COUNT(*) FROM truck_mart
UNION ALL SELECT 'gold_material_performance', COUNT(*) FROM material_mart
"""

TRIP_ATTRIBUTE_CHANGES_SQL = """
SELECT trip_id, attribute, COUNT(DISTINCT value) AS distinct_values, MIN(value) AS min_value,
       MAX(value) AS max_value
FROM (UNPIVOT (SELECT trip_id, truck_id, operator_id, pit_location, dump_location, material_type FROM silver)
      ON truck_id, operator_id, pit_location, dump_location, material_type INTO NAME attribute VALUE value)
WHERE value IS NOT NULL
GROUP BY trip_id, attribute HAVING COUNT(DISTINCT value) > 1
"""

CROSS_SHIFT_TRIPS_SQL = f"""
SELECT trip_id, truck_id, trip_date, shift AS load_shift, CAST(dump_timestamp AS DATE) AS dump_date,
       CASE WHEN hour(dump_timestamp) BETWEEN 6 AND 17 THEN 'DAY' ELSE 'NIGHT' END AS dump_shift,
       cycle_time_minutes
FROM ({FINISHED_TRIP_FACTS_SQL})
WHERE load_timestamp IS NOT NULL AND dump_timestamp IS NOT NULL
  AND (CASE WHEN hour(dump_timestamp) BETWEEN 6 AND 17 THEN 'DAY' ELSE 'NIGHT' END <> shift
       OR CAST(dump_timestamp AS DATE) <> trip_date)
"""

TRIP_STAGE_TIMES_SQL = """
WITH changes AS (
  SELECT key.trip_id AS trip_id, value.after AS a, value.ts_ms AS ms, partition, "offset" FROM haulage_trip_changes
  WHERE value.op IN ('c', 'u') AND value.ts_ms IS NOT NULL),
entered AS (
  SELECT trip_id, min(ms) FILTER (a.current_status = 'LOADING') AS l, min(ms) FILTER (a.current_status = 'HAULING') AS h,
         min(ms) FILTER (a.current_status = 'DUMPING') AS d, min(ms) FILTER (a.current_status = 'IDLE') AS i
  FROM changes GROUP BY trip_id),
latest AS (
  SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ms DESC, partition DESC, "offset" DESC) = 1)
SELECT trip_id, upper(trim(a.equipment_id)) AS truck_id, upper(trim(a.source_location_id)) AS pit_location,
       upper(trim(a.destination_location_id)) AS dump_location, h - l AS loading_ms, d - h AS hauling_ms, i - d AS dumping_ms
FROM latest JOIN entered USING (trip_id)
"""

TRIP_ARRIVAL_FORECAST_SQL = f"""
WITH under_way AS (
  SELECT trip_id, upper(trim(equipment_id)) AS truck_id, upper(trim(source_location_id)) AS pit_location,
         upper(trim(destination_location_id)) AS dump_location, load_timestamp
  FROM ({CURRENT_TRIP_STATE_SQL}) WHERE dump_timestamp IS NULL AND load_timestamp <= TIMESTAMP '2025-03-29 00:00:00'),
past AS (
  SELECT pit_location AS pit, dump_location AS dump, epoch_us(dump_timestamp) - epoch_us(load_timestamp) AS us
  FROM ({FINISHED_TRIP_FACTS_SQL}) WHERE dump_timestamp - load_timestamp IS NOT NULL)
SELECT trip_id, truck_id, pit_location, dump_location, load_timestamp, count(us) AS comparable_trips,
       load_timestamp + to_microseconds(CAST(quantile_disc(us, 0.5) AS BIGINT)) AS expected_dump,
       load_timestamp + to_microseconds(CAST(quantile_disc(us, 0.9) AS BIGINT)) AS latest_dump
FROM under_way LEFT JOIN past ON pit_location IS NOT DISTINCT FROM pit AND dump_location IS NOT DISTINCT FROM dump
  AND us > epoch_us(TIMESTAMP '2025-03-29 00:00:00') - epoch_us(load_timestamp)
GROUP BY trip_id, truck_id, pit_location, dump_location, load_timestamp
"""

#: Queries stated over the input tables.
INPUT_SQL = {
    "trip_stage_times": TRIP_STAGE_TIMES_SQL,
    "redelivered_raw_changes": REDELIVERED_RAW_CHANGES_SQL,
    "ingest_batches_summary": INGEST_BATCHES_SUMMARY_SQL,
    "payload_field_drift": PAYLOAD_FIELD_DRIFT_SQL,
    "cdc_unwrap": CDC_UNWRAP_SQL,
    "cdc_rewrite_deletes": CDC_REWRITE_DELETES_SQL,
    "hourly_layout": HOURLY_LAYOUT_SQL,
    "snapshot_scan": SNAPSHOT_SCAN_SQL,
    "current_trip_state": CURRENT_TRIP_STATE_SQL,
    "topic_duplicate_changes": TOPIC_DUPLICATE_CHANGES_SQL,
    "topic_offset_gaps": TOPIC_OFFSET_GAPS_SQL,
    "topic_append_latency": TOPIC_APPEND_LATENCY_SQL,
    "topic_hourly_change_counts_stream": TOPIC_HOURLY_CHANGE_COUNTS_SQL,
    "sliding_idle_throughput_stream": SLIDING_IDLE_THROUGHPUT_SQL,
    "overdue_trip_alerts": OVERDUE_TRIP_ALERTS_SQL,
    "running_trip_counts": RUNNING_TRIP_COUNTS_SQL,
    "topic_dedup_stream": TOPIC_DEDUP_SQL,
}

#: Queries stated over the stored layers, as views bronze, silver, truck_mart and material_mart, and the input tables.
LAYER_SQL = {
    "finished_trip_facts": FINISHED_TRIP_FACTS_SQL,
    "trip_status_as_of": TRIP_STATUS_AS_OF_SQL,
    "daily_top_trucks": DAILY_TOP_TRUCKS_SQL,
    "truck_trips_7day_window": TRUCK_TRIPS_7DAY_WINDOW_SQL,
    "shift_daily_summary": SHIFT_DAILY_SUMMARY_SQL,
    "operator_daily_performance": OPERATOR_DAILY_PERFORMANCE_SQL,
    "route_cycle_summary": ROUTE_CYCLE_SUMMARY_SQL,
    "hourly_finished_trips": HOURLY_FINISHED_TRIPS_SQL,
    "fleet_current_status": FLEET_CURRENT_STATUS_SQL,
    "open_trips": OPEN_TRIPS_SQL,
    "cycle_time_anomalies": CYCLE_TIME_ANOMALIES_SQL,
    "truck_status_time": TRUCK_STATUS_TIME_SQL,
    "status_duration_stats": STATUS_DURATION_STATS_SQL,
    "status_transition_counts": STATUS_TRANSITION_COUNTS_SQL,
    "lifecycle_check": LIFECYCLE_CHECK_SQL,
    "silver_duplicate_surrogate_keys": SILVER_DUPLICATE_SURROGATE_KEYS_SQL,
    "corrected_dump_times": CORRECTED_DUMP_TIMES_SQL,
    "hourly_fleet_status_counts": HOURLY_FLEET_STATUS_COUNTS_SQL,
    "cycle_time_median": CYCLE_TIME_MEDIAN_SQL,
    "cycle_time_histogram": CYCLE_TIME_HISTOGRAM_SQL,
    "truck_work_sessions": TRUCK_WORK_SESSIONS_SQL,
    "out_of_order_arrivals": OUT_OF_ORDER_ARRIVALS_SQL,
    "late_change_report": LATE_CHANGE_REPORT_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "not_null_violations": NOT_NULL_VIOLATIONS_SQL,
    "accepted_values_violations": ACCEPTED_VALUES_VIOLATIONS_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "raw_rejected_rows": RAW_REJECTED_ROWS_SQL,
    "raw_rejects_by_reason": RAW_REJECTS_BY_REASON_SQL,
    "daily_tonnage_by_pit": DAILY_TONNAGE_BY_PIT_SQL,
    "deleted_trips_in_marts": DELETED_TRIPS_IN_MARTS_SQL,
    "silver_incremental_restate": SILVER_INCREMENTAL_SQL,
    "silver_daily_batches": SILVER_DAILY_SQL,
    "bronze_schema_evolution": BRONZE_EVOLUTION_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "trip_attribute_changes": TRIP_ATTRIBUTE_CHANGES_SQL,
    "cross_shift_trips": CROSS_SHIFT_TRIPS_SQL,
    "trip_arrival_forecast": TRIP_ARRIVAL_FORECAST_SQL,
}
