"""Bronze: landed raw change records -> typed, timed change rows with lineage.

One bronze row per (trip_id, current_status, event_timestamp).  Deletes, tombstones, records
without a delete marker and records without a trip id give no row; strings are kept as sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitflow import schemas
from pitflow.functions import deleted_flag, epoch_micros_to_ts, event_time
from pitflow.sources import storage

def bronze_order() -> list:
    """Tie rule among copies of one bronze key: latest ingest, then greatest file, then row."""
    return [F.col("ingested_at").desc(), F.col("source_file").desc(), F.col("source_row_number").desc()]
PARTITION_COL = "event_date"


def spread(df: DataFrame) -> DataFrame:
    """Deal the input out over ``spark.pitflow.parseTasks`` tasks before CPU-heavy parsing, if that is set: useful for
    one large file with a single row group.  By default rows are parsed where they are scanned."""
    tasks = df.sparkSession.conf.get("spark.pitflow.parseTasks", None)
    return df.repartition(int(tasks)) if tasks else df


def parse_raw(raw: DataFrame) -> DataFrame:
    """Parse each payload exactly once with a declared schema (JVM-side JSON reader).

    The parsed struct comes out of a one-element generator: a filter on it cannot be pushed
    below the generator, so the optimizer cannot copy the JSON parse into every predicate."""
    raw = spread(raw)
    parsed = F.inline(F.array(F.struct(F.from_json("raw_payload", schemas.RAW_PAYLOAD).alias("p"))))
    return raw.select("*", parsed)


def live_changes(parsed: DataFrame) -> DataFrame:
    """Records that carry a trip id and a delete marker other than 'true'."""
    return parsed.filter(F.col("p.value.trip_id").isNotNull() & (F.col("p.value.__deleted") != F.lit("true")))


def typed_changes(parsed: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns with lineage and event time, before deduplication."""
    v = "p.value"
    df = parsed.select(
        F.col(f"{v}.trip_id").alias("trip_id"),
        F.col(f"{v}.equipment_id").alias("equipment_id"),
        F.col(f"{v}.operator_id").alias("operator_id"),
        F.col(f"{v}.source_location_id").alias("source_location_id"),
        F.col(f"{v}.destination_location_id").alias("destination_location_id"),
        F.col(f"{v}.material_type").alias("material_type"),
        F.col(f"{v}.current_status").alias("current_status"),
        epoch_micros_to_ts(F.col(f"{v}.load_timestamp")).alias("load_timestamp"),
        epoch_micros_to_ts(F.col(f"{v}.dump_timestamp")).alias("dump_timestamp"),
        deleted_flag(F.col(f"{v}.__deleted")).alias("is_deleted"),
        F.col("file_name").alias("source_file"),
        F.col("row_number").alias("source_row_number"),
        F.col("ingested_at"),
        *[F.col(f"{v}.{name}").alias(name) for name in extra_fields],
    )
    return df.withColumn("event_timestamp",
                         event_time("current_status", "load_timestamp", "dump_timestamp", "ingested_at"))


def bronze_changes(raw: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows -> deduplicated bronze rows (the latest ingest, then file, then row wins)."""
    return storage.keep_latest(change_rows(raw, extra_fields), schemas.BRONZE_KEY, bronze_order(), ["trip_id"])


def change_rows(raw: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows -> typed bronze rows, copies of a key among them."""
    return typed_changes(live_changes(parse_raw(raw)), extra_fields)


def rows_with_keys(bronze: DataFrame, keyed: DataFrame) -> DataFrame:
    """The bronze rows whose key (NULLs equal) is among those of ``keyed``."""
    keys = keyed.select(*[F.col(k).alias(f"__k_{k}") for k in schemas.BRONZE_KEY]).distinct()
    return bronze.join(keys, [bronze[k].eqNullSafe(keys[f"__k_{k}"]) for k in schemas.BRONZE_KEY], "left_semi")


def with_partition(bronze: DataFrame) -> DataFrame:
    """Bronze is stored by event date, a function of its key, so an upserted key never moves."""
    return bronze if PARTITION_COL in bronze.columns else bronze.withColumn(PARTITION_COL, F.to_date("event_timestamp"))


def write_bronze(spark: SparkSession, bronze: DataFrame, path: str) -> None:
    """Upsert bronze rows by key (created on first run); the latest ingest wins, so a replayed or
    older batch leaves the table unchanged.  The rows may hold several copies of a key."""
    storage.merge_upsert(spark, with_partition(bronze), path, schemas.BRONZE_KEY, PARTITION_COL, prefer=bronze_order())


def read_bronze(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return storage.read_layer(spark, path, schemas.BRONZE_COLUMNS + list(extra))


def load_bronze(spark: SparkSession, raw: DataFrame, path: str, extra_fields: tuple[str, ...] = ()) -> None:
    """One incremental bronze run: rows past the stored high-water mark (all rows on the first
    run, or when the table is empty), typed, deduplicated and upserted."""
    mark = storage.high_water_mark(spark, path)
    write_bronze(spark, change_rows(storage.past_mark(raw, mark), extra_fields), path)
