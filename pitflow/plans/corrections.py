"""Taking rows back out of the stored layers: those of faulty load runs, and those of trips deleted at the source.

An upsert only adds and replaces.  These steps also remove rows, and bring back what a removed row had replaced.  Each finds its work in
the stored tables themselves, so a run that stopped half-way can be repeated, and one without anything to take back changes nothing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitflow import schemas
from pitflow.functions import trip_block
from pitflow.plans import bronze as bronze_plan
from pitflow.plans import silver as silver_plan
from pitflow.sources import storage


def loaded_on(day: str) -> Column:
    """Rows of load runs on a calendar day; as a range, so that it reaches the scan."""
    after = (date.fromisoformat(day) + timedelta(days=1)).isoformat()
    return (F.col("ingested_at") >= F.lit(day).cast("timestamp_ntz")) & (F.col("ingested_at") < F.lit(after).cast("timestamp_ntz"))


def _settled(spark: SparkSession, path: str) -> DataFrame:
    """A stored table after any interrupted change to it was finished: its staged copy must not be put in place later, over newer rows."""
    storage.finish_pending(spark, path)
    return storage.read_layer(spark, path)


def _partitions(rows: DataFrame, column: str) -> list:
    """The partitions that rows of a stored table lie in: load runs or dates."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def _inside(table: DataFrame, column: str, values: list) -> DataFrame:
    return table.filter(F.col(column).isin(values))


def quarantine_raw(spark: SparkSession, raw_path: str, quarantine_path: str, day: str) -> None:
    """Move the raw rows of a day's load runs to the quarantine table."""
    raw = _settled(spark, raw_path)
    loads = _partitions(raw.filter(loaded_on(day)), "load")
    if loads:
        storage.append_load(spark, storage.not_loaded(spark, raw.filter(loaded_on(day)).drop("load"), quarantine_path), quarantine_path)
        storage.replace_partitions(spark, _inside(raw, "load", loads).filter(~loaded_on(day)), raw_path, "load", loads, rebalance=False)


def withdraw_from_bronze(spark: SparkSession, raw_path: str, path: str, day: str) -> None:
    """Replace the bronze rows of a day's load runs by the next best rows of the same keys, or by none.

    ``raw_path`` no longer holds the day's rows.  The latest load wins a bronze key, so only earlier ones can hold the next best row, and a raw row's
    trip id is read first, to parse only the payloads of trips that need it."""
    stored = _settled(spark, path)
    withdrawn = stored.filter(loaded_on(day))
    dates = _partitions(withdrawn, bronze_plan.PARTITION_COL)
    if not dates:
        return
    earlier = storage.read_layer(spark, raw_path).drop("load").filter(F.col("ingested_at") < F.lit(day).cast("timestamp_ntz"))
    trip = F.from_json("raw_payload", "value struct<trip_id: bigint>")["value"]["trip_id"]
    earlier = earlier.withColumn("trip_id", trip).join(withdrawn.select("trip_id").distinct(), "trip_id", "left_semi").drop("trip_id")
    later_columns = tuple(c for c in stored.columns if c not in (*schemas.BRONZE_COLUMNS, bronze_plan.PARTITION_COL))
    returned = bronze_plan.rows_with_keys(bronze_plan.bronze_changes(earlier, later_columns), withdrawn)
    kept = _inside(stored, bronze_plan.PARTITION_COL, dates).filter(~loaded_on(day))
    storage.replace_partitions(spark, kept.unionByName(bronze_plan.with_partition(returned)), path, bronze_plan.PARTITION_COL, dates)


def withdraw_from_silver(spark: SparkSession, bronze_path: str, path: str, day: str, run_ts: str) -> None:
    """Restate the trips with silver rows from a day's load runs, from what is left of them and the corrected bronze table."""
    withdrawn = _settled(spark, path).filter(loaded_on(day))
    if withdrawn.isEmpty():
        return
    keys = withdrawn.withColumnRenamed("valid_from", "event_timestamp")
    bronze = storage.read_layer(spark, bronze_path)
    bronze = _inside(bronze, bronze_plan.PARTITION_COL, _partitions(keys.select(F.to_date("event_timestamp").alias("day")), "day"))
    returned = silver_plan.silver_base(bronze_plan.rows_with_keys(bronze, keys), run_ts)
    silver_plan.restate_trips(spark, path, withdrawn.select("trip_id").distinct(), returned, keep=~loaded_on(day))


def note_deleted_trips(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Add the trips that raw change records delete to the table of deleted trips."""
    deleted = bronze_plan.parse_raw(raw).filter((F.col("p.value.__deleted") == "true") & F.col("p.value.trip_id").isNotNull())
    trips = deleted.select(F.col("p.value.trip_id").alias("trip_id")).distinct().withColumn("trip_block", trip_block())
    storage.merge_upsert(spark, trips, path, ["trip_id"], "trip_block", delta_unique=True)


def drop_deleted_trips(spark: SparkSession, deleted_path: str, path: str) -> None:
    """Remove all silver rows of deleted trips, whichever run brought them."""
    stored, deleted = _settled(spark, path), storage.read_layer(spark, deleted_path).select("trip_id")
    dates = _partitions(stored.join(deleted, "trip_id", "left_semi"), silver_plan.PARTITION_COL)
    if dates:
        rows = stored.filter(storage.in_partitions(silver_plan.PARTITION_COL, dates)).join(deleted, "trip_id", "left_anti")
        storage.replace_partitions(spark, rows, path, silver_plan.PARTITION_COL, dates)
