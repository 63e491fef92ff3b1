"""Alerts for trips still without a dump a set time after loading, raised while the topic streams in.

A folder holds three tables: every change of every trip, when trips fall due, and the alerts.  After each micro-batch only the trips
that it changed are judged, and those that fell due since the batch before; both lie in few partitions, however long the history."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitflow.functions import epoch_micros_to_ts, epoch_millis_to_ts, trip_block, ts_to_epoch_millis
from pitflow.sources import storage
from pitflow.sources.tables import stream_topic
from pitflow.streaming.runner import run_available

#: Minutes from loading until a trip without a dump is overdue.
LIMIT_MINUTES = 120


def trip_changes(records: DataFrame) -> DataFrame:
    """What an alert needs of each change record; tombstones and records without a commit time are left out."""
    after, op = F.col("value.after"), F.col("value.op")
    return records.filter(F.col("value.ts_ms").isNotNull()).select(
        F.col("key.trip_id").alias("trip_id"), "topic", "partition", "offset", epoch_millis_to_ts("value.ts_ms").alias("committed_at"),
        F.when(op == "c", epoch_micros_to_ts(after["load_timestamp"])).alias("loaded_at"),
        (op.eqNullSafe("d") | after["dump_timestamp"].isNotNull()).alias("ended"),
        after["equipment_id"].alias("equipment_id"), after["current_status"].alias("status"), trip_block("key.trip_id").alias("trip_block"))


def overdue_trips(changes: DataFrame, now, minutes: int = LIMIT_MINUTES) -> DataFrame:
    """Trips of which no change up to their due time, itself not after ``now``, was a delete or held a dump time.

    Truck and status are those of the last change up to then.  Trips without a load time at their insert can't be judged and are left out."""
    due = F.timestamp_add("MINUTE", F.lit(minutes), F.col("load_timestamp"))
    loads = changes.filter("loaded_at is not null").groupBy(F.col("trip_id").alias("trip")).agg(F.min("loaded_at").alias("load_timestamp"))
    loads = loads.withColumn("due_at", due).filter(F.col("due_at") <= F.lit(now))
    in_time = F.col("committed_at") <= F.col("due_at")
    last = F.max_by(F.struct("equipment_id", "status"), F.when(in_time, F.struct("committed_at", "partition", "offset")))
    trips = changes.join(loads, F.col("trip_id").eqNullSafe(F.col("trip"))).groupBy("trip_id", "trip_block", "load_timestamp", "due_at")
    judged = trips.agg(last.alias("last"), F.bool_or(in_time & F.col("ended")).alias("ended"))
    return judged.filter(~F.col("ended")).select("trip_id", "last.equipment_id", F.col("last.status").alias("last_status"), "load_timestamp", "due_at", "trip_block")


def overdue_trip_stream(spark: SparkSession, topic_path: str, folder: str, checkpoint: str, minutes: int = LIMIT_MINUTES,
                        max_files_per_trigger: int | None = None, interval: str | None = None):
    """Keep the alerts in ``folder`` up to date with the topic; read them with ``alerts``.

    The latest commit of any trip is the stream's clock, so an alert appears with the first batch that reaches its due time.  A dump
    after that doesn't withdraw it; one committed before, but delivered late, does.  The clock is stored once a batch's alerts are:
    a batch that is repeated after a failure judges the same trips again.  With ``interval`` the stream keeps running and is returned."""
    changes_path, due_path, alerts_path = (f"{folder}/{name}" for name in ("changes", "due", "alerts"))

    def judge(trips: DataFrame, now) -> None:
        storage.finish_pending(spark, alerts_path)
        trips = trips.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            blocks = [r[0] for r in trips.select("trip_block").distinct().collect()]
            in_blocks = F.col("trip_block").isin(blocks)
            known = [F.col("trip_id").eqNullSafe(F.col("judged"))]
            judged = trips.select(F.col("trip_id").alias("judged"))
            alerts = overdue_trips(storage.read_layer(spark, changes_path).filter(in_blocks).join(judged, known, "left_semi"), now, minutes)
            if storage.path_exists(spark, alerts_path):
                alerts = alerts.unionByName(storage.read_layer(spark, alerts_path).filter(in_blocks).join(judged, known, "left_anti"))
            storage.replace_partitions(spark, alerts, alerts_path, "trip_block", blocks)
        finally:
            trips.unpersist()

    def batch_fn(batch: DataFrame, _id: int) -> None:
        new = trip_changes(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            latest = new.agg(F.max(ts_to_epoch_millis("committed_at"))).first()[0]
            if latest is None:
                return
            before = storage.read_progress(spark, folder)
            clock = max(before, latest)
            storage.merge_upsert(spark, new, changes_path, ["trip_id", "topic", "partition", "offset"], "trip_block")
            due = new.filter("loaded_at is not null").select("trip_id", "trip_block", F.timestamp_add("MINUTE", F.lit(minutes), F.col("loaded_at")).alias("due_at"))
            storage.merge_upsert(spark, due.withColumn("due_date", F.to_date("due_at")), due_path, ["trip_id", "due_at"], "due_date")

            start, now = (epoch_millis_to_ts(F.lit(ms)) for ms in (before, clock))
            fell_due = storage.read_layer(spark, due_path).filter(F.col("due_date").between(F.to_date(start), F.to_date(now)) & (F.col("due_at") > start) & (F.col("due_at") <= now))
            judge(new.select("trip_id", "trip_block").union(fell_due.select("trip_id", "trip_block")).distinct(), now)
            storage.write_progress(spark, folder, clock)
        finally:
            new.unpersist()

    return run_available(stream_topic(spark, topic_path, max_files_per_trigger), checkpoint, batch_fn, interval=interval)


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts raised so far, one row for each overdue trip."""
    return storage.read_layer(spark, f"{folder}/alerts").drop("trip_block")
