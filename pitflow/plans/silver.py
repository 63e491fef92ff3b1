"""Silver: bronze changes -> cleaned type-2 status history.

Each status change becomes an interval ``[valid_from, valid_to)``; ``valid_to`` is the next
change of the same trip in status order.  Late changes restate every interval of their trip:
the stored rows of each touched trip are pooled with the new rows and recomputed, with no
lateness limit, so the state lives in the silver table rather than in a streaming state store.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitflow import schemas
from pitflow.functions import (boundary_diff, classify_contains, clean_string, cycle_anomaly, cycle_time,
                               shift_of, status_order, surrogate_key)
from pitflow.sources import storage

PARTITION_COL = "valid_date"


def pool_order() -> list:
    """Among pooled copies of one silver key: the later run wins, then the later ingest."""
    return [F.col("dbt_timestamp").desc(), F.col("ingested_at").desc()]


def silver_base(bronze: DataFrame, run_ts) -> DataFrame:
    """Clean bronze rows into silver's stored per-change columns, stamped with the run time."""
    return bronze.select(
        "trip_id", "current_status",
        status_order("current_status").alias("status_order"),
        clean_string("equipment_id").alias("truck_id"),
        "operator_id",
        clean_string("source_location_id").alias("pit_location"),
        clean_string("destination_location_id").alias("dump_location"),
        clean_string("material_type").alias("material_type"),
        "load_timestamp", "dump_timestamp",
        F.col("event_timestamp").alias("valid_from"),
        "ingested_at",
        F.lit(run_ts).cast("timestamp_ntz").alias("dbt_timestamp"),
    )


def interval_window() -> Window:
    """Per trip, in status order, then time, then status text (NULL first)."""
    return Window.partitionBy("trip_id").orderBy(F.col("status_order").asc(), F.col("valid_from").asc(),
                                                 F.col("current_status").asc_nulls_first())


def scd2_history(base: DataFrame) -> DataFrame:
    """Derive validity intervals and trip metrics; one output row per input row."""
    return with_metrics(base.withColumn("valid_to", F.lead("valid_from").over(interval_window())))


def with_metrics(intervals: DataFrame) -> DataFrame:
    """Silver's columns from the stored per-change columns and ``valid_to``; each row depends only on itself."""
    return intervals.select(
        surrogate_key("trip_id", "current_status").alias("surrogate_key"),
        "trip_id", "current_status", "status_order", "truck_id", "operator_id", "pit_location",
        "dump_location",
        classify_contains("dump_location").alias("dump_type"),
        "material_type", "load_timestamp", "dump_timestamp",
        F.to_date("load_timestamp").alias("trip_date"),
        shift_of("load_timestamp").alias("shift"),
        "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        boundary_diff("minute", "valid_from", "valid_to").alias("status_duration_minutes"),
        cycle_time("current_status", "load_timestamp", "dump_timestamp").alias("cycle_time_minutes"),
        cycle_anomaly("current_status", "load_timestamp", "dump_timestamp").alias("is_anomalus_cycle_time"),
        "ingested_at", "dbt_timestamp",
    )


def silver_full(bronze: DataFrame, run_ts) -> DataFrame:
    """Silver from a complete bronze table (bronze is already unique on silver's key)."""
    return scd2_history(silver_base(bronze, run_ts))


#: What happens to a trip's rows: they stay as stored, are worked out anew, or are dropped.
AS_STORED, RESTATED, DROPPED = 0, 1, 2


def restate(new_base: DataFrame, stored: DataFrame | None = None, marks: DataFrame | None = None, keep: Column | None = None) -> DataFrame:
    """Rows ``stored`` in silver and new ones -> silver with the table's partition column.

    A trip with new rows gets one row per key (later run, then later ingest wins) and recomputed intervals; other trips keep theirs.  ``marks``
    (``trip_id``, ``fate``) names further trips to restate, or to drop altogether.  Of a restated trip's stored rows those that ``keep`` selects count.

    Marks travel as rows of their own, so that one shuffle by trip serves everything, however many trips there are.  Columns that follow
    from a row's other columns aren't shuffled but worked out again."""
    if stored is None and marks is None:
        return with_partition(scd2_history(storage.keep_latest(new_base, schemas.SILVER_KEY, pool_order(), ["trip_id"])))
    rows = new_base.select(*schemas.SILVER_BASE_COLUMNS, F.lit(RESTATED).alias("fate"), F.lit(True).alias("counts"))
    if stored is None:
        rows = rows.withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    else:
        counts = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
        old = stored.select(*schemas.SILVER_BASE_COLUMNS, F.lit(AS_STORED).alias("fate"), counts.alias("counts"), "valid_to")
        rows = old.unionByName(rows, allowMissingColumns=True)
    if marks is not None:
        rows = rows.unionByName(marks, allowMissingColumns=True)
    dealt = storage.deal(rows, "trip_id").withColumn("trip_fate", F.max("fate").over(Window.partitionBy("trip_id")))
    left = dealt.filter(F.col("counts").isNotNull() & ((F.col("trip_fate") == AS_STORED) | ((F.col("trip_fate") == RESTATED) & F.col("counts"))))
    unique = storage.first_rows(left, schemas.SILVER_KEY, pool_order())
    next_change = F.lead("valid_from").over(interval_window())
    valid_to = F.when(F.col("trip_fate") == AS_STORED, F.col("valid_to")).otherwise(next_change)
    return with_partition(with_metrics(unique.withColumn("valid_to", valid_to)))


def marked(trips: DataFrame, fate: int) -> DataFrame:
    return trips.select("trip_id", F.lit(fate).alias("fate"))


def with_partition(silver: DataFrame) -> DataFrame:
    """Silver is stored by the date a status began, a function of its key: a load run changes the few dates that its trips were under way on."""
    return silver.withColumn(PARTITION_COL, F.to_date("valid_from"))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_layer(spark, path, schemas.SILVER_COLUMNS)


def restate_trips(spark: SparkSession, path: str, trips: DataFrame, new_base: DataFrame, keep: Column | None = None,
                  dropped: DataFrame | None = None) -> None:
    """Work out the history of some trips anew, from their stored rows (those that ``keep`` selects, if given) and ``new_base``, and put it in place.
    Rows of the ``dropped`` trips are removed, new ones too.

    Only the dates that hold rows of these trips are written again; other trips' rows there stay as they are."""
    stored = storage.read_layer(spark, path)
    marks = marked(trips, RESTATED) if keep is not None else None  # a trip may have lost rows and got no new one
    if dropped is not None:
        trips = trips.select("trip_id").union(dropped.select("trip_id"))
        marks = marked(dropped, DROPPED) if marks is None else marks.union(marked(dropped, DROPPED))
    held = stored.join(trips, "trip_id", "left_semi").select(PARTITION_COL).union(with_partition(new_base).select(PARTITION_COL))
    dates = [r[0] for r in held.distinct().collect()]  # one value per calendar day
    if not dates:
        return
    inside = stored.filter(storage.in_partitions(PARTITION_COL, dates))
    storage.replace_partitions(spark, restate(new_base, inside, marks, keep), path, PARTITION_COL, dates, rebalance=False)


def upsert_silver(spark: SparkSession, new_base: DataFrame, path: str, report_dates: bool = False, dropped: DataFrame | None = None) -> list:
    """Restate every trip present in ``new_base`` and put the result in place, without any row of the ``dropped`` trips.

    With ``report_dates`` it returns the trip dates whose rows may have changed: those of the trips' stored rows
    and of the new rows (restated rows are a subset of both), for refreshing marts kept by date."""
    storage.finish_pending(spark, path)
    stored = storage.path_exists(spark, path)
    if not stored:
        first = restate(new_base, marks=None if dropped is None else marked(dropped, DROPPED))
        storage.replace_partitions(spark, first, path, PARTITION_COL, [], rebalance=False)
        return _trip_dates(storage.read_layer(spark, path)) if report_dates else []
    # The new rows feed several steps (their trips, the pool, their dates): keep them for the run.
    new_base = new_base.persist(StorageLevel.MEMORY_AND_DISK)
    trips = new_base.select("trip_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = trips if dropped is None else trips.union(dropped.select("trip_id"))
        before = storage.read_layer(spark, path).join(changed, "trip_id", "left_semi")
        # Both date columns are read before the table changes.
        dates = _trip_dates(new_base.select("load_timestamp").union(before.select("load_timestamp"))) if report_dates else []
        restate_trips(spark, path, trips, new_base, dropped=dropped)
    finally:
        trips.unpersist()
        new_base.unpersist()
    return dates


def _trip_dates(rows: DataFrame) -> list:
    """The dates on which the rows' trips were loaded, NULL last; one value per calendar day."""
    dates = [r[0] for r in rows.select(F.to_date("load_timestamp")).distinct().collect()]
    return sorted(dates, key=lambda d: (d is None, d))


def load_silver(spark: SparkSession, bronze_path: str, path: str, run_ts) -> None:
    """One incremental silver run: bronze rows past silver's high-water mark, restated by trip."""
    mark = storage.high_water_mark(spark, path)
    new_rows = storage.past_mark(storage.read_layer(spark, bronze_path, schemas.BRONZE_COLUMNS), mark)
    upsert_silver(spark, silver_base(new_rows, run_ts), path)
