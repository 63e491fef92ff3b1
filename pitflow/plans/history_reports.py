"""Reports over the silver status history: finished-trip facts, point-in-time views, fleet
status, interval statistics and lifecycle checks.  Each takes the silver DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitflow.functions import boundary_diff, epoch, round_ratio, shift_of, unit_index
from pitflow.plans.gold import completed_trips


def _latest_per(df: DataFrame, keys, order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


FACT_COLUMNS = ("trip_date", "truck_id", "operator_id", "shift", "pit_location", "dump_location", "dump_type",
                "material_type", "load_timestamp", "dump_timestamp", "cycle_time_minutes", "is_anomalus_cycle_time")


def finished_trip_facts(silver: DataFrame) -> DataFrame:
    """One row per finished trip: its latest IDLE row, with the number of IDLE rows it has.
    An aggregate (latest row by valid_from, and a count) combines map-side, so a trip with many
    re-sent IDLE rows is never gathered into one window."""
    idle = completed_trips(silver)
    latest = idle.groupBy("trip_id").agg(
        F.max_by(F.struct(*FACT_COLUMNS), F.col("valid_from")).alias("f"),
        F.count(F.lit(1)).alias("idle_rows"))
    return latest.select("trip_id", *[F.col(f"f.{c}").alias(c) for c in FACT_COLUMNS], "idle_rows")


def trip_status_as_of(silver: DataFrame, at: str) -> DataFrame:
    """Each trip's status at moment ``at``: the interval containing it (highest status order,
    then latest start, then greatest status text when several do)."""
    t = F.lit(at).cast("timestamp_ntz")
    live = silver.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    chosen = _latest_per(live, ["trip_id"], [F.col("status_order").desc(), F.col("valid_from").desc(),
                                             F.col("current_status").desc_nulls_last()])
    return chosen.select("trip_id", "current_status", "status_order", "truck_id", "valid_from", "valid_to")


def fleet_current_status(silver: DataFrame) -> DataFrame:
    """Per truck, its latest trip (by load time, then trip id) and that trip's current row."""
    loaded = silver.filter(F.col("load_timestamp").isNotNull())
    latest = loaded.groupBy("truck_id").agg(
        F.max(F.struct("load_timestamp", "trip_id")).alias("m")
    ).select("truck_id", F.col("m.trip_id").alias("trip_id"), F.col("m.load_timestamp").alias("load_timestamp"))
    current = silver.filter(F.col("is_current")).select("trip_id", "current_status", "valid_from")
    return latest.join(current, "trip_id", "left").select("truck_id", "trip_id", "load_timestamp",
                                                          "current_status", "valid_from")


def open_trips(silver: DataFrame, at: str) -> DataFrame:
    """Trips whose current status is anything but IDLE, with hour boundaries spent in it by ``at``."""
    t = F.lit(at).cast("timestamp_ntz")
    cur = silver.filter(F.col("is_current") & ~F.col("current_status").eqNullSafe(F.lit("IDLE")))
    return cur.select("trip_id", "current_status", "truck_id", "valid_from",
                      boundary_diff("hour", F.col("valid_from"), t).alias("hours_open"))


def cycle_time_anomalies(silver: DataFrame) -> DataFrame:
    """Finished-trip rows whose load-to-dump time exceeded the anomaly limit."""
    return silver.filter(F.col("is_anomalus_cycle_time")).select(
        "trip_id", "truck_id", "operator_id", "trip_date", "shift", "load_timestamp", "dump_timestamp",
        "cycle_time_minutes")


def truck_status_time(silver: DataFrame) -> DataFrame:
    """Minutes each truck spent in each status per day."""
    return silver.groupBy("truck_id", "trip_date", "current_status").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("status_duration_minutes").alias("total_minutes"))


def status_duration_stats(silver: DataFrame) -> DataFrame:
    """Duration statistics of each status across all trips."""
    d = F.col("status_duration_minutes")
    agg = silver.groupBy("current_status").agg(
        F.count(F.lit(1)).alias("intervals"), F.count(d).alias("closed_intervals"), F.sum(d).alias("s"),
        F.min(d).alias("min_minutes"), F.max(d).alias("max_minutes"),
        F.count_if(d < 0).alias("negative_intervals"))
    return agg.select("current_status", "intervals", "closed_intervals",
                      round_ratio(F.col("s"), F.col("closed_intervals")).alias("avg_minutes"),
                      "min_minutes", "max_minutes", "negative_intervals")


def status_transition_counts(silver: DataFrame) -> DataFrame:
    """How often each status follows each other within a trip, in interval order."""
    w = Window.partitionBy("trip_id").orderBy(F.col("status_order").asc(), F.col("valid_from").asc(),
                                              F.col("current_status").asc_nulls_first())
    steps = silver.select(F.lag("current_status").over(w).alias("from_status"),
                          F.col("current_status").alias("to_status"))
    return steps.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def lifecycle_check(silver: DataFrame) -> DataFrame:
    """Rows where a trip skips, repeats or leaves LOADING-HAULING-DUMPING-IDLE in time order."""
    w = Window.partitionBy("trip_id").orderBy(F.col("valid_from").asc(), F.col("status_order").asc(),
                                              F.col("current_status").asc_nulls_first())
    df = silver.withColumn("prev_status_order", F.lag("status_order", 1, 0).over(w).cast("int"))
    return df.filter(F.col("status_order") != F.col("prev_status_order") + 1).select(
        "trip_id", "current_status", "status_order", "prev_status_order", "valid_from")


def silver_duplicate_surrogate_keys(silver: DataFrame) -> DataFrame:
    """Surrogate keys held by more than one row (e.g. IDLE re-sent with a corrected dump time)."""
    return (silver.filter(F.col("surrogate_key").isNotNull()).groupBy("surrogate_key")
            .agg(F.min("trip_id").alias("trip_id"), F.min("current_status").alias("current_status"),
                 F.count(F.lit(1)).alias("copies"), F.min("valid_from").alias("first_valid_from"),
                 F.max("valid_from").alias("last_valid_from"))
            .filter(F.col("copies") >= 2))


def corrected_dump_times(silver: DataFrame) -> DataFrame:
    """Trips whose IDLE status was re-sent, and how far the dump time moved."""
    agg = completed_trips(silver).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("idle_rows"), F.min("dump_timestamp").alias("min_dump_timestamp"),
        F.max("dump_timestamp").alias("max_dump_timestamp"))
    return agg.filter(F.col("idle_rows") >= 2).withColumn(
        "shift_seconds", F.timestamp_diff("SECOND", F.col("min_dump_timestamp"), F.col("max_dump_timestamp")))


def hourly_fleet_status_counts(silver: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Trips in each status at every hour H of [first_hour, last_hour] (valid_from <= H < valid_to).

    A trip's intervals of one status never overlap (they are consecutive in interval order), so
    counting intervals counts distinct trips.  Instead of expanding every interval into its hours,
    each interval adds +1 at its first covered hour and -1 after its last; a running sum per status
    over the (calendar-bounded) event hours gives constant segments, and only segments with trips
    are expanded to hours - output-sized work, however long intervals are.
    """
    lo = unit_index(F.lit(first_hour).cast("timestamp_ntz"), "hour")
    hi = unit_index(F.lit(last_hour).cast("timestamp_ntz"), "hour") + 1
    # First whole hour at or after a time: floor(t - 1 microsecond) + 1.
    def ceil_hour(ts):
        return unit_index(F.timestamp_add("MICROSECOND", F.lit(-1), ts), "hour") + 1
    start = F.greatest(ceil_hour(F.col("valid_from")), lo)
    end = F.least(F.coalesce(ceil_hour(F.col("valid_to")), hi), hi)
    spans = silver.select("current_status", start.alias("h0"), end.alias("h1")).filter(F.col("h0") < F.col("h1"))
    events = spans.select("current_status", F.explode(F.array(
        F.struct(F.col("h0").alias("h"), F.lit(1).alias("d")),
        F.struct(F.col("h1").alias("h"), F.lit(-1).alias("d")))).alias("e"))
    deltas = events.groupBy("current_status", F.col("e.h").alias("h")).agg(F.sum("e.d").alias("d"))
    w = Window.partitionBy("current_status").orderBy("h")
    segments = deltas.select("current_status", "h",
                             F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("trips"),
                             F.lead("h").over(w).alias("next_h")).filter(F.col("trips") > 0)
    hours = segments.select("current_status", "trips",
                            F.explode(F.sequence(F.col("h"), F.col("next_h") - 1)).alias("hi"))
    return hours.select(F.timestamp_add("HOUR", F.col("hi"), epoch()).alias("hour_start"), "current_status",
                        F.col("trips").cast("long").alias("trips"))


TRIP_ATTRIBUTES = ("truck_id", "operator_id", "pit_location", "dump_location", "material_type")


def trip_attribute_changes(silver: DataFrame) -> DataFrame:
    """Trips whose status changes disagree on a trip attribute after cleaning (a truck, operator,
    pit, dump site or material that changed mid-trip): one row per trip and attribute with the
    number of distinct non-NULL values and the smallest and largest of them.  The attributes are
    unpivoted first, so one single-distinct aggregate serves all five."""
    long = silver.select("trip_id", *TRIP_ATTRIBUTES).unpivot(
        "trip_id", list(TRIP_ATTRIBUTES), "attribute", "value")
    agg = long.filter(F.col("value").isNotNull()).groupBy("trip_id", "attribute").agg(
        F.count_distinct("value").alias("distinct_values"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    return agg.filter(F.col("distinct_values") > 1)


def cross_shift_trips(silver: DataFrame) -> DataFrame:
    """Finished trips dumped in another shift or on another date than they were loaded, for
    shift hand-over accounting (the marts count such a trip in its load shift only)."""
    facts = finished_trip_facts(silver).filter(F.col("load_timestamp").isNotNull()
                                               & F.col("dump_timestamp").isNotNull())
    dump_shift = shift_of("dump_timestamp")
    dump_date = F.to_date("dump_timestamp")
    return facts.filter((dump_shift != F.col("shift")) | (dump_date != F.col("trip_date"))).select(
        "trip_id", "truck_id", "trip_date", F.col("shift").alias("load_shift"), dump_date.alias("dump_date"),
        dump_shift.alias("dump_shift"), "cycle_time_minutes")
