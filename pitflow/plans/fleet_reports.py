"""Fleet performance reports over silver's finished trips (rows whose status is exactly IDLE).

Distinct counts use Spark's distinct aggregation, which first combines on (group, value) and so
splits a hot group (one busy day or truck) across tasks before the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitflow.functions import floor_div, round_ratio, truncate_ts, ts_to_epoch_micros
from pitflow.plans.gold import completed_trips


def _anomalous_trips():
    return F.count_distinct(F.when(F.col("is_anomalus_cycle_time"), F.col("trip_id"))).alias("anomalous_trips")


def _avg_cycle():
    c = F.col("cycle_time_minutes")
    return round_ratio(F.sum(c), F.count(c)).alias("avg_cycle_time_minutes")


def daily_top_trucks(silver: DataFrame, top: int = 3) -> DataFrame:
    """The busiest trucks of each day by finished trips; ties share a rank, so a day can hold
    more than ``top`` rows."""
    per = (completed_trips(silver).filter(F.col("trip_date").isNotNull())
           .groupBy("trip_date", "truck_id").agg(F.count_distinct("trip_id").alias("finished_trips")))
    w = Window.partitionBy("trip_date").orderBy(F.col("finished_trips").desc())
    return per.withColumn("rank_in_day", F.rank().over(w)).filter(F.col("rank_in_day") <= top)


def shift_daily_summary(silver: DataFrame) -> DataFrame:
    """Per day and shift: finished trips, active trucks and operators, mean cycle, anomalies."""
    return completed_trips(silver).groupBy("trip_date", "shift").agg(
        F.count_distinct("trip_id").alias("finished_trips"), F.count_distinct("truck_id").alias("trucks"),
        F.count_distinct("operator_id").alias("operators"), _avg_cycle(), _anomalous_trips())


def operator_daily_performance(silver: DataFrame) -> DataFrame:
    """Per operator and day: finished trips, trucks driven, total and mean cycle, anomalies."""
    c = F.col("cycle_time_minutes")
    return completed_trips(silver).groupBy("trip_date", "operator_id").agg(
        F.count_distinct("trip_id").alias("finished_trips"), F.count_distinct("truck_id").alias("trucks"),
        F.sum(c).alias("total_cycle_time_minutes"), _avg_cycle(), _anomalous_trips())


def route_cycle_summary(silver: DataFrame) -> DataFrame:
    """Whole-period cycle statistics per pit, dump site and material."""
    return completed_trips(silver).groupBy("pit_location", "dump_location", "material_type").agg(
        F.count_distinct("trip_id").alias("finished_trips"), _avg_cycle(),
        F.max("cycle_time_minutes").alias("max_cycle_time_minutes"), _anomalous_trips())


def hourly_finished_trips(silver: DataFrame) -> DataFrame:
    """Finished trips per hour of dumping, and how many of them hauled ore."""
    idle = completed_trips(silver).filter(F.col("dump_timestamp").isNotNull())
    return idle.groupBy(truncate_ts("dump_timestamp", "hour").alias("dump_hour")).agg(
        F.count_distinct("trip_id").alias("finished_trips"),
        F.count_distinct(F.when(F.col("material_type") == "ORE", F.col("trip_id"))).alias("ore_trips"))


def truck_trips_7day_window(silver: DataFrame) -> DataFrame:
    """Finished trips per truck per day, with the distinct trips of that day and the six before.

    A trip finished on several dates counts once in a window.  It enters the total on each of its dates and leaves
    after seven days, or on its next date if that comes first; a running sum of those steps over
    the truck's days gives every total."""
    done = completed_trips(silver).filter(F.col("trip_date").isNotNull()).select("truck_id", "trip_id", "trip_date").distinct()
    counted = F.col("trip_id").isNotNull().cast("int")
    following = F.lead("trip_date").over(Window.partitionBy("truck_id", "trip_id").orderBy("trip_date"))
    stays = done.withColumn("leaves", F.least(F.date_add("trip_date", 7), following))
    steps = stays.select("truck_id", F.explode(F.array(
        F.struct(F.col("trip_date").alias("day"), counted.alias("step"), counted.alias("finished"), F.lit(True).alias("worked")),
        F.struct(F.col("leaves").alias("day"), (-counted).alias("step"), F.lit(0).alias("finished"), F.lit(False).alias("worked")))).alias("s"))
    days = steps.groupBy("truck_id", F.col("s.day").alias("trip_date")).agg(
        F.sum("s.step").alias("step"), F.sum("s.finished").alias("finished_trips"), F.max("s.worked").alias("worked"))
    total = F.sum("step").over(Window.partitionBy("truck_id").orderBy("trip_date"))
    return days.withColumn("trips_7d", total).filter("worked").select("truck_id", "trip_date", "finished_trips", "trips_7d")


def approx_daily_distinct_counts(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct finished trips, trucks and operators per day."""
    return completed_trips(silver).groupBy("trip_date").agg(
        F.approx_count_distinct("trip_id", rsd).alias("trips"),
        F.approx_count_distinct("truck_id", rsd).alias("trucks"),
        F.approx_count_distinct("operator_id", rsd).alias("operators"))


def cycle_time_percentiles_approx(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile cycle minutes per truck (rank error <= n/accuracy)."""
    c = F.col("cycle_time_minutes")
    rows = completed_trips(silver).filter(c.isNotNull())
    agg = rows.groupBy("truck_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy).alias("p"))
    return agg.select("truck_id", "n", F.col("p")[0].cast("long").alias("p50"),
                      F.col("p")[1].cast("long").alias("p90"), F.col("p")[2].cast("long").alias("p99"))


def cycle_time_median(silver: DataFrame) -> DataFrame:
    """Exact median cycle minutes per day and dump type (mean of the middle two for even n).
    Spark's exact percentile keeps a value->count map per group, sized by distinct minutes."""
    c = F.col("cycle_time_minutes")
    rows = completed_trips(silver).filter(c.isNotNull())
    return rows.groupBy("trip_date", "dump_type").agg(F.count(F.lit(1)).alias("n"),
                                                       F.median(c).cast("double").alias("median_minutes"))


def cycle_time_histogram(silver: DataFrame, width: int = 10) -> DataFrame:
    """Cycle-time distribution in ``width``-minute buckets per dump type (floor, negatives kept)."""
    c = F.col("cycle_time_minutes")
    rows = completed_trips(silver).filter(c.isNotNull())
    bucket = floor_div(c, F.lit(width)) * width
    return rows.groupBy("dump_type", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("row_count"))


def truck_work_sessions(facts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each truck's finished trips, by load time, grouped into work sessions: a trip starts a new one when it loads more than
    ``gap_minutes`` after every earlier trip of the truck has dumped.  Trips without a load or dump time are left out.

    One truck may carry a large share of all trips, so trips are compared within (truck, day); what earlier days
    add is one row per truck and day: the latest dump so far."""
    trips = facts.filter(F.col("load_timestamp").isNotNull() & F.col("dump_timestamp").isNotNull()).select(
        "truck_id", "trip_id", F.to_date("load_timestamp").alias("day"), "load_timestamp", "dump_timestamp")
    earlier_days = Window.partitionBy("truck").orderBy("of_day").rowsBetween(Window.unboundedPreceding, -1)
    days = trips.groupBy(F.col("truck_id").alias("truck"), F.col("day").alias("of_day")).agg(F.max("dump_timestamp").alias("last_dump"))
    days = days.select("truck", "of_day", F.max("last_dump").over(earlier_days).alias("dumped_before"))
    trips = trips.join(days, F.col("truck_id").eqNullSafe(F.col("truck")) & (F.col("day") == F.col("of_day")))

    today = Window.partitionBy("truck_id", "day").orderBy("load_timestamp", "trip_id")
    dumped = F.greatest("dumped_before", F.max("dump_timestamp").over(today.rowsBetween(Window.unboundedPreceding, -1)))
    gap = ts_to_epoch_micros("load_timestamp") - ts_to_epoch_micros(dumped)
    starts = (dumped.isNull() | (gap > gap_minutes * 60_000_000)).cast("int")
    part = F.sum("starts").over(today.rowsBetween(Window.unboundedPreceding, 0))
    # Part 0 of a day goes on with the session of the day before.
    parts = trips.withColumn("starts", starts).withColumn("part", part).groupBy("truck_id", "day", "part").agg(
        F.min("load_timestamp").alias("first_load"), F.max("dump_timestamp").alias("last_dump"), F.count(F.lit(1)).alias("trips"))
    session = F.sum((F.col("part") > 0).cast("int")).over(Window.partitionBy("truck_id").orderBy("day", "part"))
    return parts.withColumn("session", session).groupBy("truck_id", "session").agg(
        F.min("first_load").alias("session_start"), F.max("last_dump").alias("session_end"), F.sum("trips").alias("trips")).drop("session")


def truck_daily_utilisation(facts: DataFrame) -> DataFrame:
    """How much of each day every truck was under way with a load; time that several trips cover counts once."""
    midnight = lambda day: F.col(day).cast("timestamp_ntz")
    trips = facts.filter(F.col("dump_timestamp") > F.col("load_timestamp")).select(
        "truck_id", "load_timestamp", "dump_timestamp",
        F.explode(F.sequence(F.to_date("load_timestamp"), F.to_date("dump_timestamp"))).alias("busy_date")).withColumn("next_date", F.date_add("busy_date", 1))
    parts = trips.select("truck_id", "busy_date", ts_to_epoch_micros(F.greatest("load_timestamp", midnight("busy_date"))).alias("start"),
                         ts_to_epoch_micros(F.least("dump_timestamp", midnight("next_date"))).alias("end")).filter("end > start")
    earlier = Window.partitionBy("truck_id", "busy_date").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(earlier)))
    days = parts.withColumn("new", new).groupBy("truck_id", "busy_date").agg(
        F.count(F.lit(1)).alias("trips"), floor_div(F.sum("new"), F.lit(1_000_000)).cast("bigint").alias("busy_seconds"))
    return days.withColumn("utilisation_pct", round_ratio(F.col("busy_seconds") * 100, F.lit(86_400)))
