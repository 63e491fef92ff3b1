"""Gold marts over silver's finished trips (rows whose status is exactly IDLE).

Both marts count distinct trips, although a trip may have several finishing rows.  Each first aggregates per
(group, trip), with map-side combine, so that the group's own sums and distinct counts see every trip once.
All results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitflow import schemas
from pitflow.functions import boundary_diff, hundredths_mean, round_div, round_ratio
from pitflow.sources.storage import written

TRUCK_KEYS = schemas.TRUCK_MART_KEY
MATERIAL_KEYS = schemas.MATERIAL_MART_KEY
#: Mart rows of a truck that its rolling mean covers.
ROLLING_ROWS = 7


def completed_trips(silver: DataFrame) -> DataFrame:
    """Finished-trip rows: status exactly IDLE (current or not)."""
    return silver.filter(F.col("current_status") == "IDLE")


def _flag(cond) -> F.Column:
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def _cycle_moments() -> list:
    c = F.col("cycle_time_minutes")
    wide = c.cast("decimal(19,0)")  # a far-off dump time's square leaves the integers
    return [F.count(c).alias("n"), F.sum(c).alias("s"), F.sum(wide * wide).cast("decimal(38,0)").alias("ss"),
            F.min(c).alias("mn"), F.max(c).alias("mx")]


def _stddev_samp(n, s, ss) -> F.Column:
    """Sample standard deviation from exact moments; NULL under two values."""
    wide = s.cast("decimal(19,0)")
    var_num = n.cast("decimal(10,0)") * ss.cast("decimal(27,0)") - wide * wide
    return F.when(n >= 2, F.round(F.sqrt(var_num.cast("double") / (n * (n - 1)).cast("double")), 2))


def truck_performance(silver: DataFrame) -> DataFrame:
    """Daily truck KPIs per operator, shift and material, with daily rank and 7-row rolling mean."""
    return truck_windows(truck_metrics(silver))


def truck_metrics(silver: DataFrame) -> DataFrame:
    """The truck mart's per-group metrics (everything but rank and rolling mean), plus the mean
    in whole hundredths (``avg_h``).  Each row depends only on silver rows of its own trip date."""
    base = completed_trips(silver)
    per_trip = base.groupBy(*TRUCK_KEYS, "trip_id").agg(
        _flag(F.col("dump_type") == "CRUSHER").alias("crusher"),
        _flag(F.col("dump_type") == "STOCKPILE").alias("stockpile"),
        *_cycle_moments(),
        F.count_if(F.col("is_anomalus_cycle_time")).alias("anomalies"),
        F.min("load_timestamp").alias("first_load"),
        F.max("dump_timestamp").alias("last_dump"),
    )
    has_trip = F.col("trip_id").isNotNull()
    n, s, ss = F.sum("n"), F.sum("s"), F.sum("ss")
    grouped = per_trip.groupBy(*TRUCK_KEYS).agg(
        F.count("trip_id").alias("total_trips"),
        F.count(F.when(has_trip & (F.col("material_type") == "ORE"), 1)).alias("ore_trips"),
        F.count(F.when(has_trip & (F.col("material_type") == "WASTE"), 1)).alias("waste_trips"),
        F.count(F.when(has_trip & (F.col("crusher") == 1), 1)).alias("crusher_trips"),
        F.count(F.when(has_trip & (F.col("stockpile") == 1), 1)).alias("stockpile_trips"),
        n.alias("n"), s.alias("s"), ss.alias("ss"),
        F.min("mn").alias("min_cycle_time_minutes"),
        F.max("mx").alias("max_cycle_time_minutes"),
        F.sum("anomalies").alias("total_anomalus_cycle_time"),
        F.min("first_load").alias("first_load"),
        F.max("last_dump").alias("last_dump"),
    )
    hours = boundary_diff("hour", "first_load", "last_dump")
    avg_h = hundredths_mean("s", "n")
    metrics = grouped.select(
        *TRUCK_KEYS, "total_trips", "ore_trips", "waste_trips", "crusher_trips", "stockpile_trips",
        (avg_h.cast("double") / 100.0).alias("avg_cycle_time_minutes"),
        "min_cycle_time_minutes", "max_cycle_time_minutes",
        _stddev_samp(F.col("n"), F.col("s"), F.col("ss")).alias("stddev_cycle_time_minutes"),
        round_ratio(F.col("total_trips"), hours).alias("trips_per_hour"),
        F.col("s").alias("total_cycle_time_minutes"),
        F.col("total_anomalus_cycle_time").cast("long").alias("total_anomalus_cycle_time"),
        avg_h.alias("avg_h"),
    )
    return metrics


def truck_windows(metrics: DataFrame) -> DataFrame:
    """Daily rank (within the date) and the truck's seven-row rolling mean over its mart rows.

    Both read the metrics more than once, so these are written first.  No task gets more than one truck's rows of one date."""
    metrics = written(metrics, "truck-metrics")
    return rolling_mean(daily_rank(metrics)).select(*schemas.TRUCK_MART.fieldNames())


def daily_rank(metrics: DataFrame) -> DataFrame:
    """Each row's rank by trips on its date, ties sharing one: one more than the date's rows with more trips.

    Rows are counted by date and number of trips first, so that only these few counts need an order."""
    counts = metrics.groupBy(F.col("trip_date").alias("day"), F.col("total_trips").alias("trips")).agg(F.count(F.lit(1)).alias("rows"))
    more = Window.partitionBy("day").orderBy(F.col("trips").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("day", "trips", (F.coalesce(F.sum("rows").over(more), F.lit(0)) + 1).alias("daily_truck_rank"))
    return metrics.join(ranks, F.col("trip_date").eqNullSafe(F.col("day")) & (F.col("total_trips") == F.col("trips"))).drop("day", "trips")


def rolling_mean(metrics: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Mean of ``avg_h`` over each row and the truck's ``rows - 1`` rows before it, in whole hundredths, as minutes.

    A truck's rows are worked out date by date.  What a date's first rows need of earlier dates is carried over: each date leaves at most its last
    ``rows - 1`` means, and those of as many dates before always suffice."""
    order = [F.col(k) for k in ("operator_id", "shift", "material_type")]
    date = Window.partitionBy("truck_id", "trip_date")
    from_end = F.row_number().over(date.orderBy(*(c.desc_nulls_first() for c in order)))
    last = metrics.select("truck_id", "trip_date", "avg_h", from_end.alias("from_end")).filter(F.col("from_end") < rows)
    last = last.groupBy("truck_id", "trip_date").agg(F.array_sort(F.collect_list(F.struct((-F.col("from_end")).alias("at"), "avg_h"))).alias("means"))
    dates_before = Window.partitionBy("truck_id").orderBy(F.col("trip_date").asc_nulls_last()).rowsBetween(1 - rows, -1)
    carried = last.select(F.col("truck_id").alias("truck"), F.col("trip_date").alias("day"),
                          F.reverse(F.flatten(F.collect_list("means").over(dates_before)))["avg_h"].alias("carried"))

    in_order = date.orderBy(*(c.asc_nulls_last() for c in order))
    frame = in_order.rowsBetween(1 - rows, 0)
    own = metrics.withColumn("own_sum", F.coalesce(F.sum("avg_h").over(frame), F.lit(0))).withColumn("own_count", F.count("avg_h").over(frame)) \
        .withColumn("missing", F.greatest(F.lit(rows) - F.row_number().over(in_order), F.lit(0)))
    both = own.join(carried, F.col("truck_id").eqNullSafe(F.col("truck")) & F.col("trip_date").eqNullSafe(F.col("day")))
    earlier = F.filter(F.slice("carried", F.lit(1), F.col("missing")), lambda h: h.isNotNull())
    total = F.col("own_sum") + F.aggregate(earlier, F.lit(0).cast("bigint"), lambda so_far, h: so_far + h)
    mean = round_div(total, F.col("own_count") + F.size(earlier))
    return both.withColumn("rolling_7d_truck_avg_minutes", mean.cast("double") / 100.0).drop("own_sum", "own_count", "missing", "truck", "day", "carried")


def material_performance(silver: DataFrame) -> DataFrame:
    """Daily material flow per pit-to-dump route with shift split and share of the day's trips."""
    return material_share(material_metrics(silver))


def material_metrics(silver: DataFrame) -> DataFrame:
    """The material mart's per-route metrics before the share of the day (depends only on silver
    rows of the route's own trip date)."""
    # One row for each trip, truck and operator of a route: repeats are gone before the route's own sums.
    parts = completed_trips(silver).groupBy(*MATERIAL_KEYS, "trip_id", "truck_id", "operator_id").agg(
        F.max(F.col("shift") == "DAY").alias("day"), F.max(F.col("shift") == "NIGHT").alias("night"),
        F.count("cycle_time_minutes").alias("n"), F.sum("cycle_time_minutes").alias("s"))
    trip = F.col("trip_id")
    return parts.groupBy(*MATERIAL_KEYS).agg(
        F.count_distinct(trip).alias("total_trips"), F.count_distinct("truck_id").alias("unique_trucks"),
        F.count_distinct("operator_id").alias("unique_operators"),
        F.count_distinct(F.when(F.col("day"), trip)).alias("day_shift_trips"),
        F.count_distinct(F.when(F.col("night"), trip)).alias("night_shift_trips"),
        F.sum("n").alias("n"), F.sum("s").alias("s"))


def material_share(combined: DataFrame) -> DataFrame:
    """Final material mart columns, with each route's share of its date's trips."""
    # A day has as many rows here as routes were used, however many trips they saw.
    day = Window.partitionBy("trip_date")
    out = combined.select(
        *MATERIAL_KEYS, "total_trips", "unique_trucks", "unique_operators",
        round_ratio(F.col("s"), F.col("n")).alias("avg_cycle_time_minutes"),
        F.col("s").alias("total_haulage_minutes"),
        "day_shift_trips", "night_shift_trips",
        round_ratio(F.col("total_trips") * 100, F.sum("total_trips").over(day)).alias("pct_of_daily_trips"),
    )
    return out.select(*schemas.MATERIAL_MART.fieldNames())


def truck_metrics_of_mart(mart: DataFrame) -> DataFrame:
    """Back from a stored truck mart to its metrics: the hundredths mean is exact in the double."""
    return mart.drop("daily_truck_rank", "rolling_7d_truck_avg_minutes").withColumn(
        "avg_h", F.round(F.col("avg_cycle_time_minutes") * 100).cast("long"))
