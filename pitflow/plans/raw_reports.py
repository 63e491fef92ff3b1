"""Reports over the raw table itself: rejected rows, redeliveries, load runs, payload drift,
heavy-hitter trucks and tonnage from the payload weight field."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitflow import schemas
from pitflow.functions import clean_string, cycle_time, status_order, ts_to_epoch_micros
from pitflow.plans.bronze import bronze_order, live_changes, parse_raw, typed_changes
from pitflow.sources.storage import deal_counted


def classify_raw_rows(raw: DataFrame) -> DataFrame:
    """Every raw row with the reason bronze drops it, or 'kept'.  Reasons, first match wins:
    tombstone, no_trip_id, deleted, no_deleted_flag, superseded (another copy wins its key).

    Copies of one change may be a large share of all rows, so no step gathers a key's rows in
    order: identical copies are counted by a hash aggregate, each key's winner comes from a
    max aggregate (both combine map-side), and the two meet in a join that adaptive execution
    splits when one key is hot.  Each counted group is then expanded back to its rows."""
    parsed = parse_raw(raw)
    v = F.col("p.value")
    reason = (F.when(v.isNull(), "tombstone")
              .when(F.col("p.value.trip_id").isNull(), "no_trip_id")
              .when(F.col("p.value.__deleted") == "true", "deleted")
              .when(F.col("p.value.__deleted").isNull(), "no_deleted_flag"))
    trip = F.coalesce(F.col("p.key.trip_id"), F.col("p.value.trip_id"))
    dropped = parsed.filter(reason.isNotNull()).select(
        "file_name", "row_number", "ingested_at", trip.alias("trip_id"), reason.alias("reason"))
    typed = typed_changes(live_changes(parsed))
    rank = F.struct("ingested_at", "source_file", "source_row_number")
    copies = typed.groupBy(*schemas.BRONZE_KEY, "ingested_at", "source_file", "source_row_number").agg(
        F.count(F.lit(1)).alias("copies"))
    winners = typed.groupBy(*[F.col(k).alias(f"w_{k}") for k in schemas.BRONZE_KEY]).agg(
        F.max(rank).alias("winner"))
    on = [copies[k].eqNullSafe(winners[f"w_{k}"]) for k in schemas.BRONZE_KEY]
    joined = copies.join(winners, on, "inner").withColumn("is_winner", rank == F.col("winner"))
    rows = joined.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    ranked = rows.select(
        F.col("source_file").alias("file_name"), F.col("source_row_number").alias("row_number"), "ingested_at",
        "trip_id", F.when(F.col("is_winner") & (F.col("copy") == 1), "kept").otherwise("superseded").alias("reason"))
    return dropped.unionByName(ranked)


def raw_rejected_rows(raw: DataFrame) -> DataFrame:
    """Quarantine list: raw rows that give no bronze row, with the reason."""
    return classify_raw_rows(raw).filter(F.col("reason") != "kept")


def raw_rejects_by_reason(raw: DataFrame) -> DataFrame:
    """Raw row counts by outcome (kept or the reject reason); they sum to the raw row count."""
    return classify_raw_rows(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))


def redelivered_raw_changes(raw: DataFrame) -> DataFrame:
    """Raw payload texts held by two or more rows (redelivered or reloaded change records).  Only those that repeat are parsed."""
    repeated = raw.groupBy("raw_payload").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"),
    ).filter(F.col("copies") >= 2)
    return parse_raw(repeated).filter(F.col("p.value").isNotNull()).select(
        "raw_payload", "p.value.trip_id", "p.value.current_status", "copies", "files", "first_ingested_at", "last_ingested_at")


def landing_hour(file_name) -> F.Column:
    """The yyyy/MM/dd/HH folder of a landed file name, as a timestamp."""
    parts = F.regexp_extract(file_name, r"/(\d{4}/\d{2}/\d{2}/\d{2})/", 1)
    return F.to_timestamp_ntz(F.nullif(parts, F.lit("")), F.lit("yyyy/MM/dd/HH"))


def ingest_batches_summary(raw: DataFrame, late_hours: int = 3) -> DataFrame:
    """One line per load run: records, files, files landed more than ``late_hours`` before the
    run, and the span of landing hours loaded."""
    df = raw.select("ingested_at", "file_name", landing_hour(F.col("file_name")).alias("hour"))
    late = F.timestamp_add("HOUR", F.lit(late_hours), F.col("hour")) < F.col("ingested_at")
    return df.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("file_name").alias("files"),
        F.count_distinct(F.when(late, F.col("file_name"))).alias("late_files"),
        F.min("hour").alias("min_landing_hour"), F.max("hour").alias("max_landing_hour"))


def payload_field_drift(raw: DataFrame) -> DataFrame:
    """Member names of the payload's value object with how often they appear, how often non-null,
    and when each was first and last loaded - to catch source schema changes."""
    value_json = F.get_json_object(F.col("raw_payload"), "$.value")
    members = F.from_json(value_json, "map<string,string>")
    df = raw.select("ingested_at", members.alias("m")).filter(F.col("m").isNotNull())
    fields = df.select("ingested_at", F.explode("m").alias("field_name", "v"))
    return fields.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records"), F.count("v").alias("non_null_records"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))


def valued_records(raw: DataFrame) -> DataFrame:
    """Raw rows whose payload value is not null (tombstones excluded), parsed."""
    return parse_raw(raw).filter(F.col("p.value").isNotNull())


def truck_record_counts(raw: DataFrame) -> DataFrame:
    """Raw change records per cleaned truck id (records with a non-null value)."""
    parsed = valued_records(raw)
    return parsed.groupBy(clean_string(F.col("p.value.equipment_id")).alias("truck_id")).agg(
        F.count(F.lit(1)).alias("est_records"))


def frequent_trucks(raw: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Trucks producing at least ``min_share`` of all raw change records.  Exact counts: a per-truck hash aggregate
    combines map-side, so even a very hot truck costs one small shuffle, and the total is the sum over the trucks."""
    total = F.sum("est_records").over(Window.partitionBy())  # one row for each truck
    return (truck_record_counts(raw).withColumn("share", F.col("est_records") / total.cast("double"))
            .filter(F.col("truck_id").isNotNull() & (F.col("share") >= min_share)))


def daily_tonnage_by_pit(raw: DataFrame) -> DataFrame:
    """Hauled tonnes per load date, pit and material, from each trip's latest IDLE record that
    carries the payload weight (a field the source added mid-period)."""
    typed = typed_changes(live_changes(parse_raw(raw)), extra_fields=("payload_tonnes",))
    idle = typed.filter(F.col("current_status") == "IDLE")
    w = Window.partitionBy("trip_id").orderBy(F.col("event_timestamp").desc(), *bronze_order())
    chosen = (idle.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
              .filter(F.col("payload_tonnes").isNotNull()))
    return chosen.groupBy(F.to_date("load_timestamp").alias("load_date"),
                          clean_string("source_location_id").alias("pit_location"),
                          clean_string("material_type").alias("material_type")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("payload_tonnes").alias("total_tonnes")
    ).withColumn("avg_tonnes", F.col("total_tonnes") / F.col("trips"))


def deleted_trips_in_marts(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Trips deleted at the source that still count as finished in silver (deletes never reach
    bronze, so the marts keep them)."""
    parsed = parse_raw(raw).filter(F.col("p.value.__deleted") == "true")
    deleted = parsed.groupBy(F.col("p.value.trip_id").alias("trip_id")).agg(
        F.max("ingested_at").alias("deleted_ingested_at")).filter(F.col("trip_id").isNotNull())
    idle = silver.filter(F.col("current_status") == "IDLE").join(deleted, "trip_id")
    latest = F.max_by(F.struct("truck_id", "trip_date", "cycle_time_minutes"), "valid_from").alias("latest")
    return idle.groupBy("trip_id", "deleted_ingested_at").agg(latest).select("trip_id", "deleted_ingested_at", "latest.*")


def late_change_report(bronze: DataFrame, lateness_minutes: int = 120) -> DataFrame:
    """Bronze changes loaded more than ``lateness_minutes`` after they happened, with the lag."""
    lag_us = ts_to_epoch_micros("ingested_at") - ts_to_epoch_micros("event_timestamp")
    late = bronze.filter(lag_us > F.lit(lateness_minutes * 60_000_000))
    return late.select("trip_id", "current_status", "event_timestamp", "ingested_at",
                       F.floor(lag_us / F.lit(60_000_000)).cast("long").alias("lag_minutes"))


def out_of_order_arrivals(bronze: DataFrame) -> DataFrame:
    """Bronze changes loaded after a later status of the same trip had already been loaded.
    A range frame over ingest time (strictly earlier rows) gives the highest status seen before."""
    df = bronze.withColumn("status_order", status_order("current_status")) \
        .withColumn("__t", ts_to_epoch_micros("ingested_at"))
    w = Window.partitionBy("trip_id").orderBy("__t").rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("overtaken_by", F.max("status_order").over(w))
    return df.filter((F.col("status_order") > 0) & (F.col("overtaken_by") > F.col("status_order"))).select(
        "trip_id", "current_status", "event_timestamp", "ingested_at", F.col("overtaken_by").cast("int"))



def finished_changes(raw: DataFrame) -> DataFrame:
    """Every landed change to IDLE, copies included, with what a truck's daily figures need and ``at``, by which the greatest one is the trip's latest."""
    idle = typed_changes(live_changes(parse_raw(raw))).filter(F.col("current_status") == "IDLE")
    return idle.select("trip_id", F.to_date("load_timestamp").alias("trip_date"), clean_string("equipment_id").alias("truck_id"),
                       cycle_time("current_status", "load_timestamp", "dump_timestamp").alias("minutes"), "ingested_at",
                       F.struct("event_timestamp", "ingested_at", "source_file", "source_row_number").alias("at"))


def restated_daily_figures(changes: DataFrame, published_hour: int = 6) -> DataFrame:
    """Daily truck figures that differ today from those published at ``published_hour`` the next morning.

    ``changes`` come from ``finished_changes``.  Each date has a cut of its own, and a trip's latest change is chosen after the cut, as a later
    copy or correction wasn't known then.  A trip counts on the date that its chosen change gives, so it is looked at once for each date it ever had.
    Everything about a trip is worked out in one task, and each task gets about as many changes however many there are."""
    changes = deal_counted(changes, "trip_id")
    latest = F.max_by(F.struct("trip_date", "truck_id", "minutes"), "at").alias("trip")
    final = changes.groupBy("trip_id").agg(latest)
    days = changes.select("trip_id", F.col("trip_date").alias("day")).filter("day is not null").distinct()
    published_at = F.timestamp_add("HOUR", F.lit(24 + published_hour), F.col("day").cast("timestamp_ntz"))
    published = changes.join(days, "trip_id").filter(F.col("ingested_at") <= published_at).groupBy("trip_id", "day").agg(latest).filter("trip.trip_date = day")

    sides = ("published", "final")
    def figures(trips: DataFrame, side: str) -> DataFrame:
        own = lambda value, other: value if other == side else F.lit(0)
        return trips.filter("trip.trip_date is not null").select(
            "trip.trip_date", "trip.truck_id", *(own(F.lit(1), s).cast("long").alias(f"{s}_trips") for s in sides),
            *(own(F.coalesce("trip.minutes", F.lit(0)), s).cast("long").alias(f"{s}_minutes") for s in sides))

    names = [f"{s}_{what}" for what in ("trips", "minutes") for s in sides]
    sums = figures(published, "published").union(figures(final, "final")).groupBy("trip_date", "truck_id").agg(*(F.sum(n).alias(n) for n in names))
    return sums.filter("published_trips <> final_trips or published_minutes <> final_minutes")


def payload_shapes(raw: DataFrame) -> DataFrame:
    """The distinct shapes of raw payloads: one payload of each, how many rows have it, and when it was first and last loaded.

    Each payload is parsed once, into a variant; a shape is its schema, so there are few however many rows."""
    payload = F.try_parse_json("raw_payload")
    return raw.select("raw_payload", "ingested_at", F.schema_of_variant(payload).alias("shape")).groupBy("shape").agg(
        F.min("raw_payload").alias("raw_payload"), F.count(F.lit(1)).alias("records"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))


def payload_type_history(shapes: DataFrame) -> DataFrame:
    """Every path in the payloads with its types and when each was loaded; ``previous_type`` tells what a changed field was before.

    ``shapes`` come from ``payload_shapes``.  Objects are entered member by member, arrays aren't.  Text that isn't JSON has the path $ and the type invalid."""
    found = None
    level = shapes.withColumn("path", F.lit("$")).withColumn("value", F.try_parse_json("raw_payload"))
    while True:  # one turn for each level of objects
        kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        json_type = (F.when(F.col("value").isNull(), "invalid").when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(kind))
                     .when(kind == "VOID", "null").otherwise("number"))
        typed = level.withColumn("json_type", json_type)
        part = typed.select("path", "json_type", "records", "first_ingested_at", "last_ingested_at")
        found = part if found is None else found.union(part)
        objects = typed.filter("json_type = 'object'")
        if objects.isEmpty():
            break
        members = objects.select("path", "records", "first_ingested_at", "last_ingested_at", F.explode(F.col("value").cast("map<string, variant>")).alias("name", "value"))
        level = members.withColumn("path", F.concat_ws(".", "path", "name"))
    types = found.groupBy("path", "json_type").agg(F.sum("records").alias("records"), F.min("first_ingested_at").alias("first_ingested_at"), F.max("last_ingested_at").alias("last_ingested_at"))
    # A path has seven types at most.
    of_path = F.collect_list(F.when(F.col("json_type") != "null", F.struct("first_ingested_at", "json_type"))).over(Window.partitionBy("path"))
    first, own = F.col("first_ingested_at"), F.col("json_type")
    before = F.filter("of_path", lambda t: (t["first_ingested_at"] < first) & (t["json_type"] != own))
    latest = F.array_max(F.transform("before", lambda t: t["first_ingested_at"]))
    previous = F.array_min(F.transform(F.filter("before", lambda t: t["first_ingested_at"] == latest), lambda t: t["json_type"]))
    return types.withColumn("of_path", of_path).withColumn("before", before).select(
        "path", "json_type", "records", "first_ingested_at", "last_ingested_at", F.when(own != "null", previous).alias("previous_type"))
