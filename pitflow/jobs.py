"""Named queries: each takes ``(spark, data_dir)``, reads the project tables under ``data_dir``
and returns a DataFrame.  Jobs that build layers write them under a fresh folder of the shared
folder (see ``pitflow.session.shared_dir``) and return what they wrote, read back."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitflow import schemas
from pitflow.functions import trip_block
from pitflow.operators import cdc
from pitflow.plans import bronze as bronze_plan
from pitflow.plans import corrections, fleet_reports, gold, history_reports, quality_checks, raw_reports, topic_reports
from pitflow.plans import silver as silver_plan
from pitflow.session import run_dir
from pitflow.sources import catalogue, landing, storage
from pitflow.sources.tables import RAW_TABLE, TOPIC_TABLE, read_raw, read_source, read_topic, table_path
from pitflow.streaming import overdue, topic_streams, warehouse_stream

# Run time stamped on silver rows by a full refresh, unless a caller injects another.
DEFAULT_RUN_TS = "2025-03-29 06:00:00"
SNAPSHOT_TS = "2025-03-01 00:00:00"


class Layers:
    """Paths of one warehouse: the raw rows and those withdrawn from it, bronze, silver, deleted trips, the two marts and the check report."""

    def __init__(self, root: str):
        self.root = root
        self.raw = f"{root}/raw_haulage_trips"
        self.withdrawn = f"{root}/withdrawn_haulage_trips"
        self.deleted = f"{root}/deleted_trips"
        self.bronze = f"{root}/bronze_haulage_trips"
        self.silver = f"{root}/silver_haulage_trips"
        self.truck_mart = f"{root}/gold_truck_performance"
        self.material_mart = f"{root}/gold_material_performance"
        self.checks = f"{root}/quality_report"


    @property
    def named(self) -> dict[str, str]:
        """The layers under the names that SQL knows them by."""
        return {"BRONZE.bronze_haulage_trips": self.bronze, "SILVER.silver_haulage_trips": self.silver,
                "GOLD.gold_truck_performance": self.truck_mart, "GOLD.gold_material_performance": self.material_mart}


def build_bronze(spark: SparkSession, raw: DataFrame, layers: Layers) -> DataFrame:
    bronze_plan.write_bronze(spark, bronze_plan.change_rows(raw), layers.bronze)
    return bronze_plan.read_bronze(spark, layers.bronze)


def build_silver(spark: SparkSession, bronze: DataFrame, layers: Layers, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    silver_plan.upsert_silver(spark, silver_plan.silver_base(bronze, run_ts), layers.silver)
    return silver_plan.read_silver(spark, layers.silver)


def build_truck_mart(spark: SparkSession, silver: DataFrame, layers: Layers) -> DataFrame:
    storage.overwrite_table(gold.truck_performance(silver), layers.truck_mart)
    return storage.read_layer(spark, layers.truck_mart)


def build_material_mart(spark: SparkSession, silver: DataFrame, layers: Layers) -> DataFrame:
    storage.overwrite_table(gold.material_performance(silver), layers.material_mart)
    return storage.read_layer(spark, layers.material_mart)


def full_refresh_layers(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> tuple[Layers, DataFrame, DataFrame]:
    """Bronze and silver rebuilt from the whole raw table; returns the paths and both tables."""
    layers = Layers(run_dir(spark, "warehouse"))
    bronze = build_bronze(spark, read_raw(spark, data_dir), layers)
    silver = build_silver(spark, bronze, layers, run_ts)
    return layers, bronze, silver


def bronze_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed raw change record as typed, timed bronze change rows with lineage."""
    layers = Layers(run_dir(spark, "bronze"))
    return build_bronze(spark, read_raw(spark, data_dir), layers)


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned type-2 status history of every trip, written as the silver table.  Bronze is
    derived in the same plan (one job from raw rows to silver files)."""
    layers = Layers(run_dir(spark, "silver"))
    return build_silver(spark, bronze_frame(spark, data_dir), layers)


def gold_truck_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily truck KPIs per operator, shift and material, written as the truck mart."""
    layers = Layers(run_dir(spark, "truck-mart"))
    return build_truck_mart(spark, silver_frame(spark, data_dir), layers)


def gold_material_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily material flow per pit-to-dump route, written as the material mart."""
    layers = Layers(run_dir(spark, "material-mart"))
    return build_material_mart(spark, silver_frame(spark, data_dir), layers)


def checked_layers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Bronze written (so both checks read it once) and silver derived from the written bronze."""
    layers = Layers(run_dir(spark, "checks"))
    bronze = build_bronze(spark, read_raw(spark, data_dir), layers)
    return bronze, silver_plan.silver_full(bronze, DEFAULT_RUN_TS)


# ---------------------------------------------------------------------------------------------
# Whole-warehouse run
# ---------------------------------------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and both marts from the raw table, write them, run the declared
    checks (their report is written beside the tables) and return each table's row count."""
    layers, bronze, silver = full_refresh_layers(spark, data_dir)
    truck = build_truck_mart(spark, silver, layers)
    material = build_material_mart(spark, silver, layers)
    storage.overwrite_table(quality_checks.layer_quality_report(bronze, silver), layers.checks)
    counts = None
    for name, df in ((quality_checks.BRONZE_TABLE, bronze), (quality_checks.SILVER_TABLE, silver), ("gold_truck_performance", truck),
                     ("gold_material_performance", material)):
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ---------------------------------------------------------------------------------------------
# Incremental runs
# ---------------------------------------------------------------------------------------------

def _until(raw: DataFrame, cut: str) -> DataFrame:
    return raw.filter(F.col("ingested_at") <= F.lit(cut).cast("timestamp_ntz"))


def bronze_incremental_upsert(spark: SparkSession, data_dir: str, cut: str = "2025-03-11 00:00:00") -> DataFrame:
    """Bronze in two runs: rows up to ``cut``, then everything past the stored high-water mark."""
    layers = Layers(run_dir(spark, "bronze-incremental"))
    raw = read_raw(spark, data_dir)
    bronze_plan.load_bronze(spark, _until(raw, cut), layers.bronze)
    bronze_plan.load_bronze(spark, raw, layers.bronze)
    return bronze_plan.read_bronze(spark, layers.bronze)


def bronze_schema_evolution(spark: SparkSession, data_dir: str, cut: str = "2025-03-18 00:00:00") -> DataFrame:
    """Incremental bronze whose second run adds the payload weight as a new column."""
    layers = Layers(run_dir(spark, "bronze-evolution"))
    raw = read_raw(spark, data_dir)
    bronze_plan.load_bronze(spark, _until(raw, cut), layers.bronze)
    bronze_plan.load_bronze(spark, raw, layers.bronze, extra_fields=("payload_tonnes",))
    return bronze_plan.read_bronze(spark, layers.bronze, extra=("payload_tonnes",))


def silver_incremental_restate(spark: SparkSession, data_dir: str, cut: str = "2025-03-11 00:00:00",
                               first_run: str = "2025-03-11 06:00:00",
                               second_run: str = DEFAULT_RUN_TS) -> DataFrame:
    """Silver updated from new bronze rows, restating every interval of each touched trip."""
    layers = Layers(run_dir(spark, "silver-incremental"))
    raw = read_raw(spark, data_dir)
    bronze_plan.load_bronze(spark, _until(raw, cut), layers.bronze)
    silver_plan.load_silver(spark, layers.bronze, layers.silver, first_run)
    bronze_plan.load_bronze(spark, raw, layers.bronze)
    silver_plan.load_silver(spark, layers.bronze, layers.silver, second_run)
    return silver_plan.read_silver(spark, layers.silver)


def silver_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze then silver incremental loads once per ingest day, in order, as a scheduler would;
    each day's run is stamped the next day at 06:00."""
    layers = Layers(run_dir(spark, "silver-daily"))
    raw = read_raw(spark, data_dir)
    # One value per calendar day: bounded by the period, not by data volume.
    days = sorted(r[0] for r in raw.select(F.to_date("ingested_at")).distinct().collect())
    for day in days:
        nxt = day + timedelta(days=1)
        upto = raw.filter(F.col("ingested_at") < F.lit(nxt.isoformat()).cast("timestamp_ntz"))
        bronze_plan.load_bronze(spark, upto, layers.bronze)
        silver_plan.load_silver(spark, layers.bronze, layers.silver, f"{nxt.isoformat()} 06:00:00")
    return silver_plan.read_silver(spark, layers.silver)


def continue_warehouse(spark: SparkSession, root: str, new_rows: DataFrame, run_ts: str) -> Layers:
    """One scheduled run on the warehouse in ``root``, which may be empty at first.

    Appends those raw rows whose file and load time no earlier run has loaded, carries everything not yet processed through bronze and
    silver, then replaces both marts and the check report, and makes the layers readable by name.  Progress is noted last: a run that stops anywhere can be
    repeated, and one without new rows changes nothing."""
    layers = Layers(root)
    storage.append_load(spark, storage.not_loaded(spark, new_rows, layers.raw, layers.withdrawn), layers.raw)
    done, last = storage.read_progress(spark, root), storage.last_load(spark, layers.raw)
    if last > done:
        pending = storage.read_layer(spark, layers.raw).filter(F.col("load") > done).drop("load")
        warehouse_stream.process_raw_batch(spark, pending, layers.bronze, layers.silver, run_ts)
        warehouse_stream.refresh_marts(spark, layers.silver, layers.truck_mart, layers.material_mart)
        bronze, silver = bronze_plan.read_bronze(spark, layers.bronze), silver_plan.read_silver(spark, layers.silver)
        storage.overwrite_table(quality_checks.layer_quality_report(bronze, silver), layers.checks)
        storage.write_progress(spark, root, last)
    catalogue.name_tables(spark, root, layers.named)
    return layers


def load_landed_files(spark: SparkSession, root: str, landing_root: str, loaded_at: str, run_ts: str) -> Layers:
    """One scheduled run on the warehouse in ``root`` over the landed files that it hasn't loaded yet, by file name."""
    layers = Layers(root)
    known = [storage.read_layer(spark, p).select("file_name") for p in (layers.raw, layers.withdrawn) if storage.path_exists(spark, p)]
    return continue_warehouse(spark, root, landing.raw_load(spark, landing_root, loaded_at, known), run_ts)


def _daily_warehouse(spark: SparkSession, data_dir: str) -> Layers:
    """A lasting warehouse after three scheduled runs: the initial snapshot, the loaded raw changes, then the changes still on the topics."""
    root = run_dir(spark, "daily-warehouse")
    snapshot = cdc.snapshot_records(read_source(spark, data_dir), SNAPSHOT_TS)
    continue_warehouse(spark, root, landing.snapshot_raw_rows(snapshot, SNAPSHOT_TS), "2025-03-01 06:00:00")
    continue_warehouse(spark, root, read_raw(spark, data_dir), "2025-03-22 06:00:00")
    _, landed = _land(spark, data_dir, "daily-landing")
    return load_landed_files(spark, root, landed, "2025-03-29 01:00:00", DEFAULT_RUN_TS)


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three scheduled runs on one lasting warehouse, each loading only what is new, and the material mart after them."""
    return storage.read_layer(spark, _daily_warehouse(spark, data_dir).material_mart)


def source_warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose latest status in the warehouse is missing, deleted at the source, or outdated."""
    silver = silver_plan.read_silver(spark, _daily_warehouse(spark, data_dir).silver)
    return quality_checks.source_differences(source_table_rebuild(spark, data_dir), silver)


def withdraw_loads(spark: SparkSession, root: str, day: str, run_ts: str) -> Layers:
    """Take a calendar day's load runs out of the warehouse in ``root``, as if they had never run.

    The raw rows go to a quarantine table and aren't loaded again.  Rows that they had replaced come back, the history of the touched trips
    is restated, and both marts are replaced.  It can be repeated after a failure."""
    layers = Layers(root)
    corrections.quarantine_raw(spark, layers.raw, layers.withdrawn, day)
    corrections.withdraw_from_bronze(spark, layers.raw, layers.bronze, day)
    corrections.withdraw_from_silver(spark, layers.bronze, layers.silver, day, run_ts)
    warehouse_stream.refresh_marts(spark, layers.silver, layers.truck_mart, layers.material_mart)
    return layers


def load_run_withdrawal(spark: SparkSession, data_dir: str, day: str = "2025-03-10") -> DataFrame:
    """A stored warehouse after one day's faulty load runs were withdrawn from it; returns silver."""
    root = run_dir(spark, "withdrawal")
    storage.append_load(spark, read_raw(spark, data_dir), Layers(root).raw)
    bronze = build_bronze(spark, storage.read_layer(spark, Layers(root).raw).drop("load"), Layers(root))
    build_silver(spark, bronze, Layers(root))
    return silver_plan.read_silver(spark, withdraw_loads(spark, root, day, DEFAULT_RUN_TS).silver)


def warehouse_catalogue(spark: SparkSession, data_dir: str, cut: str = "2025-03-15 00:00:00") -> DataFrame:
    """A profile of every column of the warehouse's layers, read by table name after two loads."""
    root, raw = run_dir(spark, "catalogue"), read_raw(spark, data_dir)
    continue_warehouse(spark, root, _until(raw, cut), DEFAULT_RUN_TS)
    continue_warehouse(spark, root, raw, DEFAULT_RUN_TS)
    columns = [schemas.BRONZE_COLUMNS, schemas.SILVER_COLUMNS, schemas.TRUCK_MART.fieldNames(), schemas.MATERIAL_MART.fieldNames()]
    return catalogue.column_profile(spark, dict(zip(Layers(root).named, columns)))


def load_and_drop_deleted(spark: SparkSession, root: str, rows: DataFrame, run_ts: str) -> Layers:
    """Load raw rows into the warehouse in ``root``, then remove every trip that any row so far deletes from silver and the marts.

    Deleted trips are remembered, so a change that arrives after the delete doesn't bring the trip back.  Silver's dates are written once for both:
    what is left to drop after the load are trips deleted by rows that brought no other change."""
    layers = Layers(root)
    corrections.note_deleted_trips(spark, rows, layers.deleted)
    deleted = storage.read_layer(spark, layers.deleted).select("trip_id")
    warehouse_stream.process_raw_batch(spark, rows, layers.bronze, layers.silver, run_ts, dropped=deleted)
    if storage.path_exists(spark, layers.silver):
        corrections.drop_deleted_trips(spark, layers.deleted, layers.silver)
        warehouse_stream.refresh_marts(spark, layers.silver, layers.truck_mart, layers.material_mart)
    return layers


def warehouse_delete_sync(spark: SparkSession, data_dir: str, cut: str = "2025-03-15 00:00:00") -> DataFrame:
    """The truck mart without trips deleted at the source, after two runs on one stored warehouse."""
    root, raw = run_dir(spark, "delete-sync"), read_raw(spark, data_dir)
    load_and_drop_deleted(spark, root, _until(raw, cut), DEFAULT_RUN_TS)
    layers = load_and_drop_deleted(spark, root, storage.past_mark(raw, cut), DEFAULT_RUN_TS)
    return storage.read_layer(spark, layers.truck_mart)


# ---------------------------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, label: str) -> tuple[Layers, str]:
    layers = Layers(run_dir(spark, label))
    return layers, f"{layers.root}/_checkpoints"


def stream_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table streamed through bronze and silver with a checkpoint; returns silver."""
    layers, ck = _stream_paths(spark, "stream-warehouse")
    warehouse_stream.stream_bronze_silver(spark, table_path(data_dir, RAW_TABLE), layers.bronze, layers.silver,
                                          f"{ck}/raw")
    return silver_plan.read_silver(spark, layers.silver)


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw stream through bronze and silver, bringing both marts up to date after every
    batch; returns the truck mart."""
    layers, ck = _stream_paths(spark, "stream-gold")
    warehouse_stream.stream_bronze_silver(spark, table_path(data_dir, RAW_TABLE), layers.bronze, layers.silver,
                                          f"{ck}/raw", marts=(layers.truck_mart, layers.material_mart))
    return storage.read_layer(spark, layers.truck_mart)


def _land(spark: SparkSession, data_dir: str, label: str) -> tuple[Layers, str]:
    layers, ck = _stream_paths(spark, label)
    root = f"{layers.root}/landing"
    topic_streams.land_topic_stream(spark, table_path(data_dir, TOPIC_TABLE), root, f"{ck}/landing")
    return layers, root


def cdc_land_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records streamed, flattened (deletes rewritten, tombstones kept) and landed as Avro
    in hourly folders; returns the landed records read back with their folder and file."""
    _, root = _land(spark, data_dir, "landing")
    landed = landing.read_landed(spark, root)
    return landed.select("topic", "partition", "offset", landing.landed_dir(F.col("file_name")).alias("landed_dir"),
                         "file_name", *schemas.ROW_FIELD_NAMES, "__deleted")


def raw_load_landed(spark: SparkSession, data_dir: str, loaded_at: str = "2025-03-29 01:00:00") -> DataFrame:
    """Landed change files appended to a raw table, and that table's rows."""
    layers, root = _land(spark, data_dir, "raw-load")
    storage.append_load(spark, landing.raw_load(spark, root, loaded_at), layers.raw)
    return storage.read_layer(spark, layers.raw).drop("load")


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with its record count and first and last offset."""
    _, root = _land(spark, data_dir, "manifest")
    return topic_reports.landing_file_manifest(landing.read_landed(spark, root))


def topic_to_marts(spark: SparkSession, data_dir: str, loaded_at: str = "2025-03-29 01:00:00") -> DataFrame:
    """Changes still on the topics landed, loaded as raw rows, and carried through bronze,
    silver and the truck mart."""
    layers, root = _land(spark, data_dir, "topic-marts")
    raw_path = f"{layers.root}/raw_haulage_trips"
    storage.overwrite_table(landing.raw_load(spark, root, loaded_at), raw_path)
    bronze = build_bronze(spark, storage.read_layer(spark, raw_path), layers)
    silver = build_silver(spark, bronze, layers)
    return build_truck_mart(spark, silver, layers)


def topic_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records streamed straight into bronze rows."""
    layers, ck = _stream_paths(spark, "topic-bronze")
    topic_streams.topic_bronze_stream(spark, table_path(data_dir, TOPIC_TABLE), layers.bronze, f"{ck}/topic")
    return bronze_plan.read_bronze(spark, layers.bronze)


def running_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished trips on the topic stream, in total and as ore and waste."""
    layers, ck = _stream_paths(spark, "trip-counts")
    state = f"{layers.root}/finished_trips"
    topic_streams.running_trip_counts_stream(spark, table_path(data_dir, TOPIC_TABLE), state, f"{ck}/counts")
    return topic_streams.trip_counts(storage.read_layer(spark, state))


def change_stream(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = ("site00.fleet.haulage_trips",)) -> DataFrame:
    """The records of the chosen sites' change topics, streamed into a table."""
    layers, ck = _stream_paths(spark, "change-stream")
    table = f"{layers.root}/changes"
    topic_streams.change_stream(spark, table_path(data_dir, TOPIC_TABLE), table, f"{ck}/changes", topics)
    return storage.read_layer(spark, table)


def topic_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic stream without redelivered copies (first copy of each change kept)."""
    layers, ck = _stream_paths(spark, "topic-dedup")
    state = f"{layers.root}/changes"
    topic_streams.topic_dedup_stream(spark, table_path(data_dir, TOPIC_TABLE), state, f"{ck}/dedup")
    return storage.read_layer(spark, state).select("topic", "partition", "offset", "trip_id", "op", "ts_ms")


def topic_hourly_change_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records per topic, hour and op in tumbling windows of append time."""
    layers, ck = _stream_paths(spark, "hourly-changes")
    table = f"{layers.root}/hourly_changes"
    topic_streams.hourly_change_counts_stream(spark, table_path(data_dir, TOPIC_TABLE), table, f"{ck}/hourly")
    return storage.read_layer(spark, table).select("topic", "window_start", "op", "records")


def sliding_idle_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished-trip throughput in one-hour windows sliding every 15 minutes of commit time."""
    layers, ck = _stream_paths(spark, "sliding-idle")
    table = f"{layers.root}/window_trips"
    topic_streams.sliding_idle_stream(spark, table_path(data_dir, TOPIC_TABLE), table, f"{ck}/sliding")
    return topic_streams.sliding_counts(storage.read_layer(spark, table))


def overdue_trip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every trip still without a dump two hours after loading, raised while the topic streams in."""
    layers, ck = _stream_paths(spark, "overdue-trips")
    overdue.overdue_trip_stream(spark, table_path(data_dir, TOPIC_TABLE), layers.root, f"{ck}/overdue")
    return overdue.alerts(spark, layers.root)


# ---------------------------------------------------------------------------------------------
# Topic records in batch
# ---------------------------------------------------------------------------------------------

def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change envelopes flattened to the new row image, keeping topic coordinates."""
    return cdc.cdc_unwrap(read_topic(spark, data_dir))


def cdc_rewrite_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per change record; deletes carry their old image marked deleted."""
    return cdc.cdc_rewrite_deletes(read_topic(spark, data_dir))


def hourly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record's hourly landing folder and offset label."""
    return cdc.hourly_layout(read_topic(spark, data_dir))


def snapshot_scan(spark: SparkSession, data_dir: str, snapshot_ts: str = SNAPSHOT_TS) -> DataFrame:
    """The source trip table as initial snapshot change records."""
    return cdc.snapshot_records(read_source(spark, data_dir), snapshot_ts)


def current_trip_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes folded into each trip's stored state; deleted trips are hidden."""
    state = f"{run_dir(spark, 'trip-state')}/trips"
    update_trip_state(spark, state, read_topic(spark, data_dir))
    return cdc.current_view(storage.read_layer(spark, state))


def update_trip_state(spark: SparkSession, path: str, records: DataFrame) -> None:
    """Fold a batch of topic records into the stored state.  The latest change of a trip wins, in whatever batch it came, and
    delete markers stay stored, so an older change that arrives later can't revive a deleted trip."""
    state = cdc.change_state(records).withColumn("trip_block", trip_block())
    storage.merge_upsert(spark, state, path, ["trip_id"], "trip_block", delta_unique=True,
                         prefer=[F.col(c).desc() for c in ("ts_ms", "partition", "offset")])


def topic_duplicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records a topic partition carries more than once."""
    return topic_reports.topic_duplicate_changes(read_topic(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offsets per topic partition."""
    return topic_reports.topic_offset_gaps(read_topic(spark, data_dir))


def topic_append_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit-to-topic latency per topic and hour."""
    return topic_reports.topic_append_latency(read_topic(spark, data_dir))


def trip_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each trip really took to load, haul and dump, from commit times."""
    return topic_reports.trip_stage_times(read_topic(spark, data_dir))


def trip_arrival_forecast(spark: SparkSession, data_dir: str, at: str = "2025-03-29 00:00:00") -> DataFrame:
    """Expected and latest dump time of every trip under way, from past trips on its route."""
    facts = history_reports.finished_trip_facts(silver_frame(spark, data_dir))
    return topic_reports.trip_arrival_forecast(current_trip_state(spark, data_dir), facts, at)


def source_table_rebuild(spark: SparkSession, data_dir: str, snapshot_ts: str = SNAPSHOT_TS) -> DataFrame:
    """The current source trip table from the snapshot, raw changes and topic changes together."""
    return topic_reports.source_table_rebuild(read_source(spark, data_dir), read_raw(spark, data_dir),
                                              read_topic(spark, data_dir), snapshot_ts)


# ---------------------------------------------------------------------------------------------
# Reports over the layers
# ---------------------------------------------------------------------------------------------

def silver_frame(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Silver as a DataFrame over the raw table, for one-off reports (nothing written)."""
    return silver_plan.silver_full(bronze_frame(spark, data_dir), run_ts)


def bronze_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_plan.bronze_changes(read_raw(spark, data_dir))


def finished_trip_facts(spark, data_dir):
    """One fact row per finished trip."""
    return history_reports.finished_trip_facts(silver_frame(spark, data_dir))


def trip_status_as_of(spark, data_dir, at: str = "2025-03-10 12:00:00"):
    """Each trip's status at a given moment."""
    return history_reports.trip_status_as_of(silver_frame(spark, data_dir), at)


def fleet_current_status(spark, data_dir):
    """Each truck's latest trip and that trip's current status."""
    return history_reports.fleet_current_status(silver_frame(spark, data_dir))


def open_trips(spark, data_dir, at: str = "2025-03-29 00:00:00"):
    """Trips not finished, with hours spent in their current status."""
    return history_reports.open_trips(silver_frame(spark, data_dir), at)


def cycle_time_anomalies(spark, data_dir):
    """Finished trips whose load-to-dump time exceeded two hours."""
    return history_reports.cycle_time_anomalies(silver_frame(spark, data_dir))


def truck_status_time(spark, data_dir):
    """Minutes each truck spent in each status per day."""
    return history_reports.truck_status_time(silver_frame(spark, data_dir))


def status_duration_stats(spark, data_dir):
    """Duration statistics of each status."""
    return history_reports.status_duration_stats(silver_frame(spark, data_dir))


def status_transition_counts(spark, data_dir):
    """How often each status follows each other within a trip."""
    return history_reports.status_transition_counts(silver_frame(spark, data_dir))


def lifecycle_check(spark, data_dir):
    """Status rows that break the four-step lifecycle in time order."""
    return history_reports.lifecycle_check(silver_frame(spark, data_dir))


def silver_duplicate_surrogate_keys(spark, data_dir):
    """Surrogate keys held by more than one silver row."""
    return history_reports.silver_duplicate_surrogate_keys(silver_frame(spark, data_dir))


def corrected_dump_times(spark, data_dir):
    """Trips whose IDLE status was re-sent with a different dump time."""
    return history_reports.corrected_dump_times(silver_frame(spark, data_dir))


def trip_attribute_changes(spark, data_dir):
    """Trips whose truck, operator, pit, dump site or material changed between status changes."""
    return history_reports.trip_attribute_changes(silver_frame(spark, data_dir))


def cross_shift_trips(spark, data_dir):
    """Finished trips dumped in another shift or on another date than loaded."""
    return history_reports.cross_shift_trips(silver_frame(spark, data_dir))


def hourly_fleet_status_counts(spark, data_dir, first_hour: str = "2025-03-01 00:00:00",
                               last_hour: str = "2025-03-28 23:00:00"):
    """Trips in each status at every hour of the period."""
    return history_reports.hourly_fleet_status_counts(silver_frame(spark, data_dir), first_hour, last_hour)


def daily_top_trucks(spark, data_dir):
    """The three busiest trucks of each day, ties included."""
    return fleet_reports.daily_top_trucks(silver_frame(spark, data_dir))


def truck_trips_7day_window(spark, data_dir):
    """Finished trips per truck per day with a trailing seven-day total."""
    return fleet_reports.truck_trips_7day_window(silver_frame(spark, data_dir))


def shift_daily_summary(spark, data_dir):
    """Per day and shift: trips, trucks, operators, mean cycle, anomalies."""
    return fleet_reports.shift_daily_summary(silver_frame(spark, data_dir))


def operator_daily_performance(spark, data_dir):
    """Per operator and day: trips, trucks, cycle minutes, anomalies."""
    return fleet_reports.operator_daily_performance(silver_frame(spark, data_dir))


def route_cycle_summary(spark, data_dir):
    """Whole-period cycle statistics per route and material."""
    return fleet_reports.route_cycle_summary(silver_frame(spark, data_dir))


def hourly_finished_trips(spark, data_dir):
    """Finished trips per dump hour, and how many hauled ore."""
    return fleet_reports.hourly_finished_trips(silver_frame(spark, data_dir))


def approx_daily_distinct_counts(spark, data_dir):
    """Approximate distinct trips, trucks and operators per day."""
    return fleet_reports.approx_daily_distinct_counts(silver_frame(spark, data_dir))


def cycle_time_percentiles_approx(spark, data_dir):
    """Approximate cycle-time percentiles per truck."""
    return fleet_reports.cycle_time_percentiles_approx(silver_frame(spark, data_dir))


def cycle_time_median(spark, data_dir):
    """Exact median cycle time per day and dump type."""
    return fleet_reports.cycle_time_median(silver_frame(spark, data_dir))


def cycle_time_histogram(spark, data_dir):
    """Cycle-time distribution in ten-minute buckets per dump type."""
    return fleet_reports.cycle_time_histogram(silver_frame(spark, data_dir))


def truck_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each day every truck was under way with a load."""
    return fleet_reports.truck_daily_utilisation(history_reports.finished_trip_facts(silver_frame(spark, data_dir)))


def truck_work_sessions(spark, data_dir):
    """Each truck's finished trips grouped into work sessions split by gaps over 30 minutes."""
    facts = history_reports.finished_trip_facts(silver_frame(spark, data_dir))
    return fleet_reports.truck_work_sessions(facts)


def out_of_order_arrivals(spark, data_dir):
    """Bronze changes loaded after a later status of the same trip."""
    return raw_reports.out_of_order_arrivals(bronze_frame(spark, data_dir))


def late_change_report(spark, data_dir, lateness_minutes: int = 120):
    """Bronze changes loaded long after they happened."""
    return raw_reports.late_change_report(bronze_frame(spark, data_dir), lateness_minutes)


def quality_report(spark, data_dir):
    """The fifteen declared checks on bronze and silver, one row each."""
    bronze, silver = checked_layers(spark, data_dir)
    return quality_checks.layer_quality_report(bronze, silver)


def not_null_violations(spark, data_dir):
    """Bronze and silver rows failing a not-null check."""
    bronze, silver = checked_layers(spark, data_dir)
    return quality_checks.layer_not_null_violations(bronze, silver)


def accepted_values_violations(spark, data_dir):
    """Out-of-list status and material values in bronze and silver, with row counts."""
    bronze, silver = checked_layers(spark, data_dir)
    return quality_checks.layer_accepted_values_violations(bronze, silver)


def layer_reconciliation(spark, data_dir):
    """Trip counts per load date across bronze, silver and the truck mart."""
    layers, bronze, silver = full_refresh_layers(spark, data_dir)
    truck = build_truck_mart(spark, silver, layers)
    return quality_checks.layer_reconciliation(bronze, silver, truck)


def daily_tonnage_by_pit(spark, data_dir):
    """Daily hauled tonnes per pit and material."""
    return raw_reports.daily_tonnage_by_pit(read_raw(spark, data_dir))


def deleted_trips_in_marts(spark, data_dir):
    """Trips deleted at the source that still count as finished."""
    return raw_reports.deleted_trips_in_marts(read_raw(spark, data_dir), silver_frame(spark, data_dir))


def redelivered_raw_changes(spark, data_dir):
    """Raw change records that arrived more than once."""
    return raw_reports.redelivered_raw_changes(read_raw(spark, data_dir))


def ingest_batches_summary(spark, data_dir):
    """One line per raw load run."""
    return raw_reports.ingest_batches_summary(read_raw(spark, data_dir))


def raw_rejected_rows(spark, data_dir):
    """Raw rows that give no bronze row, with the reason."""
    return raw_reports.raw_rejected_rows(read_raw(spark, data_dir))


def raw_rejects_by_reason(spark, data_dir):
    """Raw row counts by bronze outcome."""
    return raw_reports.raw_rejects_by_reason(read_raw(spark, data_dir))


def payload_field_drift(spark, data_dir):
    """Payload fields seen in raw records, with first and last load."""
    return raw_reports.payload_field_drift(read_raw(spark, data_dir))


def payload_type_history(spark, data_dir):
    """Every path in the raw payloads with its types and when each was loaded."""
    shapes = f"{run_dir(spark, 'payload-shapes')}/shapes"
    storage.overwrite_table(raw_reports.payload_shapes(read_raw(spark, data_dir)), shapes)
    return raw_reports.payload_type_history(storage.read_layer(spark, shapes))


def restated_daily_figures(spark, data_dir):
    """Daily truck figures that changed after they were published the next morning."""
    changes = f"{run_dir(spark, 'finished-changes')}/changes"
    storage.overwrite_table(raw_reports.finished_changes(read_raw(spark, data_dir)), changes)
    return raw_reports.restated_daily_figures(storage.read_layer(spark, changes))


def frequent_trucks_approx(spark, data_dir, min_share: float = 0.05):
    """Trucks producing at least 5% of raw change records."""
    return raw_reports.frequent_trucks(read_raw(spark, data_dir), min_share)
