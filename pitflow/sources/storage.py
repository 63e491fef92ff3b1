"""Stored layers on plain Parquet: full replace, keyed upsert by partition, schema evolution.

Tables are folders of Parquet partitioned by a date column that is a function of the table's key,
so an upserted key never moves between partitions and a merge rewrites only the partitions its
batch touches.  A merge first stages the rewritten partitions (a written copy that cuts lineage and
survives a failed publish), then publishes them with a dynamic partition overwrite.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitflow.session import run_dir
from pitflow.sources.tables import _hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a table with at least one row: a partition folder (Spark
    creates none for empty output) or a row in any of its data files."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    found = [st.getPath().getName() for st in fs.listStatus(p)]
    if any("=" in name and not name.startswith(("_", ".")) for name in found):
        return True
    return any(name.endswith(".parquet") for name in found) and not read_layer(spark, path).isEmpty()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the last full write of a table ran to its end."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


#: Layers hold hashes and ids in text, which the default codec hardly shortens.
COMPRESSION = "zstd"


def _staging_root(path: str) -> str:
    return f"{path.rstrip('/')}.__staging"


def _publish(spark: SparkSession, staged: str, path: str, touched: Sequence[str] = ()) -> None:
    """Put a complete staged copy in place: moved as a whole if there is no table yet, else by replacing the table's
    partitions that the copy holds (dynamic partition overwrite).  ``touched`` folders that the copy lacks become empty."""
    target, fs = _hadoop_path(spark, path)
    if not fs.exists(target):
        fs.mkdirs(target.getParent())
        if not fs.rename(_hadoop_path(spark, staged)[0], target):
            raise OSError(f"{staged} could not be moved to {path}")
        return
    rows = read_layer(spark, staged)
    held = _partition_folders(spark, staged)
    if held:
        _write_schema(spark, path, rows.schema)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy(held[0].split("=")[0]).format("parquet").save(path))
    for folder in set(touched) - set(held):
        rows.drop(folder.split("=")[0]).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def finish_pending(spark: SparkSession, path: str) -> int:
    """Complete merges whose merged copy was staged but whose publish was interrupted.

    A staged copy carries Spark's ``_SUCCESS`` marker once fully written; after publishing, its run
    folder is marked ``_PUBLISHED``.  Publishing twice is harmless (same partitions, same rows).
    Called before reading a high-water mark, so a crash cannot leave the mark past unpublished rows."""
    root, fs = _hadoop_path(spark, _staging_root(path))
    if not fs.exists(root):
        return 0
    jvm = spark.sparkContext._jvm
    done = 0
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        run = status.getPath()
        merged = jvm.org.apache.hadoop.fs.Path(run, "merged")
        published = jvm.org.apache.hadoop.fs.Path(run, "_PUBLISHED")
        if fs.exists(jvm.org.apache.hadoop.fs.Path(merged, "_SUCCESS")) and not fs.exists(published):
            _publish(spark, merged.toString(), path, json.loads(_read_text(spark, f"{run.toString()}/_touched") or "[]"))
            if fs.exists(merged):
                _advance_marks(spark, path, merged.toString())
            fs.create(published, True).close()
            done += 1
    return done


NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _partition_folders(spark: SparkSession, path: str) -> list[str]:
    """Names (column=value) of the table's top-level partition folders."""
    p, fs = _hadoop_path(spark, path)
    found = [(status.getPath().getName(), status.isDirectory()) for status in fs.listStatus(p)]
    return [name for name, folder in found if folder and "=" in name and not name.startswith(("_", "."))]


def _schema_file(path: str) -> str:
    # Under a name Spark's readers skip; a full overwrite removes it with the data.
    return f"{path.rstrip('/')}/_schema"


def _write_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Keep the table's columns with it, those that earlier files have included."""
    stored = _read_text(spark, _schema_file(path))
    old = StructType.fromJson(json.loads(stored)).fields if stored else []
    known = {f.name for f in schema.fields}
    _write_text(spark, _schema_file(path), StructType(schema.fields + [f for f in old if f.name not in known]).json())


def read_layer(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored layer with the schema kept beside it: no file footers are merged, columns added later read NULL
    on old rows, and an empty table has its columns.  Folders without a kept schema are read by merging footers."""
    schema = _read_text(spark, _schema_file(path))
    reader = spark.read.schema(StructType.fromJson(json.loads(schema))) if schema else spark.read.option("mergeSchema", "true")
    df = reader.parquet(path)
    if columns is not None:
        present = set(df.columns)
        df = df.select(*[c for c in columns if c in present])
    return df


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                    rebalance: bool = True) -> None:
    """Replace a table in full.  A partitioned write is rebalanced on its partition columns first:
    adaptive execution then packs small partitions together and splits large ones, so each
    partition gets a few files of the advisory size instead of one file per task.  Temporary
    copies that are read once skip that shuffle (``rebalance=False``)."""
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _write_schema(df.sparkSession, path, df.schema)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: computed once however often it is used, and safe from lost executors."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _mark_file(path: str, col: str) -> str:
    # Inside the table folder, under a name Spark's readers skip; a full overwrite of the table
    # removes it with the data, so a stale mark can never outlive the rows it describes.
    return f"{path.rstrip('/')}/_marks/{col}"


def _read_mark(spark: SparkSession, path: str, col: str):
    text = _read_text(spark, _mark_file(path, col))
    return datetime.fromisoformat(text) if text else None


def _write_mark(spark: SparkSession, path: str, col: str, value) -> None:
    _write_text(spark, _mark_file(path, col), value.isoformat(sep=" "))


def _advance_mark(spark: SparkSession, path: str, col: str, candidate) -> None:
    """Raise the recorded mark to ``candidate`` (after the rows holding it are published)."""
    if candidate is None:
        return
    current = _read_mark(spark, path, col)
    if current is None or candidate > current:
        _write_mark(spark, path, col, candidate)


def _advance_marks(spark: SparkSession, path: str, published: str) -> None:
    """After a publish, raise every recorded mark of the table to the maximum in what was published."""
    marks, fs = _hadoop_path(spark, f"{path.rstrip('/')}/_marks")
    if not fs.exists(marks):
        return
    cols = [st.getPath().getName() for st in fs.listStatus(marks) if st.isFile()]
    rows = read_layer(spark, published)
    present = [c for c in cols if c in rows.columns]
    if present:
        row = rows.agg(*[F.max(c).alias(c) for c in present]).first()
        for c in present:
            _advance_mark(spark, path, c, row[c])


def high_water_mark(spark: SparkSession, path: str, col: str = "ingested_at"):
    """Greatest value of ``col`` stored in a table, or None for a missing or empty table.

    Interrupted merges are finished first, so the mark never runs ahead of published rows.  A
    table maintained by ``merge_upsert(mark_col=col)`` records its mark after each publish, so
    this costs one small file read; otherwise the column is scanned (and the result recorded)."""
    finish_pending(spark, path)
    if not has_data(spark, path):
        return None
    mark = _read_mark(spark, path, col)
    if mark is None:
        mark = read_layer(spark, path).agg(F.max(col)).first()[0]
        _advance_mark(spark, path, col, mark)
    return mark


def past_mark(df: DataFrame, mark, col: str = "ingested_at") -> DataFrame:
    """Rows strictly newer than the mark; every row when there is no mark (first run)."""
    return df if mark is None else df.filter(F.col(col) > F.lit(mark))


#: Bytes of stored tables whose rows one task sorts, about: packed, so a sort holds many times as much.
SORTED_BYTES = 16 * 1024 * 1024
MOST_TASKS = 20_000


def sorting_tasks(df: DataFrame) -> int | None:
    """Tasks among which to deal rows that are then sorted, from the size of the tables they come from: each task's share, and so its memory,
    stays the same however large the tables are.  None if Spark doesn't know the size."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-size // SORTED_BYTES))
    return tasks if tasks <= MOST_TASKS else None


def deal(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with rows that agree in ``columns`` in one task, and about as many rows in each task as it can sort in memory."""
    tasks = sorting_tasks(df)
    return df.repartition(tasks, *columns) if tasks else df.repartition(*columns)


#: Rows that one task sorts, about, where they are counted.
SORTED_ROWS = 250_000


def deal_counted(df: DataFrame, *columns: str) -> DataFrame:
    """Like ``deal``, by the number of rows: for narrow tables, which may be packed so well that their size says little."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // SORTED_ROWS))
    return df.repartition(min(tasks, MOST_TASKS), *columns)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column], together: Sequence[str] | None = None) -> DataFrame:
    """One row per key (NULLs equal), the first by ``order``.

    Rows are dealt out by the columns ``together``, some of the keys (all by default), before they are sorted: a task that scans a well compressed
    file would otherwise have to sort many times the file's size.  What follows needs no further shuffle if it works by these columns too."""
    return first_rows(deal(df, *(together or keys)), keys, order)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULLs equal), the first by ``order``; rows that were dealt out by some of the keys stay in their task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


#: Files that a merge writes for each partition of a table, at most.
PARTITION_SLICES = 32
SLICE_COL = "__slice"


def with_slice(df: DataFrame, *keys: str) -> DataFrame:
    """Adds the slice of its partition that a row belongs to, a function of ``keys``.  Rows dealt out by partition and slice can be merged and
    written without another shuffle."""
    return df.withColumn(SLICE_COL, F.pmod(F.xxhash64(*keys), F.lit(PARTITION_SLICES)))


def in_partitions(col: str, values: list) -> Column:
    """Rows of the partitions with these values, NULL among them."""
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def merge_upsert(spark: SparkSession, delta: DataFrame, path: str, keys: Sequence[str], partition_col: str,
                 prefer: Sequence[Column] | None = None, delta_unique: bool = False) -> None:
    """Upsert ``delta`` into the table at ``path``; create it on first run; never delete rows.

    A delta row replaces the stored row with the same key (NULLs equal); with ``prefer`` the
    winner is instead the first of the two by that order (e.g. latest ingest), which makes
    replaying an old batch harmless.  Columns new in the delta are added; old rows read NULL.
    ``partition_col`` must be a function of the key, so matches live in the delta's partitions.
    ``delta_unique`` tells that the delta already holds one row per key.

    The first run writes the delta once, complete, beside the table's place and then moves it there.
    Later runs merge it with the stored partitions that it touches and replace those.  Either way the rows are shuffled once.
    """
    finish_pending(spark, path)
    kept = delta.storageLevel.useMemory
    delta = delta.withColumn("__src", F.lit(1))
    order = list(prefer or []) + [F.col("__src").desc()]

    def latest(rows: DataFrame) -> DataFrame:
        together = [partition_col, SLICE_COL]
        return keep_latest(with_slice(rows, *keys), [*together, *keys], order, together).drop("__src", SLICE_COL)

    if not path_exists(spark, path):
        if delta_unique:
            replace_partitions(spark, delta.drop("__src"), path, partition_col, [])
        else:
            replace_partitions(spark, latest(delta), path, partition_col, [], rebalance=False)
        return
    if not kept:
        delta = delta.persist(StorageLevel.MEMORY_AND_DISK)  # read for its partitions, then merged
    try:
        touched = [r[0] for r in delta.select(partition_col).distinct().collect()]
        if touched:
            stored = read_layer(spark, path).filter(in_partitions(partition_col, touched)).withColumn("__src", F.lit(0))
            replace_partitions(spark, latest(stored.unionByName(delta, allowMissingColumns=True)), path, partition_col, touched, rebalance=False)
    finally:
        if not kept:
            delta.unpersist()


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str, touched: Sequence, rebalance: bool = True) -> None:
    """Put ``rows`` in the place of all rows in the ``touched`` partitions; they lie in no others, and may come from the table itself.
    Rows that few tasks hold for each partition need no shuffle before they are written (``rebalance=False``).

    Everything is staged in full first.  A run that stops half-way leaves either nothing or a complete staged copy, which
    ``finish_pending`` publishes before anything else reads the table."""
    run = f"{_staging_root(path)}/{uuid.uuid4().hex}"
    folders = [f"{partition_col}={NO_VALUE if v is None else v}" for v in touched]
    _write_text(spark, f"{run}/_touched", json.dumps(folders))
    overwrite_table(rows, f"{run}/merged", [partition_col], rebalance)
    _publish(spark, f"{run}/merged", path, folders)
    if path_exists(spark, f"{run}/merged"):
        _advance_marks(spark, path, f"{run}/merged")
    delete_own(spark, run)


def append_load(spark: SparkSession, rows: DataFrame, path: str) -> bool:
    """Append ``rows`` to a table as its next load (partition column ``load``, 1, 2, ...); returns False if there are none.

    The load is written beside the table and moved into it when complete, so a run that stops half-way adds nothing."""
    staged = f"{_staging_root(path)}/{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    if not has_data(spark, staged):
        delete_own(spark, staged)
        return False
    number = last_load(spark, path) + 1
    _write_schema(spark, path, StructType([*rows.schema.fields, StructField("load", LongType())]))
    source, fs = _hadoop_path(spark, staged)
    if not fs.rename(source, _hadoop_path(spark, f"{path}/load={number}")[0]):
        raise OSError(f"load {number} of {path} could not be put in place")
    return True


def not_loaded(spark: SparkSession, rows: DataFrame, *paths: str) -> DataFrame:
    """The raw rows whose file and load time none of the tables has; tables that don't exist yet have none."""
    for path in paths:
        if path_exists(spark, path):
            loaded = read_layer(spark, path).select("file_name", "ingested_at").distinct()
            rows = rows.join(loaded, ["file_name", "ingested_at"], "left_anti").select(*rows.columns)
    return rows


def last_load(spark: SparkSession, path: str) -> int:
    """Number of a table's latest load; 0 without any."""
    return max((int(f.split("=")[1]) for f in _partition_folders(spark, path)), default=0) if path_exists(spark, path) else 0


def read_progress(spark: SparkSession, path: str) -> int:
    """The load up to which a folder's tables are complete; 0 at first."""
    return int(_read_text(spark, f"{path}/_progress") or 0)


def write_progress(spark: SparkSession, path: str, load: int) -> None:
    _write_text(spark, f"{path}/_progress", str(load))
