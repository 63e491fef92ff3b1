"""Readers for the three input tables, in batch or as a stream, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitflow import schemas

RAW_TABLE = "raw_haulage_trips"
TOPIC_TABLE = "haulage_trip_changes"
SOURCE_TABLE = "haulage_trips"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table: JSON payload text, landed file name, row number and load time."""
    return spark.read.parquet(table_path(data_dir, RAW_TABLE))


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records still on the topics, in batch."""
    return spark.read.parquet(table_path(data_dir, TOPIC_TABLE))


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source trip table as read at snapshot time."""
    return spark.read.parquet(table_path(data_dir, SOURCE_TABLE))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """File streams need a folder or a glob; a single file is addressed as a one-file glob."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or single file) as a file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def stream_raw(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, schemas.RAW_TABLE, max_files_per_trigger)


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, schemas.TOPIC_RECORD, max_files_per_trigger)
