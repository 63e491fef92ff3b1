"""Reading the source database and a live broker directly, where their connectors are installed.

Neither is exercised by the test suite: both need a running server (or a database that only its
own process sees).  The rest of the library consumes their output through the same DataFrames as
the file-based readers in ``pitflow.sources.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitflow import schemas
from pitflow.operators.cdc import snapshot_records


def jdbc_table(spark: SparkSession, url: str, table: str, split_col: str, lower: int, upper: int,
               partitions: int, properties: dict | None = None) -> DataFrame:
    """A source table read in ``partitions`` parallel range queries over ``split_col``
    (e.g. ``trip_id``), so a large table is never pulled through one connection."""
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def jdbc_snapshot(spark: SparkSession, url: str, table: str, snapshot_ts: str, split_col: str, lower: int,
                  upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """The source trip table as initial snapshot change records (op 'r')."""
    return snapshot_records(jdbc_table(spark, url, table, split_col, lower, upper, partitions, properties),
                            snapshot_ts)


def kafka_change_stream(spark: SparkSession, servers: str, topics: str, value_schema_json: str,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Change records from a broker, shaped like the topic table (topic, partition, offset, key,
    value, timestamp).  ``value_schema_json`` is the Avro schema of the envelope; records carry
    plain Avro (no registry framing).  Needs the Kafka and Avro packages on the classpath."""
    from pyspark.sql.avro.functions import from_avro

    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    envelope = from_avro(F.col("value"), value_schema_json)
    return raw.select("topic", "partition", "offset",
                      F.from_json(F.col("key").cast("string"), "trip_id BIGINT").alias("key"),
                      envelope.cast(schemas.CHANGE_VALUE).alias("value"),
                      F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))
