"""Intermediate results written once to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitflow.session import run_dir


def written(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and return it read back.

    This cuts the lineage: what is read later survives lost executors and is never computed twice.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, label: str) -> DataFrame:
    """Each row of ``df`` as a struct ``doc`` with a number of its own: (row, doc).  Written, so that the numbers stay the same however often it is read."""
    return written(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), label)
