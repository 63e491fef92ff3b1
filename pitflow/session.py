"""Session helpers: a configured SparkSession and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock (naive) timestamps are handled without a zone,
# but date_trunc-style helpers and the JSON writer still consult the session zone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WAREHOUSE_CONF = "spark.pitflow.warehouse"


def build_session(master: str = "local[*]", app: str = "pitflow", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, for written tables and stream checkpoints.

    Order: ``spark.pitflow.warehouse``, then the cluster's ``spark.checkpoint.dir``.  Only a
    local-mode session with neither set gets a fresh temporary folder (as in tests); on a
    cluster a machine-local folder would be invisible to other executors, so that is an error.
    """
    for key in (WAREHOUSE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pitflow-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set(WAREHOUSE_CONF, folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir (or spark.pitflow.warehouse) to a shared folder")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/pitflow/{label}-{uuid.uuid4().hex[:12]}"
