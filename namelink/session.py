"""Session helpers: a tuned local session for development and the shared work folder."""

from __future__ import annotations

import os
import uuid
from zlib import crc32

from pyspark.sql import SparkSession

# Settings every namelink job relies on.  AQE re-plans joins at runtime (broadcast
# conversion, skew splitting, partition coalescing); UTC keeps timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Checkpoints written by a run are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stream dedupe state grows with the feed; RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_DIR_CONF = "spark.namelink.output.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "namelink", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings namelink expects.

    On a cluster, pass ``master=None`` to keep the master spark-submit sets, and
    a shuffle partition count that suits the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (builder.appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``SparkContext.getCheckpointDir`` or
    ``spark.checkpoint.dir``).  Only when the session names none is one set: a
    folder under the warehouse directory (``spark.sql.warehouse.dir``), the
    storage the cluster already shares for tables.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            configured = f"{warehouse}/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for the tables jobs deliver: ``spark.namelink.output.dir``, else a
    folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    # SparkContext puts checkpoints in <dir>/<uuid>; deliver beside that folder.
    return os.path.dirname(base) + "/namelink-tables"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run's intermediate data."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def kept_path(spark: SparkSession, name: str, folder: str) -> str:
    """Where a job keeps what it needs again the next time it runs over the inputs in ``folder``."""
    return f"{output_dir(spark)}/{name}-{crc32(folder.rstrip('/').encode()):08x}"
