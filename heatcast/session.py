"""Session set-up and the shared folder where jobs keep their tables.

Jobs that write (cleaned tables, models, monthly files, stream checkpoints)
put their output under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  A job never
invents a machine-local folder on a cluster: when the setting is missing on a
non-local master, it stops with an error instead.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

STORE_CONF = "heatcast.store.dir"

# Settings every job relies on: UTC days, adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast), and the
# RocksDB state store so streaming state spills to disk instead of the heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "heatcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``master`` is left to the cluster launcher when None.  Extra settings
    override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``heatcast.store.dir`` or else ``spark.checkpoint.dir``.  On a
    local master with neither set, a fresh temporary folder is created and
    registered as the checkpoint folder; on a cluster that is an error.
    """
    for key in (STORE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.conf.get("spark.master", "").startswith("local"):
        path = tempfile.mkdtemp(prefix="heatcast-")
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set(STORE_CONF, path)
        return path
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: if Spark has no checkpoint folder
    yet, use ``checkpoints/`` under the shared folder (only when unset)."""
    try:
        context = spark.sparkContext
    except (AttributeError, PySparkNotImplementedError):
        return
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/heatcast/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
