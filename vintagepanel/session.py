"""Spark session settings and the shared working folder.

The jobs rely on three session properties:

* ANSI mode (Spark's default) so that a decimal that does not fit its
  column type raises instead of silently becoming NULL;
* a UTC session time zone, so dates and wall-clock stamps do not drift;
* adaptive query execution, which coalesces small shuffle partitions,
  turns joins against small runtime results into broadcast joins and
  splits skewed join partitions.

Jobs that write (snapshots, history, mart, views, stream checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``
so that every executor sees them and they survive a lost executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session running these jobs should carry.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    # Streaming state (running counts per release and key) lives in RocksDB on
    # local disk instead of executor memory, so it can grow with the data.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "vintagepanel",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by the session's checkpoint setting.

    The value comes from the session (``spark.checkpoint.dir`` or a folder
    set with ``SparkContext.setCheckpointDir``). Only a local-mode session
    without such a folder gets a fresh private one, since there the driver
    and the executors share one machine; a cluster session must name it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every "
            "executor can reach (for example on HDFS or an object store)"
        )
    local = tempfile.mkdtemp(prefix="vintagepanel-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/vintagepanel-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
