"""Session helpers: a configured SparkSession and shared working folders.

Jobs that persist state (sync targets, stream checkpoints, exports) need a
folder that every executor can reach.  On a cluster that is the folder named
by ``spark.checkpoint.dir``; this module reads it from the session and only
makes a private one when the session runs in local mode and has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every tidemark session wants: adaptive execution for runtime
#: re-planning and skew splitting, UTC so timestamp text is stable, and no UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only from measured sizes: no broadcast planned from size
    # estimates, while adaptive execution may still broadcast a join side
    # whose shuffle output it has measured below the adaptive threshold.
    # Explicit hints (after an exact count) are unaffected.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running counts, distinct messages) grows with the
    # number of keys: keep it in RocksDB, off the JVM heap, with changelog
    # checkpoints so each micro-batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tidemark",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with tidemark's defaults applied.  Without
    ``master`` and ``shuffle_partitions``, those of the submitted application
    or of the cluster hold."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(DEFAULT_CONF)
    if master is not None:
        settings["spark.master"] = master
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or a directory set earlier with
    ``setCheckpointDir``).  When neither is set and the session runs in
    local mode, a private folder is created; on a cluster the setting is
    required because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def table_path(source_dir: str, table: str) -> str:
    """Path of table ``table`` stored as ``<table>.parquet`` in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def stream_path(source_dir: str, table: str) -> str:
    """The same path for a stream, which may read a single file or a folder of
    files only where the path is a pattern."""
    return f"{source_dir.rstrip('/')}/{{{table}}}.parquet"
