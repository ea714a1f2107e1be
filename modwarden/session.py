"""Session helpers: shared folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``) to a folder
    every executor reaches.  Only a local-mode session, where driver and
    executors share one machine, gets a fresh local folder when unset.
    """
    base = checkpoint_dir(spark)
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="modwarden-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the session's checkpoint folder.

    Streaming checkpoints, staging tables and job outputs that must
    survive the loss of an executor live here, never on a machine-local
    disk of a cluster.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def temporary_dir(spark: SparkSession, purpose: str) -> str:
    """As :func:`shared_dir`, but made at once and removed with all it holds when the session's JVM ends."""
    folder = shared_dir(spark, purpose)
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(context._jsc.hadoopConfiguration())
    store.mkdirs(path)
    store.deleteOnExit(path)
    return folder


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder`` that a finished write left there; none if it does not exist."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(context._jsc.hadoopConfiguration())
    done = store.globStatus(context._jvm.org.apache.hadoop.fs.Path(path, "*/_SUCCESS")) or []
    return sorted(f.getPath().getParent().getName() for f in done)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and forget how it was computed.

    A reliable checkpoint in the shared folder: an iterative job neither
    grows its plan nor recomputes earlier rounds after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def recommended_conf() -> dict[str, str]:
    """Session settings the jobs are designed around.

    * UTC session time: comment times, hours and days are UTC.
    * Adaptive execution with partition coalescing and skew-join splitting:
      joins on a hot video are split at run time.
    * RocksDB state store: the streams keep per-message and per-group
      state that outgrows executor memory on a large topic.
    * Checkpoints of tables that are no longer used are removed.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def build_session(app_name: str = "modwarden", **overrides: str) -> SparkSession:
    """A session with :func:`recommended_conf` applied (``overrides`` win)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**recommended_conf(), **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
