"""Session helpers: building a session, pinning UTC, and the shared work folder.

Jobs that write (streaming checkpoints, sink tables, archives) keep their files
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must
be on shared storage so that a lost executor or a restarted driver finds the
same files. Only a local-mode session without the setting gets a private
scratch folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Streaming state (deduplication horizons, running aggregates) lives on local
# disk in RocksDB instead of executor memory, and each checkpoint uploads only
# the changes since the previous one.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = "local[*]", app_name: str = "clickwell", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session configured the way the jobs expect.

    ``master`` None leaves the master to spark-submit. Adaptive execution
    re-plans joins and shuffle sizes at run time, and its
    skew-join handling splits partitions of hot keys. Streaming state is kept
    in RocksDB. The web UI is off.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Render and truncate times in UTC, as every job does."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Keep the state of streams that start from now on in RocksDB, which keyed state with timers or versions needs."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a private scratch folder is created and set;
    on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    scratch = tempfile.mkdtemp(prefix="clickwell-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return a
    DataFrame reading it, cutting the lineage. Jobs that consume one
    intermediate in several branches use it so the source is scanned and
    parsed once; the files are on shared storage, so a lost executor does not
    lose them."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries started inside remove their shuffle files when they end, rather
    than when the driver next collects garbage. For jobs that write a table and
    go on from it; the shuffles of a running query stay, so lost executors do no harm."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    path = f"{shared_dir(spark)}/clickwell-runs/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
