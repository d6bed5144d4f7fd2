"""Session settings and shared storage locations.

All jobs compute times in UTC, so every entry point pins the session time zone.
Intermediate tables and job outputs without an explicit location go under the
cluster's checkpoint folder (``spark.checkpoint.dir``), which on a cluster must be a
shared file system. Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"

# Streaming state (the de-duplication keys of landed inputs grow with every run) lives in
# RocksDB on local disk, backed up to the checkpoint, rather than on the executor heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "accountlens") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE with skew handling, no UI,
    streaming state in RocksDB, and checkpoint files removed once nothing refers to them."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def ensure_utc(spark: SparkSession) -> None:
    """Pin what results depend on: UTC, in which times and dates are defined, and how JSON is read."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # An object with a repeated key is valid JSON; the last value counts.
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set up on first use.

    The folder named in ``spark.checkpoint.dir`` (or one already set on the context) is
    used as is. A local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="accountlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/accountlens/{name}-{uuid.uuid4().hex}"


def keyed_location(spark: SparkSession, name: str, key: str) -> str:
    """A folder under the checkpoint folder that is the same for every call with ``key``.

    With ``spark.checkpoint.dir`` set, it is the same in every application too.
    """
    root = (spark.conf.get(_CHECKPOINT_CONF, None) or checkpoint_root(spark)).rstrip("/")
    digest = hashlib.sha256(key.encode("utf-8")).hexdigest()[:16]
    return f"{root}/accountlens/{name}-{digest}"
