"""Session construction and shared scratch space.

Jobs never create their own session; they take one. `build_session` is a
convenience for scripts and tests with settings that suit these jobs: adaptive
execution (runtime join re-planning, partition coalescing, skew-join splitting),
UTC session time, no web UI, and checkpoint files removed once unreferenced.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tributary") -> SparkSession:
    """Create or get a session configured for these jobs."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's `spark.checkpoint.dir` (or a directory already set on the
    context). Only a local session with neither set gets a fresh temporary
    folder registered as its checkpoint directory; a cluster session without
    the setting is an error, since a machine-local folder is not shared.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext (Spark Connect) use the setting alone
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        configured = tempfile.mkdtemp(prefix="tributary-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
