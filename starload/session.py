"""Session construction and the shared work folder.

Jobs that write intermediate snapshots put them under the folder named by the
session setting ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; only in local mode, where one machine does all the work, may it be
unset, and then each application gets a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "starload",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for warehouse loads.

    Adaptive execution re-plans joins at runtime (broadcasting a side that turns out
    small, splitting skewed partitions such as the walk-in patient) and coalesces
    small shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_local_roots: dict[str, str] = {}  # folders made for applications without the setting


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, or a local one if it is unset in local mode."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        context = spark.sparkContext
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        if context.applicationId not in _local_roots:
            _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="starload-")
        root = _local_roots[context.applicationId]
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:  # Spark Connect sessions have no SparkContext
        pass
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one run's output."""
    path = os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path
