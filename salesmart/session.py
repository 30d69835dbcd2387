"""Session helpers: a configured local session and a shared work folder.

Jobs that write (snapshots, loads, published reports, streams) need a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; jobs read it from the session.  Only a local session
without that setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "salesmart") -> SparkSession:
    """A session tuned for these jobs.

    Adaptive execution re-plans joins at run time, coalesces small shuffle
    partitions and splits skewed ones.  The web UI stays off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses the folder the session already has.  A local session without one gets
    a fresh temporary folder; any other master must name one, because a
    machine-local folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/salesmart-runs/{label}-{uuid.uuid4().hex[:12]}"
