"""Session settings and the shared working folder.

Jobs write their outputs and cut long lineages under the folder the cluster names
in ``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local-mode session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. The session zone does not change any result
# (windows and days are computed from epoch values), but UTC keeps displays stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxRecordsPerFile": "0",
    # Per-window outputs have one folder per window; list them with a bounded number
    # of tasks instead of one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "arenaflow", **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads the directory already set on the context, then ``spark.checkpoint.dir``.
    A local-mode session with neither gets a fresh temporary folder; any other
    session must name shared storage, so the call fails instead of guessing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="arenaflow-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the executors can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/arenaflow-runs/{job}/{uuid.uuid4().hex}"
