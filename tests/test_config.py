"""Output folders live under the session's checkpoint root, one new folder per run."""

from __future__ import annotations

from arenaflow.config import checkpoint_root, job_dir


def test_job_dirs_are_new_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = job_dir(spark, "enrich_fights"), job_dir(spark, "enrich_fights")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == root
