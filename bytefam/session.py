"""Session settings: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    return root or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making a private one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is; without it
    a cluster session is refused, since a folder on the driver's disk is not visible to the
    executors. A local session without it (tests, a laptop) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = checkpoint_root(spark)
    if root is not None:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage for this cluster")
    root = tempfile.mkdtemp(prefix="bytefam-checkpoint-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of a job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
