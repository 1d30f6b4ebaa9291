"""Session-level settings shared by jobs: where durable side outputs go."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and side tables.

    The folder named by ``spark.checkpoint.dir`` (or already set as the
    context's checkpoint folder) is used as is; on a cluster it must be
    storage every executor sees. Only a local-mode session without either
    gets a fresh private folder, set as its checkpoint folder so later calls
    agree.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a shared folder for side outputs"
        )
    folder = tempfile.mkdtemp(prefix="marquee-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the work folder for one written table."""
    return os.path.join(work_dir(spark), "marquee", name, uuid.uuid4().hex)
