"""Session helpers: the shared work folder and sensible defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "keyfold",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_spark_subdir(current) else current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that all "
            "executors can reach")
    folder = tempfile.mkdtemp(prefix="keyfold-")
    sc.setCheckpointDir(folder)
    return folder


def _is_spark_subdir(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder to the given directory.
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
    except ValueError:
        return False
    return True


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "keyfold-work", f"{name}-{uuid.uuid4().hex[:12]}")
