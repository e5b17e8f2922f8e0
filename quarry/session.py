"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster, leave ``master`` unset so that spark-submit decides; size
    ``shuffle_partitions`` to the data (about 128-256 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context for ``DataFrame.checkpoint()``.

    A cluster must name one in ``spark.checkpoint.dir``; only a local session without one
    gets a temporary folder on this machine.
    """
    current = checkpoint_dir(spark)
    if current:
        return ensure_checkpoint_dir(spark, current)
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="quarry-checkpoint-"))
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for this run only."""
    root = require_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
