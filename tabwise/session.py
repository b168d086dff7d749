"""Session helpers: configuration defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Adaptive execution re-plans joins,
#: coalesces small shuffle partitions towards the advisory size at run time,
#: and splits skewed partitions of a sort-merge join; scans read splits of
#: about the same size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "tabwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved models and written tables.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a fresh local folder is made and registered
    as the checkpoint folder; on a cluster an unset folder is an error,
    because a machine-local folder is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="tabwise-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the work folder for one run's output; Spark
    creates the folder when it writes."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
