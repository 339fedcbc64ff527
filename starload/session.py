"""Session settings and shared folders.

Jobs never create their own session; they take the caller's. ``configure`` applies settings that
every job here benefits from when the caller owns the session (tests, the command line, the
timing script). ``work_root`` finds the shared folder for materialised intermediates: the
session's checkpoint directory, which on a cluster must be a shared file system or object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "starload",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or get) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the running session. Raises when none is set: on a cluster
    the operator must name a shared folder, and a machine-local default would lose data when an
    executor goes away.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return found.rstrip("/")


def work_root(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint directory for one job run."""
    return f"{checkpoint_dir(spark)}/starload/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "stage"):
    """Write ``df`` as Parquet to a new folder under the checkpoint directory and read it back.

    Cuts the lineage like ``checkpoint()`` (the shared folder survives the loss of any
    executor), but stores columnar, compressed rows and computes ``df`` once.
    """
    spark = df.sparkSession
    path = work_root(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
