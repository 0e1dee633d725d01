"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects: UTC session clock, adaptive execution (which
#: coalesces small shuffles, splits skewed join partitions and turns joins
#: with a small measured side into broadcasts) and Arrow for grouped Python.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tickloom", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    path = checkpoint_dir(spark)
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder every executor can reach"
        )
    return path


def _ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder; in local mode a fresh scratch folder when none is named.

    On a cluster only a folder the cluster names is used (a machine-local
    folder would not survive the loss of that machine).
    """
    path = checkpoint_dir(spark)
    if path:
        return path
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tickloom-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate table that later steps read several times.

    The table is checkpointed (written once to the checkpoint folder and read
    back), so later steps plan against a small scan instead of the whole
    upstream plan, and executors lost later recompute nothing upstream.
    Without any usable checkpoint folder the table is persisted instead.
    """
    if _ensure_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
