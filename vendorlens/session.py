"""Session helpers: recommended settings and shared storage locations."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Adaptive execution re-plans joins
# from measured sizes (broadcasting a side only when it is actually small)
# and splits skewed shuffle partitions; UTC keeps timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "vendorlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder: shared storage on a cluster."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when unset.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that value
    is always used.  Only when neither the context nor the configuration has
    one (as in a bare local session) is a folder inside the warehouse chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    folder = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def unique_suffix() -> str:
    """A sortable, collision-free suffix for versioned output folders."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
