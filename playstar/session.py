"""Spark session settings and shared storage locations.

Jobs never pick a machine-local folder on their own: checkpoints go to the
folder the cluster names in ``spark.checkpoint.dir`` and warehouse tables to
the folder named by ``playstar.warehouse.dir`` (falling back to Spark's own
``spark.sql.warehouse.dir``).  Both are shared file systems on a cluster.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "playstar.warehouse.dir"

# Settings every job relies on: adaptive execution re-plans joins from
# measured sizes (runtime broadcast, skew splitting, partition coalescing),
# and ANSI mode makes bad casts fail instead of turning into NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "playstar",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of warehouse tables for this session."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/playstar"
    return _strip_slash(root)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the warehouse root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when unset.

    The cluster's ``spark.checkpoint.dir`` wins; without it the folder goes
    under the warehouse root, which is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
