"""Session helpers: recommended settings and the shared work location.

Jobs that store tables (stable tables, lookups, exports, stream checkpoints) write
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage on a cluster; it is read from the session, never invented, except in
local mode where a fresh temporary folder is allowed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    In local mode, when nothing is configured, a fresh temporary folder is set as the
    checkpoint directory. On a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="carelake-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/carelake/{name}/{uuid.uuid4().hex}"
