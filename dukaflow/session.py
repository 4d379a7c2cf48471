"""Spark session set-up and the shared work folder.

Jobs that must survive the loss of an executor cut long lineages with
``DataFrame.checkpoint()`` and keep streaming progress and snapshot tables in
a folder every node can reach. That folder is the cluster's
``spark.checkpoint.dir``; it is read from the session. Only a local session
(tests, a laptop) gets a private folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # split a skewed join partition even when that costs an extra shuffle for a later aggregate
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "dukaflow", master: str | None = None, **conf) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, set on the session if it was unset.

    On a cluster the setting must be given; a machine-local folder would not
    survive the loss of the machine. A local session gets a fresh temporary
    folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current is None:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder shared by all nodes"
                )
            current = tempfile.mkdtemp(prefix="dukaflow-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing sub-folder of the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
