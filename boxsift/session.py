"""Session helpers: recommended settings and the shared work folder.

Jobs that must write (ledgers, images, CSV exports, stream checkpoints) keep
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage (HDFS, S3, a network mount) on a cluster.
Only when it is unset, as in a local run, a fresh local folder is created and
set, so the same code runs unchanged in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Fetches and file writes are side effects; a speculative copy would repeat them.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "boxsift",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). If
    neither is set, a local run gets a new local folder and a cluster an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_uuid_leaf(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        # the setting itself cannot change at run time
        configured = tempfile.mkdtemp(prefix="boxsift-work-")
    sc.setCheckpointDir(configured)
    return configured


def _strip_uuid_leaf(path: str) -> str:
    # SparkContext.setCheckpointDir appends a random sub-folder; jobs write next to it.
    parent, leaf = os.path.split(path.rstrip("/"))
    try:
        uuid.UUID(leaf)
        return parent
    except ValueError:
        return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, under the shared work folder."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
