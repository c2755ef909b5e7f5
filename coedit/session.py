"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that cut lineage or keep restartable state need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it, and invents one only for a
session in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "coedit", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Times are read and written as UTC, adaptive execution re-plans joins and
    shuffle sizes at run time, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Sides of a join up to this size, by the files they are read from, are broadcast.
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the SparkContext's checkpoint folder, or ``spark.checkpoint.dir``
    when only the setting is present.  When neither is set, a session in
    local mode gets a fresh local folder; any other raises, since a folder on
    one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh
        # local folder serves it.
        configured = tempfile.mkdtemp(prefix="coedit-checkpoint-")
    if not configured:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or SparkContext.setCheckpointDir) to a folder "
            "shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for the named job's tables under the shared checkpoint folder.

    With ``fresh`` every call gets its own folder; otherwise the name alone
    fixes the folder, so a restarted job finds what it committed before.
    """
    base = checkpoint_dir(spark).rstrip("/")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return os.path.join(base, "coedit-work", leaf)
