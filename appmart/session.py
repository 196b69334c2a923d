"""Session settings and the shared working folder of the jobs.

Jobs write their tables below the folder that the cluster names in
``spark.checkpoint.dir``: it is shared by all executors, so a written table
survives the loss of any executor and cuts long lineages. The folder is read
from the session; only a local session without one gets a fresh temporary
folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of
# small sides, partition coalescing, skew splitting), UTC wall clocks, and
# tasks that write up to 64 folders of a partitioned table side by side, so
# that they needn't sort their rows, texts and all, by folder first.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


# Raise this when a change of the code makes stored tables unusable.
STATE_VERSION = 3


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on and make sure a checkpoint folder exists."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is taken from ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a new temporary folder is created and
    registered; a cluster session without the setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="appmart-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for the stored tables derived from the input folder ``data_dir``.

    The folder is named by the input folder's path, so stored tables carry on
    when new files arrive there. Setting ``spark.appmart.run.tag`` gives a run
    its own folder; a new ``STATE_VERSION`` leaves tables of an older layout behind.
    """
    base = checkpoint_dir(spark).rstrip("/")
    # getCheckpointDir appends a per-application folder; keep the stored
    # tables beside it so that later sessions find them again.
    root = base.rsplit("/", 1)[0] if "/" in base.rstrip("/") else base
    tag = spark.conf.get("spark.appmart.run.tag", "") or ""
    digest = hashlib.sha1(f"{_absolute(data_dir)}|{tag}|{STATE_VERSION}".encode("utf-8")).hexdigest()[:16]
    return "/".join([root, "appmart", digest, *parts])


def _absolute(path: str) -> str:
    """The same text for a local folder however it is written; paths of other stores stay as they are."""
    local = path[len("file:"):] if path.startswith("file:") else path
    return local.rstrip("/") if "://" in local else os.path.abspath(local)
