"""Session settings and working folders.

Every job works in UTC: event times are epoch milliseconds and the windows are
epoch-aligned, so the session time zone must not shift them.

Jobs that write (stream checkpoints, sinks, loop state, merged tables) put their
files under the folder the cluster names in ``spark.checkpoint.dir``; only when
that setting is absent (a local session, a test) is a private folder created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (event times are epoch based)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set on a local session, creates a private folder and registers
    it as the checkpoint folder so that ``DataFrame.checkpoint`` works as
    well; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The context appends a random sub-folder; its parent is the shared root.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder on storage shared by the cluster")
    root = tempfile.mkdtemp(prefix="eventlens-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/eventlens/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
