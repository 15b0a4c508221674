"""Where jobs put their output when the caller names no folder.

Output goes under the cluster's shared checkpoint folder (the session's
``spark.checkpoint.dir``), which every executor can reach and which survives
the loss of any one machine. The session setting is read, never overridden.
Only a local-mode session (one machine, as in tests and notebooks) without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_SUBDIR = "tillscope-output"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises on a cluster session without one; a local-mode session without
    one is given a new private folder, which all its executor threads share.
    """
    try:
        context = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions expose no context; only the setting can be read.
        context = None
    # The setting itself comes first: Spark adds a new random part to it in every session.
    folder = spark.conf.get("spark.checkpoint.dir", None) or (
        context.getCheckpointDir() if context else None
    )
    if folder:
        return folder
    if context is not None and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-"))
        return context.getCheckpointDir()
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir to a location all executors reach"
    )


def job_output_dir(spark: SparkSession, job: str) -> str:
    """Fixed output folder of ``job``: a rerun replaces the previous run's tables."""
    return os.path.join(shared_dir(spark), OUTPUT_SUBDIR, job)


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), OUTPUT_SUBDIR, f"{job}-{uuid.uuid4().hex}")
