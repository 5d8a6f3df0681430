"""Session construction and shared working folders.

Jobs that write (snapshots, ingest logs, compacted tables) put their output
under the folder the cluster names in ``spark.checkpoint.dir``, which must
be shared storage visible to every executor.  A fresh sub-folder is taken
for each run so nothing earlier is ever overwritten or deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings every forecourt session wants: adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting) and UTC as the
# session zone so that rendered timestamps are unambiguous.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "forecourt", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the forecourt defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext, or None on a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be set: a job must not fall back to a machine-local folder that
    other executors cannot see.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call sparkContext.setCheckpointDir) before running jobs "
            "that write")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{checkpoint_root(spark)}/forecourt/{label}-{stamp}"
