"""Where jobs put the files they write.

Jobs that store tables or cut lineage need a folder every executor can reach.
On a cluster that is the shared folder named by ``spark.checkpoint.dir``; the
session is only given a folder of its own when none is set and Spark runs in
local mode (tests, a laptop). Each run writes under a fresh, uniquely named
sub-folder, so concurrent runs never collide and lazy results that read those
files stay valid.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints."""
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="pitwall-")
    spark.sparkContext.setCheckpointDir(root)
    return _configured_checkpoint_dir(spark) or root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A new catalog identifier (database name) for one run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = shared_root(spark)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root
