"""Where jobs keep the tables they write.

Jobs write their outputs and lineage-cutting copies under the shared folder
the cluster names in ``spark.checkpoint.dir``, so every executor can read
them and a lost executor does not lose them. Only a local session may fall
back to a folder of its own, for tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir``. When it is unset on a local master, a
    fresh folder is made and registered; on a cluster an unset value is an
    error, since machine-local folders are not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="dailywx-")
    spark.sparkContext.setCheckpointDir(folder)
    return shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new path for one run of ``job`` inside the shared folder; Spark's
    writers make the folders below it."""
    return f"{shared_dir(spark)}/dailywx-runs/{job}-{uuid.uuid4().hex[:12]}"
