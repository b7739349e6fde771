"""Where jobs keep what they write: models, tables, stream checkpoints.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session. Only a local-mode session with no
such setting gets a private temporary folder; a cluster session without it is an
error, because executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "borrowlens"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="borrowlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the checkpoint root, e.g. for a saved model."""
    return "/".join([checkpoint_root(spark), PACKAGE_FOLDER, *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that later steps start from its rows."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
