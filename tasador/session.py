"""Session helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables (model bundles, result folders, stream checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``. A local session
without that setting gets a private temporary folder; a cluster session without it is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tasador-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one job's output under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tasador/{name}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write a reused table once to the shared folder and read it from there.

    It cuts the lineage: a lost executor does not lose it, and later jobs read only the columns
    they need. ``DataFrame.checkpoint`` would compute the table twice.
    """
    path = work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Keep a table in the shared folder with its partitions and the order of their rows.

    Forests depend on that order. The rows are cached meanwhile, so that they are computed once.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def session_key(spark: SparkSession) -> tuple:
    """A key for results cached per session: a stopped and recreated session never
    matches, even if the Python object id is reused."""
    return (spark.sparkContext.applicationId, id(spark))
