"""Where tables live and where jobs may write.

Tables are Parquet datasets named ``<root>/<name>.parquet``.  Jobs that
write intermediate or output tables put them under the shared folder the
cluster names in ``spark.checkpoint.dir``, so that every executor can read
them and so that lost executors can be replaced without losing work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from the session's checkpoint directory.  Only a local session
    without one (a test or a laptop run) gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        elif spark.sparkContext.master.startswith("local"):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = spark.sparkContext.getCheckpointDir()
    return current


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Name each DataFrame as a session view, so that SQL users can query it (names are case-insensitive)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def sql_report(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` over the given DataFrames, each registered under its keyword name."""
    register_views(spark, **frames)
    return spark.sql(sql)
