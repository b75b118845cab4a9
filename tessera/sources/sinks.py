"""Writing reports and intermediate tables.

Reports are written as distributed tables rather than printed.  A table
written and read back also cuts the lineage of a long job: if an executor
is lost later, Spark re-reads the written files instead of recomputing
everything before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as a table in format ``fmt`` at ``path``."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_report`."""
    return spark.read.format(fmt).load(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from storage."""
    write_report(df, path)
    return read_report(spark, path)
