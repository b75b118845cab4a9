"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in four, by a checksum of its ``doc_id``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def learning_labels(labels: DataFrame, name: str) -> DataFrame:
    """``doc_id`` and ``label`` of the rows that are not held out; of repeated ids the larger label holds."""
    known = labels.where(F.col(name).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max(name).cast("double").alias("label"))
