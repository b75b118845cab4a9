"""Top-k and top-n-per-group with a total, deterministic order.

Reports rank on one measure.  To make every run give the same rows, the
measure is ordered descending with NULLs last and ties are broken by the
listed key columns ascending with NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str | Column, ties: Sequence[str]) -> list[Column]:
    """Measure descending, NULLs last; then each tie column ascending, NULLs last."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return [m.desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]]


def top_k(df: DataFrame, measure: str | Column, ties: Sequence[str], k: int) -> DataFrame:
    """The k rows with the largest measure.

    Planned as a take-ordered step: every task keeps its own k best rows and
    only those reach the final merge, so nothing else is shuffled.
    """
    return df.orderBy(*ranking_order(measure, ties)).limit(k)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """At most n rows per group of ``keys``, by ``order``; optionally numbered in ``rank_col``.

    A row-number filter lets Spark cut each group to n rows inside every
    task before the shuffle, so a group holding a large share of the rows
    still moves only n rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rn"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)
