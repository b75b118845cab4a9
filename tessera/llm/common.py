"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import run_dir
from tessera.sources.sinks import materialize

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"

#: The columns of a table of documents.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: Lets Spark delete a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the table read back, which cuts its lineage.

    The shuffle files behind the table serve no one any more and are deleted at once.
    """
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        return materialize(spark, df, run_dir(spark, job))
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def drawn(key: Column, share: float) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows, drawn by the hash ``key``."""
    return F.pmod(key, F.lit(1 << 40)) < min(1.0, share) * (1 << 40)


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def window_hashes(words: Column, n: int) -> Column:
    """A 64-bit hash of every window of ``n`` consecutive words; none if there are fewer words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    bind = lambda value, then: F.transform(F.array(value), then)[0]

    def widen(h: Column, width: int) -> Column:
        # hashes of windows of ``width`` words become hashes of wider ones, at most twice as wide
        if width == n:
            return h
        step = min(width, n - width)
        joined = F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0))), F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))
        return bind(joined, lambda x: widen(x, width + step))

    return bind(hashes, lambda h: widen(h, 1))


def row_key(df: DataFrame) -> Column:
    """A 64-bit hash of a document row, for finding the row again beside its ``doc_id``."""
    return F.xxhash64(*(F.coalesce(df[c].cast("string"), F.lit("\0")) for c in ("doc_id", "lang", "source", "text")))


def bound(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    The optimizer copies the expression of a plain column into every later use of it, also into loops over arrays; it
    does not copy exploded ones.
    """
    both = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.explode(F.array(both)).alias("bound row")).select(*rows.columns, "bound row.*")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carries_other_columns(stage: Stage) -> Stage:
    """Let a stage see the columns of documents only; all others travel in one column, so that no name can clash."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
        if not others:
            return stage(spark, docs, root)
        place = {c: F.col(f"`other columns`.o{i}").alias(c) for i, c in enumerate(others)}
        packed = F.struct(*(F.col(f"`{c.replace('`', '``')}`").alias(f"o{i}") for i, c in enumerate(others)))
        out = stage(spark, docs.select(*(c for c in docs.columns if c in DOCUMENT_COLUMNS), packed.alias("other columns")), root)
        return out.select(*(place.get(c, c) for c in docs.columns))

    return run
