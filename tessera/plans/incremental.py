"""Incremental loads that take each delivered file exactly once, across stops and restarts.

A target folder holds three things:

* ``pending/batch_id=<n>`` - the files chosen for batch n, written first;
* ``data/batch_id=<n>`` - the rows produced from exactly those files;
* ``commits/batch_id=<n>`` - a copy of the pending list, written last.

A batch counts only once its commit is complete (its ``_SUCCESS`` marker
exists).  A run that stops before that leaves a batch that readers ignore;
the next run picks the same batch number, chooses the files again and
overwrites the leftovers, so no file is lost or loaded twice.  Data and
commit both derive from the written pending list, so they always agree
even if new files arrive in the middle of a run.  One run at a time may
write to a target (the scheduler's job); two concurrent runs could pick
the same batch number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import event_time
from tessera.plans.ingest import PARSED_PARTITIONS, by_code, parsed_records
from tessera.plans.telemetry import daily_ratings, power, viewing_lines
from tessera.schemas import STB_EVENT_COLUMNS
from tessera.sources.enrolment import type_enrolments
from tessera.sources.sinks import read_report, write_report
from tessera.sources.stb_log import accepted_events


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_batches(spark: SparkSession, target: str) -> list[int]:
    """Batch numbers whose commit record is complete, ascending."""
    fs, root = _fs(spark, f"{target}/commits")
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def loaded_files(spark: SparkSession, target: str, file_col: str) -> DataFrame | None:
    """Files of all committed batches, or None before the first commit."""
    batches = committed_batches(spark, target)
    if not batches:
        return None
    return read_report(spark, f"{target}/commits").where(F.col("batch_id").isin(batches)).select(file_col)


def plan_batch(spark: SparkSession, delivered: DataFrame, target: str, file_col: str) -> int | None:
    """Write the list of delivered files not yet loaded as the next batch; None when there are none."""
    batches = committed_batches(spark, target)
    batch = (batches[-1] + 1) if batches else 0
    files = delivered.select(file_col).distinct()
    done = loaded_files(spark, target, file_col)
    if done is not None:
        files = files.join(done, file_col, "left_anti")
    write_report(files, f"{target}/pending/batch_id={batch}")
    pending = read_report(spark, f"{target}/pending/batch_id={batch}")
    return batch if pending.limit(1).count() > 0 else None


def pending_files(spark: SparkSession, target: str, batch: int) -> DataFrame:
    """The files chosen for ``batch``."""
    return read_report(spark, f"{target}/pending/batch_id={batch}")


def write_batch(
    spark: SparkSession,
    delivered: DataFrame,
    target: str,
    file_col: str,
    batch: int,
    transform: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write the rows of the batch's files, after ``transform``, to the batch's data folder.

    Delivered files carry their date in their names, so the batch's first and
    last name bound the scan: storage laid out by delivery is read only where
    the new files lie.
    """
    pending = pending_files(spark, target, batch)
    first, last = pending.agg(F.min(file_col), F.max(file_col)).first()
    rows = delivered.where(F.col(file_col).between(first, last)).join(pending, file_col, "left_semi")
    write_report(transform(rows), f"{target}/data/batch_id={batch}", partition_by=partition_by)


def commit_batch(spark: SparkSession, target: str, batch: int) -> None:
    """Record the batch's files as loaded; from now on its data is visible."""
    write_report(pending_files(spark, target, batch), f"{target}/commits/batch_id={batch}")


def run_once(
    spark: SparkSession,
    delivered: DataFrame,
    target: str,
    file_col: str,
    transform: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] | None = None,
) -> int | None:
    """Load every delivered file not loaded before as one batch; returns its number or None."""
    batch = plan_batch(spark, delivered, target, file_col)
    if batch is None:
        return None
    write_batch(spark, delivered, target, file_col, batch, transform, partition_by)
    commit_batch(spark, target, batch)
    return batch


def read_loaded(spark: SparkSession, target: str) -> DataFrame | None:
    """All committed data of the target, without the batch number; None before the first commit."""
    batches = committed_batches(spark, target)
    if not batches:
        return None
    return read_report(spark, f"{target}/data").where(F.col("batch_id").isin(batches)).drop("batch_id")


# --- typed enrolment files -----------------------------------------------------------


def load_enrolment_files(spark: SparkSession, delivered: DataFrame, target: str) -> int | None:
    """Type and append the rows of enrolment files not loaded before (keyed by ``source_file``)."""
    return run_once(spark, delivered, target, "source_file", type_enrolments)


# --- device log files ------------------------------------------------------------------


def ingest_log_files(spark: SparkSession, delivered: DataFrame, target: str) -> int | None:
    """Parse lines of log files not ingested before; accepted events and the quarantine go to one batch.

    Each batch folder is partitioned by ``side`` (``events`` or
    ``quarantine``) and sorted by event code, written by one job.  Events keep their
    nv elements (``attrs``), so reports over the ingested table read no XML.
    """
    def parse(rows: DataFrame) -> DataFrame:
        return by_code(parsed_records(rows, with_attrs=True))

    return run_once(spark, delivered, target, "file_name", parse, partition_by=PARSED_PARTITIONS)


def ingested_events(spark: SparkSession, target: str) -> DataFrame | None:
    """Accepted events of every committed log batch."""
    loaded = read_loaded(spark, target)
    return None if loaded is None else loaded.where(F.col("side") == "events").select(*STB_EVENT_COLUMNS)


def ingested_quarantine(spark: SparkSession, target: str) -> DataFrame | None:
    """Rejected lines of every committed log batch."""
    loaded = read_loaded(spark, target)
    if loaded is None:
        return None
    return loaded.where(F.col("side") == "quarantine").select("file_name", "line_no", "line", "reject_reason")


# --- current power state per device ---------------------------------------------------


STATE_ORDER = ("last_event_ts", "landed_at", "file_name", "line_no")


def latest_state(rows: DataFrame) -> DataFrame:
    """One row per device: the row with the greatest (event time, landed_at, file_name, line_no).

    A max over a struct is combined inside every task before the shuffle, so
    a device with a large share of the events costs one row per task.
    """
    best = F.max(F.struct(*STATE_ORDER, "power_state"))
    return rows.groupBy("device_id").agg(best.alias("_best")).select(
        "device_id",
        *[F.col(f"_best.{c}").alias(c) for c in (*STATE_ORDER, "power_state")],
    )


def power_state_rows(lines: DataFrame) -> DataFrame:
    """Power events of log lines with a readable event time, as candidate state rows."""
    events = power(accepted_events(lines))
    return events.select(
        "device_id",
        "power_state",
        event_time("event_ts").alias("last_event_ts"),
        "landed_at",
        "file_name",
        "line_no",
    ).where(F.col("last_event_ts").isNotNull())


def merge_power_states(spark: SparkSession, delivered: DataFrame, target: str) -> int | None:
    """Merge power events of log files not merged before into the per-device state table.

    Each batch writes the whole new state: the stored state and the batch's
    events, reduced to the latest row per device.  A stored row is replaced
    only by a later event, and merging is order-free, so the result does not
    depend on how the files are cut into batches.
    """
    previous = current_power_states(spark, target, full=True)

    def merge(rows: DataFrame) -> DataFrame:
        candidates = power_state_rows(rows)
        if previous is not None:
            candidates = candidates.unionByName(previous)
        return latest_state(candidates)

    batch = plan_batch(spark, delivered, target, "file_name")
    if batch is None:
        return None
    write_batch(spark, delivered, target, "file_name", batch, merge)
    commit_batch(spark, target, batch)
    return batch


def current_power_states(spark: SparkSession, target: str, full: bool = False) -> DataFrame | None:
    """The state table of the latest committed batch: device_id, power_state, last_event_ts."""
    batches = committed_batches(spark, target)
    if not batches:
        return None
    state = read_report(spark, f"{target}/data/batch_id={batches[-1]}")
    if full:
        return state.select("device_id", *STATE_ORDER, "power_state")
    # event times are compared as written, without a zone, and typed last
    return state.select("device_id", "power_state", F.col("last_event_ts").cast("timestamp").alias("last_event_ts"))


# --- daily channel ratings --------------------------------------------------------------


def publish_daily_ratings(spark: SparkSession, delivered: DataFrame, target: str) -> int | None:
    """Take in log files not taken in before and publish every day that they touch anew.

    A batch adds the viewing events of its files and writes the whole ratings
    of the touched days, from all events taken in so far; other days keep the
    ratings of earlier batches.  Views are stored by event day, so a run reads
    the touched days only, however long the history.
    """
    batch = plan_batch(spark, delivered, target, "file_name")
    if batch is None:
        return None
    by_day = lambda rows: viewing_lines(accepted_events(rows)).hint("rebalance", "event_day")
    write_batch(spark, delivered, target, "file_name", batch, by_day, partition_by=["event_day"])
    # the schema is given, as files without views leave nothing to infer it from
    views = spark.read.schema(by_day(delivered).schema.add("batch_id", "integer")).parquet(f"{target}/data")
    views = views.where(F.col("batch_id").isin([*committed_batches(spark, target), batch]))
    # one entry per calendar day; as literals, the days pick the folders to read
    days = [r["event_day"] for r in views.where(F.col("batch_id") == batch).select("event_day").distinct().collect()]
    is_touched = F.col("event_day").isin([d for d in days if d is not None])
    touched = views.where(is_touched | F.col("event_day").isNull() if None in days else is_touched).drop("batch_id")
    write_report(daily_ratings(touched), f"{target}/ratings/batch_id={batch}")
    commit_batch(spark, target, batch)
    return batch


def current_daily_ratings(spark: SparkSession, target: str) -> DataFrame | None:
    """The ratings of every day, from the latest committed batch that published it."""
    batches = committed_batches(spark, target)
    if not batches:
        return None
    ratings = read_report(spark, f"{target}/ratings").where(F.col("batch_id").isin(batches))
    latest = ratings.groupBy(F.col("event_day").alias("day")).agg(F.max("batch_id").alias("latest"))
    same = ratings["event_day"].eqNullSafe(latest["day"]) & (ratings["batch_id"] == latest["latest"])
    return ratings.join(latest, same, "left_semi").drop("batch_id")
