"""Keep the device log so that single devices can be erased from it.

A store is a folder with the log lines and the two tables built from them:
``log``, ``events`` (accepted lines) and ``attributes`` (their payloads).
Every run that changes it writes new folders, one per table and log file, and
becomes visible by a last, one-row write to ``runs``.  Readers take each log
file from the latest visible run that wrote it, so a run that stops part-way
changes nothing, and the next one starts from the same log.

An erasure writes the touched log files anew without the erased lines and
leaves all others as they are.  It never deletes what earlier runs wrote:
:func:`superseded_folders` lists the folders that nobody reads any more, also
those of stopped runs.  **The lines are gone from storage only once the owner
of the store has deleted these.**  One run at a time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.incremental import _fs
from tessera.schemas import STB_EVENT_COLUMNS
from tessera.sources.stb_log import parse_stb_lines, payload_attributes

LINES = "file_name string, line_no bigint, landed_at timestamp, line string"


def _events(lines: DataFrame) -> DataFrame:
    return parse_stb_lines(lines).where(F.col("reject_reason").isNull()).select(*STB_EVENT_COLUMNS)


#: The tables of a store, each derived from log lines.
TABLES = {
    "log": lambda lines: lines,
    "events": _events,
    "attributes": lambda lines: payload_attributes(_events(lines)),
}


def _versions(spark: SparkSession, store: str, name: str) -> DataFrame:
    """All stored rows of a table, with the ``run`` that wrote them and the key ``of_file`` of their log file."""
    schema = TABLES[name](spark.createDataFrame([], LINES)).schema
    return spark.read.schema(schema.add("run", "string").add("of_file", "string")).parquet(f"{store}/{name}")


def _visible_runs(spark: SparkSession, store: str) -> DataFrame:
    fs, path = _fs(spark, f"{store}/runs")
    schema = "number bigint, run string"
    return spark.read.schema(schema).parquet(f"{store}/runs") if fs.exists(path) else spark.createDataFrame([], schema)


def _files(spark: SparkSession, store: str) -> DataFrame:
    """Every log file's counts in every visible run, and whether the run wrote the file."""
    runs = _visible_runs(spark, store)
    if runs.isEmpty():
        return spark.createDataFrame([], "file_name string, of_file string, written boolean, number bigint, run string")
    return spark.read.parquet(f"{store}/files").join(runs, "run")


def _latest(spark: SparkSession, store: str) -> DataFrame:
    return _files(spark, store).where("written").groupBy("of_file").agg(F.max_by("run", "number").alias("run"))


def current(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The table ``log``, ``events`` or ``attributes`` as it stands."""
    return _versions(spark, store, name).join(_latest(spark, store), ["of_file", "run"], "left_semi").drop("of_file", "run")


def _write_table(rows: DataFrame, store: str, name: str, run: str) -> None:
    rows.withColumn("of_file", F.sha2("file_name", 256)).hint("rebalance", "of_file").write.partitionBy("of_file").parquet(f"{store}/{name}/run={run}")


def _write_tables(lines: DataFrame, store: str, run: str) -> None:
    events = TABLES["events"](lines)
    _write_table(TABLES["log"](lines), store, "log", run)
    _write_table(events, store, "events", run)
    # the written events know which payloads are well formed, so lines are parsed and payloads checked only once
    written = lines.sparkSession.read.schema(events.schema).parquet(f"{store}/events/run={run}")
    _write_table(payload_attributes(written), store, "attributes", run)


def _count_files(spark: SparkSession, lines: DataFrame, erased: Column, store: str, run: str) -> DataFrame:
    counts = lines.groupBy("file_name").agg(F.count_if(erased).alias("n_removed"), F.count_if(~erased).alias("n_kept"))
    written = F.lit(True) if run.startswith("load") else F.col("n_removed") > 0
    counts.select("*", F.sha2("file_name", 256).alias("of_file"), written.alias("written")).write.parquet(f"{store}/files/run={run}")
    return spark.read.parquet(f"{store}/files/run={run}")


def _make_visible(spark: SparkSession, store: str, run: str) -> None:
    last = _visible_runs(spark, store).agg(F.max("number")).first()[0]
    row = spark.range(1, numPartitions=1).select(F.lit((last or 0) + 1).cast("long").alias("number"), F.lit(run).alias("run"))
    row.write.mode("append").parquet(f"{store}/runs")


def store_log_files(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Take whole log files into the store.

    Files that it has or had are passed over, so loading a file again never
    brings erased lines back.
    """
    run = f"load-{uuid.uuid4().hex}"
    new = lines.select("file_name", "line_no", "landed_at", "line").join(_files(spark, store).select("file_name"), "file_name", "left_anti")
    _count_files(spark, new, F.lit(False), store, run)
    _write_tables(new, store, run)
    _make_visible(spark, store, run)


def erase_devices(spark: SparkSession, store: str, device_ids: Sequence[str]) -> DataFrame:
    """Remove every line that contains one of ``device_ids`` and all that was derived from it.

    The text of the whole line counts, so lines that cannot be parsed go too.
    Returns ``file_name``, ``n_removed`` and ``n_kept`` for every log file of
    the store, touched or not.
    """
    if not device_ids or not all(d and d.strip() for d in device_ids):
        raise ValueError("name the devices to erase; a blank name would match every line")
    run = f"erase-{uuid.uuid4().hex}"
    lines = current(spark, store, "log")
    erased = F.coalesce(reduce(or_, (F.col("line").contains(F.lit(d)) for d in device_ids)), F.lit(False))
    account = _count_files(spark, lines, erased, store, run)
    _write_tables(lines.join(account.where("written"), "file_name", "left_semi").where(~erased), store, run)
    _make_visible(spark, store, run)
    return account.select("file_name", "n_removed", "n_kept")


def superseded_folders(spark: SparkSession, store: str) -> DataFrame:
    """The folders of the store that hold no current rows and can be deleted, as the one column ``folder``."""
    latest = _latest(spark, store)
    old = (
        _versions(spark, store, name).select("run", "of_file").distinct().join(latest, ["run", "of_file"], "left_anti")
        .select(F.concat(F.lit(f"{store}/{name}/run="), "run", F.lit("/of_file="), "of_file").alias("folder"))
        for name in TABLES
    )
    return reduce(DataFrame.union, old)
