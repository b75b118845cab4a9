"""Structured Streaming jobs over files landing in a folder.

Every job reads new files of a landing folder as a stream, keeps its
progress and state in a checkpoint folder, and writes each micro-batch to a
folder named after its batch number with overwrite.  When a job is stopped
and restarted from its checkpoint, Spark replays an unfinished batch with
the same number and the same input files, so the replay replaces what the
stopped attempt wrote: no row is lost or written twice.

Running totals use update mode: a batch writes only the keys it changed,
with their new totals, to a table that is compacted as it grows (see
:mod:`tessera.streaming.levels`).  The cost of a batch follows the batch, not
the number of keys, and reading the current totals touches few folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.ingest import parsed_records
from tessera.plans.telemetry import power, viewing
from tessera.schemas import STB_EVENT_COLUMNS
from tessera.sources.enrolment import type_enrolments
from tessera.sources.sinks import read_report
from tessera.sources.stb_log import accepted_events
from tessera.streaming.levels import read_current, write_changes

#: Lets Spark run a batch without rows when a watermark has moved.
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_landing(
    spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of the Parquet files landing in ``landing``, oldest first.

    A batch takes everything that has landed since the last one, or at most
    ``files_per_batch`` files where a job wants shorter batches.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_batches(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], mode: str) -> None:
    """Take in everything that has landed, giving each micro-batch and its number to ``write``.

    No job here emits rows because time passed, so no empty batch runs after
    the last one; old state is dropped with the next batch that has rows.
    """
    conf = stream.sparkSession.conf
    before = conf.get(EMPTY_BATCHES, None)
    conf.set(EMPTY_BATCHES, "false")
    try:
        query = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        if before is None:
            conf.unset(EMPTY_BATCHES)
        else:
            conf.set(EMPTY_BATCHES, before)


def _batch_writer(sinks: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, select in sinks.items():
                select(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


# --- parsing the log as a stream ------------------------------------------------------


def stream_parse_log(
    spark: SparkSession,
    landing: str,
    events_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Parse landing log lines: accepted events to ``events_sink``, rejected lines to ``quarantine_sink``."""
    records = parsed_records(read_landing(spark, landing, LOG_LINE_SCHEMA, files_per_batch))
    sinks = {
        events_sink: lambda b: b.where(F.col("side") == "events").select(*STB_EVENT_COLUMNS),
        quarantine_sink: lambda b: b.where(F.col("side") == "quarantine").select(
            "file_name", "line_no", "line", "reject_reason"
        ),
    }
    run_batches(records, checkpoint, _batch_writer(sinks), "append")


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Everything written to an append sink, without the batch number."""
    return read_report(spark, sink).drop("batch_id")


# --- running totals ------------------------------------------------------------------------


def _totals_writer(spark: SparkSession, sink: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: write_changes(spark, sink, batch, batch_id, keys)


def read_totals(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame | None:
    """The current totals of every key; None before the first batch."""
    totals = read_current(spark, sink, keys)
    return None if totals is None else totals.drop("batch_id")


def stream_state_totals(
    spark: SparkSession, landing: str, schema: T.StructType, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Running rows, identities and rejections per state as enrolment files land."""
    typed = type_enrolments(read_landing(spark, landing, schema, files_per_batch))
    totals = typed.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n_generated").alias("n_generated"),
        F.sum("n_rejected").alias("n_rejected"),
    )
    run_batches(totals, checkpoint, _totals_writer(spark, sink, ["state"]), "update")


def stream_device_watch_time(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Running views and viewing time per device as log lines land."""
    views = viewing(accepted_events(read_landing(spark, landing, LOG_LINE_SCHEMA, files_per_batch)))
    totals = views.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_views"), F.sum("duration").alias("total_duration")
    )
    run_batches(totals, checkpoint, _totals_writer(spark, sink, ["device_id"]), "update")


def stream_power_state_counts(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Running number of power-change events per reported state as log lines land."""
    events = power(accepted_events(read_landing(spark, landing, LOG_LINE_SCHEMA, files_per_batch)))
    counts = events.groupBy("power_state").agg(F.count(F.lit(1)).alias("n_events"))
    run_batches(counts, checkpoint, _totals_writer(spark, sink, ["power_state"]), "update")
