"""Device log: line splitting, typing, quarantine and payload shredding.

A log line holds seven fields joined by ``^``::

    server_id ^ request_type ^ event_code ^ event_ts ^ payload ^ device_id ^ secondary_ts

Lines are split positionally, keeping empty fields.  A line with fewer than
seven fields, or whose first three fields are not 32-bit integers, is
rejected with a reason instead of failing the job; fields past the seventh
are ignored.  The XML payload is checked and shredded only where a report
needs it, after the cheap event-code and substring filters.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import strict_integer
from tessera.functions.xml import element_tags, markup_free, nv_elements, payload_ok
from tessera.schemas import STB_EVENT_COLUMNS, STB_FIELDS, STB_MIN_FIELDS

FIELD_SEPARATOR = r"\^"


def read_stb_text(spark: SparkSession, path: str, file_names: str = "path") -> DataFrame:
    """Raw log files as (file_name, line_no, line) rows, one per text line.

    Text files carry no line numbers, so ``line_no`` is NULL.  With
    ``file_names="path"`` the file name is the file's path; with
    ``file_names="folder"`` the files sit in ``file_name=<name>`` folders
    (as :func:`write_stb_text` lays them out) and ``<name>`` is used.
    """
    text = spark.read.option("lineSep", "\n").text(path)  # a carriage return is part of its line
    name = F.col("file_name") if file_names == "folder" else F.col("_metadata.file_path")
    return text.select(
        name.cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def write_stb_text(lines: DataFrame, path: str) -> None:
    """Write log lines as text files, one folder per ``file_name``, lines in ``line_no`` order within each part.

    Rows are rebalanced by file, so adaptive execution can split a very
    large file over several tasks instead of one.
    """
    (
        lines.select("file_name", "line_no", "line")
        .hint("rebalance", "file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .option("lineSep", "\n")
        .text(path)
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Split and type each line; adds the seven fields, ``n_fields`` and ``reject_reason``.

    Rejected lines keep NULL in every field.  Other input columns are kept.
    The payload is not examined here.
    """
    # split once per line: a generated column is not copied into later filters
    parts = F.explode(F.array(F.split(F.col("line"), FIELD_SEPARATOR, -1)))
    staged = lines.select("*", parts.alias("_parts")).withColumn("n_fields", F.size("_parts"))
    field = {name: F.get(F.col("_parts"), i) for i, name in enumerate(STB_FIELDS)}
    # the integers are read once per line too: every later filter asks whether they were readable
    integers = F.struct(*(strict_integer(field[name], "int").alias(name) for name in STB_FIELDS[:3]))
    staged = staged.select("*", F.explode(F.array(integers)).alias("_integers"))
    reason = (
        F.when(F.col("n_fields") < STB_MIN_FIELDS, F.lit("too_few_fields"))
        .when(reduce(or_, (F.col(f"_integers.{name}").isNull() for name in STB_FIELDS[:3])), F.lit("bad_integer"))
    )
    staged = staged.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    typed = []
    for i, name in enumerate(STB_FIELDS):
        value = F.col(f"_integers.{name}") if i < 3 else field[name]
        typed.append(F.when(accepted, value).alias(name))
    keep = [c for c in lines.columns if c not in STB_FIELDS]
    return staged.select(*keep, *typed, F.col("n_fields").cast("int").alias("n_fields"), "reject_reason")


def parse_stb_lines(lines: DataFrame) -> DataFrame:
    """The parsed-record table: every line with its fields, ``payload_ok``, ``n_fields``, ``reject_reason``."""
    checked = with_payload_ok(split_lines(lines))
    return checked.select(*STB_EVENT_COLUMNS, "n_fields", "reject_reason")


def accepted_events(lines: DataFrame) -> DataFrame:
    """Lines that split and type cleanly, with their seven fields (payload not yet checked)."""
    return split_lines(lines).where(F.col("reject_reason").isNull()).drop("n_fields", "reject_reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine view: file_name, line_no, line and reject_reason of unreadable lines."""
    return (
        split_lines(lines.select("file_name", "line_no", "line"))
        .where(F.col("reject_reason").isNotNull())
        .select("file_name", "line_no", "line", "reject_reason")
    )


def with_payload(events: DataFrame) -> DataFrame:
    """Keep well-formed payloads and add ``attrs``, the nv elements in document order.

    The markup-free text, its tags, the check and the shredding are each
    evaluated once per row: every stage is a generated column (exploded
    from a one-element array), which the optimizer does not copy into later
    expressions or filters.  Events that already carry ``payload_ok`` (read
    from the parsed-events table) are not checked again, and those that also
    carry ``attrs`` are not read again at all.
    """
    if "payload_ok" in events.columns and "attrs" in events.columns:
        return events.where(F.col("payload_ok"))
    if "payload_ok" in events.columns:
        staged = events.select("*", F.explode(F.array(markup_free("payload"))).alias("_body"))
        ok = F.col("payload_ok")
    else:
        staged = _staged_markup(events)
        ok = payload_ok("payload", "_body", "_tags")
    shredded = F.explode(F.array(F.struct(ok.alias("ok"), nv_elements("payload", "_body").alias("attrs"))))
    return (
        staged.select("*", shredded.alias("_xml"))
        .where(F.col("_xml.ok"))
        .withColumn("attrs", F.col("_xml.attrs"))
        .drop("_xml", "_body", "_tags")
    )


def _staged_markup(events: DataFrame) -> DataFrame:
    """Add ``_body`` (payload without comments and the like) and ``_tags``, each computed once per row."""
    staged = events.select("*", F.explode(F.array(markup_free("payload"))).alias("_body"))
    return staged.select("*", F.explode(F.array(element_tags("_body"))).alias("_tags"))


def with_payload_ok(events: DataFrame, with_attrs: bool = False) -> DataFrame:
    """Add ``payload_ok``: whether the payload is well-formed XML, NULL where there is no payload.

    With ``with_attrs`` also add ``attrs``, the nv elements of well-formed
    payloads (NULL for the others), so that later reports need not read the
    XML again.
    """
    staged = _staged_markup(events)
    ok = F.when(F.col("payload").isNotNull(), payload_ok("payload", "_body", "_tags"))
    if not with_attrs:
        return staged.withColumn("payload_ok", ok).drop("_body", "_tags")
    checked = staged.select("*", F.explode(F.array(ok)).alias("payload_ok"))
    attrs = F.when(F.col("payload_ok"), nv_elements("payload", "_body"))
    return checked.withColumn("attrs", attrs).drop("_body", "_tags")


def well_formed(events: DataFrame) -> DataFrame:
    """Events whose payload is well-formed XML (``payload_ok`` is used when present)."""
    if "payload_ok" in events.columns:
        return events.where(F.col("payload_ok"))
    return (
        _staged_markup(events)
        .where(payload_ok("payload", "_body", "_tags"))
        .drop("_body", "_tags")
    )


def payload_attributes(events: DataFrame) -> DataFrame:
    """One row per nv element of each well-formed payload: event keys, ``pos`` (1-based), ``name``, ``value``.

    ``payload_ok`` is used when present.
    """
    checked = [c for c in events.columns if c == "payload_ok"]
    parsed = with_payload(events.select("file_name", "line_no", "event_code", "device_id", "payload", *checked))
    return parsed.select(
        "file_name",
        "line_no",
        "event_code",
        "device_id",
        F.posexplode("attrs").alias("pos", "attr"),
    ).select(
        "file_name",
        "line_no",
        "event_code",
        "device_id",
        (F.col("pos") + 1).cast("int").alias("pos"),
        F.col("attr.name").alias("name"),
        F.col("attr.value").alias("value"),
    )
