"""Enrolment feed: CSV reader, typing and row validation.

The feed is delivered as comma-separated files with 13 positional columns
and no header.  Every column is read as text; the five numeric columns are
typed once here, so the reports never re-parse text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import is_integer_text, strict_integer
from tessera.schemas import (
    ENROLMENT_COLUMNS,
    ENROLMENT_CSV_SCHEMA,
    ENROLMENT_MEASURES,
    ENROLMENT_RAW_COLUMNS,
)


# How a feed is copied to CSV: control characters stand for NULL and end a record, so that empty text, ``\\N``
# and line breaks inside a value stay what they are.
COPY_FORMAT = {"nullValue": "\x1aNULL", "lineSep": "\x1e"}


def read_enrolment_csv(
    spark: SparkSession, path: str, header: bool = False, file_names: str = "path", copied: bool = False
) -> DataFrame:
    """Read enrolment CSV files with the declared positional schema.

    Short rows are padded with NULL and long rows cut to 13 columns; white
    space is kept.  ``source_file`` names the file each row came from: with
    ``file_names="path"`` it is the file's path; with ``file_names="folder"``
    the files sit in ``source_file=<name>`` folders (as a partitioned write
    lays them out) and ``<name>`` is used, so a feed copied into such a
    layout keeps its delivered file names.  ``copied`` tells that
    :func:`write_enrolment_csv` wrote the files; delivered files end records
    with a line break and have no NULL but the empty value.
    """
    reader = (
        spark.read.option("header", header)
        .options(**(COPY_FORMAT if copied else {"nullValue": ""}))
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if file_names == "folder":
        schema = T.StructType([*ENROLMENT_CSV_SCHEMA.fields, T.StructField("source_file", T.StringType())])
        return reader.schema(schema).csv(path).select(*ENROLMENT_RAW_COLUMNS)
    return (
        reader.schema(ENROLMENT_CSV_SCHEMA)
        .option("recursiveFileLookup", True)
        .csv(path)
        .select(*ENROLMENT_COLUMNS, F.col("_metadata.file_path").alias("source_file"))
    )


def write_enrolment_csv(raw: DataFrame, path: str) -> None:
    """Write raw enrolment rows as headerless CSV in ``source_file=<name>`` folders.

    All text is kept, so :func:`read_enrolment_csv` with
    ``file_names="folder"`` and ``copied=True`` gives the rows back unchanged.  Rows are
    rebalanced by file first: a delivered file is usually written as one
    output file, while adaptive execution splits a very large one over
    several tasks.
    """
    (
        raw.select(*ENROLMENT_RAW_COLUMNS)
        .hint("rebalance", "source_file")
        .write.mode("overwrite")
        .option("header", False)
        .options(**COPY_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("source_file")
        .csv(path)
    )


def type_enrolments(raw: DataFrame) -> DataFrame:
    """Typed enrolment table: text copied unchanged, measures read as strict integers.

    ``age`` becomes int and the four counts bigint; text that is not an
    optional sign and digits within range (after trimming) becomes NULL,
    so '07' and ' 7' are 7 while '1.0', 'x' and '' are NULL.
    """
    cols = []
    for c in ENROLMENT_RAW_COLUMNS:
        if c in ENROLMENT_MEASURES:
            cols.append(strict_integer(c, ENROLMENT_MEASURES[c]).alias(c))
        elif c in raw.columns:
            cols.append(F.col(c))
    return raw.select(*cols)


def with_validation(raw: DataFrame) -> DataFrame:
    """Add ``reason`` (first numeric column whose text is not an integer) and ``n_bad``.

    NULL never fails and negative numbers pass; empty text fails.  Rows with
    a NULL ``reason`` are clean.
    """
    fails = {c: F.col(c).isNotNull() & ~is_integer_text(c) for c in ENROLMENT_MEASURES}
    reason = None
    for c, failed in fails.items():
        reason = F.when(failed, F.lit(c)) if reason is None else reason.when(failed, F.lit(c))
    n_bad = sum((failed.cast("int") for failed in fails.values()), F.lit(0))
    return raw.withColumn("reason", reason).withColumn("n_bad", n_bad.cast("int"))
