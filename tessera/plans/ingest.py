"""Ingest and data-quality jobs: typing, parsing, quarantines and de-duplication.

These jobs write what they produce (typed tables, parsed events,
quarantines) to a folder given by the caller and return the written table
read back, so later steps start from storage rather than from the whole
lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import run_dir, table
from tessera.functions.dates import enrol_day
from tessera.schemas import ENROLMENT_MEASURES, ENROLMENT_RAW_COLUMNS, STB_EVENT_COLUMNS
from tessera.plans.telemetry import event_code_profile
from tessera.sources.enrolment import read_enrolment_csv, type_enrolments, with_validation
from tessera.sources.sinks import materialize, read_report, write_report
from tessera.sources.stb_log import (
    accepted_events,
    parse_stb_lines,
    rejected_lines,
    split_lines,
    with_payload_ok,
)

PARSED_COLUMNS = [*STB_EVENT_COLUMNS, "n_fields", "reject_reason"]
# Folders of the parsed-record table: accepted or quarantined.
PARSED_PARTITIONS = ["side"]


# --- enrolment feed ---------------------------------------------------------------


def scan_enrolment_feed(
    spark: SparkSession,
    feed_path: str,
    out_path: str,
    header: bool = False,
    file_names: str = "path",
    copied: bool = False,
) -> DataFrame:
    """Read enrolment CSV files by the positional schema, type the measures once and write the typed table."""
    raw = read_enrolment_csv(spark, feed_path, header=header, file_names=file_names, copied=copied)
    typed = type_enrolments(raw)
    return materialize(spark, typed, out_path)


def quarantine_rows(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write rows with non-integer numeric text to ``quarantine`` (with reason, n_bad) and the rest to ``clean``.

    Both sides come from one pass over the input, written as one table
    partitioned by side.  Returns the quarantined rows.
    """
    flagged = with_validation(raw).withColumn(
        "side", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_report(flagged, f"{out_dir}/rows", partition_by=["side"])
    stored = read_report(spark, f"{out_dir}/rows")
    return stored.where(F.col("side") == "quarantine").select(*ENROLMENT_RAW_COLUMNS, "reason", "n_bad")


def conformance_checks(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """Each enrolment row with ``reason``, the first failed check against the place directory, or NULL.

    Checks in order: unknown state, unknown (state, district), unknown
    (state, district, sub_district), then a pin code that differs from the
    directory's.  Text compares exactly; NULL matches nothing.  The directory
    is small and fixed, so Spark may send it to every task instead of
    shuffling the enrolment rows; that choice is left to its size checks.
    """
    states = directory.select(F.col("state").alias("_s")).distinct().withColumn("_has_state", F.lit(True))
    pairs = (
        directory.select(F.col("state").alias("_s"), F.col("district").alias("_d"))
        .distinct()
        .withColumn("_has_pair", F.lit(True))
    )
    places = directory.select(
        F.col("state").alias("_s"),
        F.col("district").alias("_d"),
        F.col("sub_district").alias("_sd"),
        F.col("pin_code").alias("_pin"),
    )
    checked = (
        raw.join(states, raw["state"] == states["_s"], "left")
        .drop("_s")
        .join(pairs, (F.col("state") == pairs["_s"]) & (F.col("district") == pairs["_d"]), "left")
        .drop("_s", "_d")
        .join(
            places,
            (F.col("state") == places["_s"])
            & (F.col("district") == places["_d"])
            & (F.col("sub_district") == places["_sd"]),
            "left",
        )
    )
    reason = (
        F.when(F.col("_has_state").isNull(), F.lit("unknown_state"))
        .when(F.col("_has_pair").isNull(), F.lit("unknown_district"))
        .when(F.col("_sd").isNull(), F.lit("unknown_sub_district"))
        .when(~F.col("pin_code").eqNullSafe(F.col("_pin")), F.lit("pin_mismatch"))
    )
    return checked.select(*raw.columns, reason.alias("reason"))


#: White space around place names and codes, beside the space itself.
BLANKS = " \t\n\x0b\f\r"


def conform_enrolments(spark: SparkSession, raw: DataFrame, directory: DataFrame, out_dir: str) -> DataFrame:
    """Clean the enrolment feed: one row per distinct record, with its place as the directory writes it.

    A record is placed by state, district and sub-district, or else by its pin
    code, wherever exactly one directory row fits; text is compared trimmed
    and in lower case.  Placed records are typed and written to ``conformed``,
    the others unchanged to ``unplaced``.  Returns the conformed table.
    """
    plain = lambda c: F.lower(F.btrim(c, F.lit(BLANKS)))
    place = F.struct("state", "district", "sub_district", "pin_code")

    def unique(keys: Sequence[str], name: str) -> DataFrame:
        """Directory rows that are alone with their keys."""
        keyed = directory.groupBy(*(plain(k).alias(f"_{name}_{k}") for k in keys)).agg(F.min(place).alias(name), F.count(F.lit(1)).alias("n"))
        return keyed.where("n = 1").drop("n")

    names = ("state", "district", "sub_district")
    rows = raw.select(*ENROLMENT_RAW_COLUMNS).distinct()
    by_name, by_pin = unique(names, "named"), unique(["pin_code"], "pinned")
    rows = rows.join(by_name, [plain(rows[k]) == by_name[f"_named_{k}"] for k in names], "left")
    rows = rows.join(by_pin, plain(rows["pin_code"]) == by_pin["_pinned_pin_code"], "left")
    placed = materialize(spark, rows.select(*ENROLMENT_RAW_COLUMNS, F.coalesce("named", "pinned").alias("place")), f"{out_dir}/placed")
    write_report(placed.where("place is null").drop("place"), f"{out_dir}/unplaced")

    found = placed.where("place is not null").withColumns({c: F.col(f"place.{c}") for c in (*names, "pin_code")})
    gender = plain("gender")
    typed = type_enrolments(found).select(
        enrol_day("enrol_date").alias("enrol_day"), "registrar", "agency", *names, "pin_code",
        F.when(gender.isin("m", "male"), "M").when(gender.isin("f", "female"), "F").when(gender == "t", "T").alias("gender"),
        *ENROLMENT_MEASURES, "source_file",
    )
    return materialize(spark, typed, f"{out_dir}/conformed")


def agency_rejection_ratio(conformed: DataFrame) -> DataFrame:
    """Each agency's rejections against those that its mix of states, genders and ages leads one to expect.

    A group of state, gender and ten-year age band has one rejection rate over
    all agencies; an agency's expected rejections are its applications at
    those rates.
    """
    counted = conformed.where("n_generated >= 0 and n_rejected >= 0")
    band = F.when(F.col("age") >= 0, F.least(F.floor(F.col("age") / 10), F.lit(9))).otherwise(-1)
    group = [F.col("state"), F.coalesce("gender", F.lit("")).alias("gender"), band.alias("band")]
    cells = counted.groupBy("agency", *group).agg(
        F.try_sum(F.try_add("n_generated", "n_rejected")).alias("n_applications"), F.try_sum("n_rejected").alias("n_rejected")
    )
    names = ["state", "gender", "band"]
    rates = cells.groupBy(*names).agg(F.coalesce(F.try_divide(F.try_sum("n_rejected"), F.try_sum("n_applications")), F.lit(0.0)).alias("rate"))
    agencies = cells.join(rates, names).groupBy("agency").agg(
        F.try_sum("n_applications").alias("n_applications"), F.try_sum("n_rejected").alias("n_rejected"),
        F.sum(F.col("n_applications") * F.col("rate")).alias("expected_rejected"),
    )
    return agencies.withColumn("rejection_ratio", F.try_divide("n_rejected", "expected_rejected"))


def geo_conformance(spark: SparkSession, raw: DataFrame, directory: DataFrame, out_dir: str) -> DataFrame:
    """Write non-conforming enrolment rows with their reason to a quarantine table; count them per place."""
    bad = conformance_checks(raw, directory).where(F.col("reason").isNotNull())
    stored = materialize(spark, bad, f"{out_dir}/quarantine")
    return stored.groupBy("state", "district", "sub_district", "pin_code").agg(
        F.first("reason").alias("reason"), F.count(F.lit(1)).alias("n_rows")
    )


def row_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`quarantine_rows` on the tables stored under ``root``."""
    return quarantine_rows(spark, table(spark, root, "enrolment_rows"), run_dir(spark, "enrol_row_quarantine"))


def geo_conformance_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`geo_conformance` on the tables stored under ``root``."""
    return geo_conformance(
        spark,
        table(spark, root, "enrolment_rows"),
        table(spark, root, "geo_directory"),
        run_dir(spark, "enrol_geo_conformance"),
    )


def conformed_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`conform_enrolments` on the tables stored under ``root``."""
    return conform_enrolments(spark, table(spark, root, "enrolment_rows"), table(spark, root, "geo_directory"), run_dir(spark, "enrol_conformed_load"))


def agency_rejection_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the enrolment feed stored under ``root`` and run :func:`agency_rejection_ratio` on it."""
    return agency_rejection_ratio(conformed_load_job(spark, root))


# --- device log ---------------------------------------------------------------------


def parsed_records(lines: DataFrame, with_attrs: bool = False) -> DataFrame:
    """Parsed records tagged with ``side``: ``events`` for accepted lines, ``quarantine`` for the rest.

    The raw ``line`` is kept only for quarantined lines, so they can be
    inspected and replayed.  With ``with_attrs`` the nv elements of each
    well-formed payload are kept in ``attrs``, so the XML of a line is read
    once however many reports use it.
    """
    checked = with_payload_ok(split_lines(lines.select("file_name", "line_no", "line")), with_attrs)
    accepted = F.col("reject_reason").isNull()
    return checked.select(
        *STB_EVENT_COLUMNS,
        *(["attrs"] if with_attrs else []),
        "n_fields",
        "reject_reason",
        F.when(~accepted, F.col("line")).alias("line"),
        F.when(accepted, F.lit("events")).otherwise(F.lit("quarantine")).alias("side"),
    )


def parse_to_tables(
    spark: SparkSession, lines: DataFrame, out_dir: str, with_attrs: bool = False
) -> DataFrame:
    """Parse log lines once; write accepted events and the quarantine of unreadable lines.

    One pass writes one table partitioned by ``side``: ``events`` holds the
    parsed records, ``quarantine`` the rejected lines with their raw text.
    Files are sorted by event code, so reports of a few codes skip most row
    groups, however many codes the log invents.  With ``with_attrs`` the events also keep their nv elements,
    for jobs that run several reports over the table.
    Returns every parsed record (both sides) read back.
    """
    records = parsed_records(lines, with_attrs=with_attrs)
    write_report(by_code(records), f"{out_dir}/parsed", partition_by=PARSED_PARTITIONS)
    return read_parsed(spark, f"{out_dir}/parsed").select(*PARSED_COLUMNS)


def by_code(records: DataFrame) -> DataFrame:
    """Parsed records in the order in which their files are written."""
    return records.sortWithinPartitions("side", "event_code")


def read_parsed(spark: SparkSession, path: str) -> DataFrame:
    """The parsed-record table written by :func:`parse_to_tables`.

    A filter on ``side`` prunes folders, one on ``event_code`` row groups.
    """
    return read_report(spark, path)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine written by :func:`parse_to_tables`: file_name, line_no, line, reject_reason."""
    return (
        read_parsed(spark, f"{out_dir}/parsed")
        .where(F.col("side") == "quarantine")
        .select("file_name", "line_no", "line", "reject_reason")
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct accepted line text: its first landed copy and the number of copies.

    The first copy is the smallest (landed_at, file_name, line_no); it is
    found with a min over a struct, which Spark combines inside every task
    before the shuffle.
    """
    accepted = accepted_events(lines.select("file_name", "line_no", "landed_at", "line"))
    first = F.min(F.struct("landed_at", "file_name", "line_no"))
    grouped = accepted.groupBy("line").agg(first.alias("_first"), F.count(F.lit(1)).alias("n_copies"))
    return grouped.select(
        "line",
        F.col("_first.file_name").alias("file_name"),
        F.col("_first.line_no").alias("line_no"),
        F.col("_first.landed_at").alias("landed_at"),
        "n_copies",
    )


RESENT_SUFFIX = "_resent.log"


def resent_file_overlap(lines: DataFrame) -> DataFrame:
    """For every re-sent log file, how much of it had already arrived in its original file.

    A re-sent file is named like its original with ``_resent`` before
    ``.log``.  Per re-sent file: its lines, the original's lines (0 when the
    original never arrived), the re-sent lines whose text occurs in the
    original, and how many hours after the original it landed.  A scan of
    the file names finds the originals; a second scan counts the lines of
    both files of each pair by text, combined inside every task.
    """
    original = F.regexp_replace("file_name", "_resent\\.log$", ".log")
    is_resent = F.col("file_name").endswith(RESENT_SUFFIX)
    pairs = lines.where(is_resent).select(original.alias("original_file")).distinct()
    rows = lines.select(original.alias("original_file"), is_resent.alias("again"), "landed_at", "line").join(pairs, "original_file", "left_semi")
    texts = rows.groupBy("original_file", "line").agg(
        F.count_if("again").alias("n_again"), F.count_if(~F.col("again")).alias("n_first"),
        F.min(F.when(F.col("again"), F.col("landed_at"))).alias("landed"), F.min(F.when(~F.col("again"), F.col("landed_at"))).alias("first_landed"),
    )
    files = texts.groupBy("original_file").agg(
        F.sum("n_again").alias("n_lines"), F.sum("n_first").alias("n_original_lines"),
        F.sum(F.when(F.col("n_first") > 0, F.col("n_again")).otherwise(0)).alias("n_same"),
        F.min("landed").alias("landed"), F.min("first_landed").alias("first_landed"),
    )
    hours = (F.col("landed").cast("double") - F.col("first_landed").cast("double")) / 3600.0
    return files.select(
        F.regexp_replace("original_file", "\\.log$", RESENT_SUFFIX).alias("file_name"),
        "original_file", "n_lines", "n_original_lines", "n_same", hours.alias("hours_late"),
    )


def resent_file_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`resent_file_overlap` on the tables stored under ``root``."""
    return resent_file_overlap(table(spark, root, "stb_log_lines"))


def record_parse_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`parse_to_tables` on the tables stored under ``root``."""
    return parse_to_tables(spark, table(spark, root, "stb_log_lines"), run_dir(spark, "stb_record_parse"))


def rejected_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`rejected_lines` on the tables stored under ``root``."""
    return rejected_lines(table(spark, root, "stb_log_lines"))


def event_code_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`event_code_profile` on the tables stored under ``root``."""
    return event_code_profile(parse_stb_lines(table(spark, root, "stb_log_lines")))


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`dedup_lines` on the tables stored under ``root`` and write the de-duplicated events table."""
    deduped = dedup_lines(table(spark, root, "stb_log_lines"))
    return materialize(spark, deduped, f"{run_dir(spark, 'stb_line_dedup')}/events")
