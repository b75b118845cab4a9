"""Whole batch jobs: read a feed once, write every report as a table, return a manifest.

The feed is typed or parsed once and written; every report then starts from
that stored table, so a lost executor costs a re-read of stored files, not
a re-parse of the feed.  The manifest lists each written report with the
row count of the table as stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import enrolment as E
from tessera.plans import telemetry as B
from tessera.plans.ingest import parse_to_tables, read_parsed, scan_enrolment_feed
from tessera.schemas import STB_EVENT_COLUMNS
from tessera.sources.sinks import materialize, read_report, write_report

# The enrolment reports of the batch job, in the order they are written.
ENROLMENT_REPORTS = {
    "enrol_latest_per_agency": E.latest_per_agency,
    "enrol_registrar_counts": E.registrar_counts,
    "enrol_geo_counts": E.geo_counts,
    "enrol_gender_rows_by_state": E.gender_rows_by_state,
    "enrol_agencies_by_state": E.agencies_by_state,
    "enrol_top_states_generated": E.top_states_generated,
    "enrol_top_agencies_generated": E.top_agencies_generated,
    "enrol_contact_coverage": E.contact_coverage,
    "enrol_top_states_applications": E.top_states_applications,
    "enrol_generated_by_state": E.generated_by_state,
    "enrol_mobile_rate_by_age": E.mobile_rate_by_age,
    "enrol_distinct_pin_codes": E.distinct_pin_codes,
    "enrol_rejected_in_states": E.rejected_in_states,
    "enrol_generated_by_state_gender": E.generated_by_state_gender,
    "enrol_top_male_share_states": E.top_male_share_states,
    "enrol_district_rejections": E.district_rejections,
    "enrol_top_female_rejection_districts": E.top_female_rejection_districts,
    "enrol_top_female_share_states": E.top_female_share_states,
    "enrol_top_male_rejection_districts": E.top_male_rejection_districts,
    "enrol_top_ages_generated_share": E.top_ages_generated_share,
}

# Enrolment reports that only add up identities and rejections by place and gender.
PLACE_REPORTS = frozenset({
    "enrol_top_states_generated", "enrol_generated_by_state", "enrol_rejected_in_states",
    "enrol_generated_by_state_gender", "enrol_top_male_share_states", "enrol_district_rejections",
    "enrol_top_female_rejection_districts", "enrol_top_female_share_states", "enrol_top_male_rejection_districts",
})

# The device reports of the batch job, in the order they are written.
STB_REPORTS = {
    "stb_longest_views_channel": B.longest_views_channel,
    "stb_longest_views_device": B.longest_views_device,
    "stb_live_tv_views": B.live_tv_views,
    "stb_live_tv_count": B.live_tv_count,
    "stb_power_events": B.power_events,
    "stb_power_count": B.power_count,
    "stb_top_priced_offer": B.top_priced_offer,
    "stb_duration_range": B.duration_range,
    "stb_bad_block_count": B.bad_block_count,
    "stb_buttons_by_device": B.buttons_by_device,
    "stb_duration_by_program": B.duration_by_program,
    "stb_once_count": B.once_count,
}


def write_reports(
    spark: SparkSession, source: DataFrame, reports: dict, out_dir: str, parallel: int = 4
) -> DataFrame:
    """Write every report as a table named after it; the manifest holds each stored table's row count.

    The reports are independent Spark jobs over the same stored table, so a
    few are submitted at a time from driver threads and their tasks share
    the cluster.
    """

    def write(name: str) -> tuple[str, int]:
        path = f"{out_dir}/reports/{name}"
        write_report(reports[name](source), path)
        return name, read_report(spark, path).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = list(pool.map(write, reports))
    return spark.createDataFrame(written, "report string, n_rows bigint")


def write_enrolment_reports(spark: SparkSession, typed: DataFrame, out_dir: str) -> DataFrame:
    """Write the twenty enrolment reports; return the manifest.

    Nearly half of them add up the same counts by place and gender.  Those
    sums are stored once, and the reports start from that small table.
    """
    sums = typed.groupBy("state", "district", "gender").agg(*(F.try_sum(c).alias(c) for c in ("n_generated", "n_rejected")))
    places = materialize(spark, sums, f"{out_dir}/places")
    reports = {name: (lambda _, f=f: f(places)) if name in PLACE_REPORTS else f for name, f in ENROLMENT_REPORTS.items()}
    return write_reports(spark, typed, reports, out_dir)


def run_enrolment_reports(spark: SparkSession, feed_path: str, out_dir: str) -> DataFrame:
    """Read the CSV feed by its positional schema, type it once, write the twenty reports; return the manifest.

    ``feed_path`` holds the delivered files in ``source_file=<name>``
    folders, as :func:`tessera.sources.enrolment.write_enrolment_csv`
    lays them out.
    """
    typed = scan_enrolment_feed(
        spark, feed_path, f"{out_dir}/typed", file_names="folder", copied=True
    )
    return write_enrolment_reports(spark, typed, out_dir)


def run_stb_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the log lines once (events and quarantine), write the twelve device reports; return the manifest.

    The parsed events keep their nv elements, so the reports read no XML.
    """
    parse_to_tables(spark, lines, out_dir, with_attrs=True)
    events = (
        read_parsed(spark, f"{out_dir}/parsed")
        .where(F.col("side") == "events")
        .select(*STB_EVENT_COLUMNS, "attrs")
    )
    return write_reports(spark, events, STB_REPORTS, out_dir)
