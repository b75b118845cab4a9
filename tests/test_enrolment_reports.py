"""Enrolment reports, quality jobs and SQL-expressible log jobs against their DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from tessera.plans import enrolment as E
from tessera.plans import enrolment_sql as ESQL
from tessera.plans import ingest as I
from tessera.plans import telemetry as B
from tessera.plans import telemetry_sql as BSQL

CASES = {
    "latest_per_agency": (E.latest_per_agency_job, ESQL.LATEST_PER_AGENCY_SQL),
    "registrar_counts": (E.registrar_counts_job, ESQL.REGISTRAR_COUNTS_SQL),
    "geo_counts": (E.geo_counts_job, ESQL.GEO_COUNTS_SQL),
    "gender_rows_by_state": (E.gender_rows_by_state_job, ESQL.GENDER_ROWS_BY_STATE_SQL),
    "agencies_by_state": (E.agencies_by_state_job, ESQL.AGENCIES_BY_STATE_SQL),
    "top_states_generated": (E.top_states_generated_job, ESQL.TOP_STATES_GENERATED_SQL),
    "top_agencies_generated": (E.top_agencies_generated_job, ESQL.TOP_AGENCIES_GENERATED_SQL),
    "contact_coverage": (E.contact_coverage_job, ESQL.CONTACT_COVERAGE_SQL),
    "top_states_applications": (E.top_states_applications_job, ESQL.TOP_STATES_APPLICATIONS_SQL),
    "generated_by_state": (E.generated_by_state_job, ESQL.GENERATED_BY_STATE_SQL),
    "mobile_rate_by_age": (E.mobile_rate_by_age_job, ESQL.MOBILE_RATE_BY_AGE_SQL),
    "distinct_pin_codes": (E.distinct_pin_codes_job, ESQL.DISTINCT_PIN_CODES_SQL),
    "rejected_in_states": (E.rejected_in_states_job, ESQL.REJECTED_IN_STATES_SQL),
    "generated_by_state_gender": (E.generated_by_state_gender_job, ESQL.GENERATED_BY_STATE_GENDER_SQL),
    "top_male_share_states": (E.top_male_share_states_job, ESQL.TOP_MALE_SHARE_STATES_SQL),
    "district_rejections": (E.district_rejections_job, ESQL.DISTRICT_REJECTIONS_SQL),
    "top_female_rejection_districts": (
        E.top_female_rejection_districts_job, ESQL.TOP_FEMALE_REJECTION_DISTRICTS_SQL),
    "top_female_share_states": (E.top_female_share_states_job, ESQL.TOP_FEMALE_SHARE_STATES_SQL),
    "top_male_rejection_districts": (E.top_male_rejection_districts_job, ESQL.TOP_MALE_REJECTION_DISTRICTS_SQL),
    "top_ages_generated_share": (E.top_ages_generated_share_job, ESQL.TOP_AGES_GENERATED_SHARE_SQL),
    "geo_hierarchy": (E.geo_hierarchy_job, ESQL.GEO_HIERARCHY_SQL),
    "top_districts_applications": (E.top_districts_applications_job, ESQL.TOP_DISTRICTS_APPLICATIONS_SQL),
    "age_mobile_corr": (E.age_mobile_corr_job, ESQL.AGE_MOBILE_CORR_SQL),
    "female_rejection_by_state": (E.female_rejection_by_state_job, ESQL.FEMALE_REJECTION_BY_STATE_SQL),
    "male_rejection_by_state": (E.male_rejection_by_state_job, ESQL.MALE_REJECTION_BY_STATE_SQL),
    "acceptance_by_age_bucket": (E.acceptance_by_age_bucket_job, ESQL.ACCEPTANCE_BY_AGE_BUCKET_SQL),
    "gender_shares_all_states": (E.gender_shares_all_states_job, ESQL.GENDER_SHARES_ALL_STATES_SQL),
    "district_rejection_shares": (E.district_rejection_shares_job, ESQL.DISTRICT_REJECTION_SHARES_SQL),
    "state_rejection_rate": (E.state_rejection_rate_job, ESQL.STATE_REJECTION_RATE_SQL),
    "agency_top_states": (E.agency_top_states_job, ESQL.AGENCY_TOP_STATES_SQL),
    "daily_volume_by_state": (E.daily_volume_by_state_job, ESQL.DAILY_VOLUME_BY_STATE_SQL),
    "registrar_agency_counts": (E.registrar_agency_counts_job, ESQL.REGISTRAR_AGENCY_COUNTS_SQL),
    "duplicate_rows": (E.duplicate_rows_job, ESQL.DUPLICATE_ROWS_SQL),
    "row_quarantine": (I.row_quarantine_job, ESQL.ROW_QUARANTINE_SQL),
    "geo_conformance": (I.geo_conformance_job, ESQL.GEO_CONFORMANCE_SQL),
    "rejected_lines": (I.rejected_lines_job, BSQL.REJECTED_LINES_SQL),
    "line_dedup": (I.line_dedup_job, BSQL.LINE_DEDUP_SQL),
    "bad_block_count": (B.bad_block_count_job, BSQL.BAD_BLOCK_COUNT_SQL),
    "once_count": (B.once_count_job, BSQL.ONCE_COUNT_SQL),
    "delivery_lag": (E.delivery_lag_job, ESQL.DELIVERY_LAG_SQL),
    "device_daily_activity": (B.device_daily_activity_job, BSQL.DEVICE_DAILY_ACTIVITY_SQL),
    "resent_file_overlap": (I.resent_file_overlap_job, BSQL.RESENT_FILE_OVERLAP_SQL),
    "late_events": (B.late_events_job, BSQL.LATE_EVENTS_SQL),
}
ORDERED = {"agencies_by_state"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def run_sql(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("enrolment_rows", "geo_directory", "stb_log_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    got = [tuple(_norm(x) for x in r) for r in job(spark, root).collect()]
    want = [tuple(_norm(x) for x in r) for r in run_sql(root, sql)]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)


def test_preview_rows_belong_to_the_full_report(spark, data_dir):
    root = f"{data_dir}/odd"
    full = {tuple(r) for r in E.generated_by_state_job(spark, root).collect()}
    preview = [tuple(r) for r in E.generated_by_state_preview_job(spark, root).collect()]
    assert len(preview) == min(2, len(full))
    assert set(preview) <= full
    assert len({r[0] for r in preview}) == len(preview)


def test_approximate_pin_codes_within_five_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    exact = E.distinct_pin_codes_job(spark, root).first()[0]
    est = E.distinct_pin_codes_approx_job(spark, root).first()[0]
    assert abs(est - exact) <= 0.05 * exact
