"""Reference SQL for the enrolment reports, written for DuckDB.

Each constant states in plain SQL what the report of the same name returns,
over the tables ``enrolment_rows`` and ``geo_directory``.  The tests run the
SQL in DuckDB and compare its rows with the Spark report.
"""

from __future__ import annotations

_INT = r"'^\s*([+-]?[0-9]+)\s*$'"

# The typed enrolment table: text unchanged, measures read as strict integers.
TYPED_ENROLMENTS_SQL = f"""
SELECT enrol_date, registrar, agency, state, district, sub_district, pin_code, gender,
       TRY_CAST(NULLIF(regexp_extract(age, {_INT}, 1), '') AS INTEGER) AS age,
       TRY_CAST(NULLIF(regexp_extract(n_generated, {_INT}, 1), '') AS BIGINT) AS n_generated,
       TRY_CAST(NULLIF(regexp_extract(n_rejected, {_INT}, 1), '') AS BIGINT) AS n_rejected,
       TRY_CAST(NULLIF(regexp_extract(n_mobile, {_INT}, 1), '') AS BIGINT) AS n_mobile,
       TRY_CAST(NULLIF(regexp_extract(n_email, {_INT}, 1), '') AS BIGINT) AS n_email,
       source_file
FROM enrolment_rows
"""

_T = f"WITH typed AS ({TYPED_ENROLMENTS_SQL})"


def _pct(part: str, whole: str) -> str:
    return f"(100.0::DOUBLE * ({part})) / NULLIF(({whole}), 0)"


CSV_SCAN_SQL = f"{_T} SELECT * FROM typed"

LATEST_PER_AGENCY_SQL = f"""{_T}
SELECT enrol_date, registrar, agency, state, district, sub_district, pin_code, gender,
       age, n_generated, n_rejected, n_mobile, n_email
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY agency
    ORDER BY enrol_date DESC NULLS LAST, registrar NULLS LAST, state NULLS LAST, district NULLS LAST,
             sub_district NULLS LAST, pin_code NULLS LAST, gender NULLS LAST, age NULLS LAST,
             n_generated NULLS LAST, n_rejected NULLS LAST, n_mobile NULLS LAST, n_email NULLS LAST) AS rn
  FROM typed)
WHERE rn <= 25
"""

REGISTRAR_COUNTS_SQL = "SELECT registrar, count(*)::BIGINT AS n_rows FROM enrolment_rows GROUP BY registrar"

GEO_COUNTS_SQL = """
SELECT state, district, count(state)::BIGINT AS n_rows,
       (CASE WHEN district IS NULL THEN 0 ELSE 1 END)::BIGINT AS n_districts,
       count(DISTINCT sub_district)::BIGINT AS n_sub_districts
FROM enrolment_rows GROUP BY state, district
"""

GENDER_ROWS_BY_STATE_SQL = """
SELECT state, count_if(gender = 'M')::BIGINT AS male_rows, count_if(gender = 'F')::BIGINT AS female_rows
FROM enrolment_rows GROUP BY state
"""

AGENCIES_BY_STATE_SQL = """
SELECT state, list_sort(list_distinct(list(agency))) AS agencies
FROM enrolment_rows GROUP BY state ORDER BY state NULLS FIRST
"""

GENERATED_BY_STATE_SQL = f"{_T} SELECT state, sum(n_generated)::BIGINT AS n_generated FROM typed GROUP BY state"

TOP_STATES_GENERATED_SQL = f"""{_T}
SELECT state, sum(n_generated)::BIGINT AS n_generated FROM typed GROUP BY state
ORDER BY n_generated DESC NULLS LAST, state NULLS LAST LIMIT 3
"""

TOP_AGENCIES_GENERATED_SQL = f"""{_T}
SELECT agency, sum(n_generated)::BIGINT AS n_generated FROM typed GROUP BY agency
ORDER BY n_generated DESC NULLS LAST, agency NULLS LAST LIMIT 3
"""

CONTACT_COVERAGE_SQL = f"""{_T}
SELECT count(*)::BIGINT AS n_rows,
       count_if(n_mobile <> 0)::BIGINT AS with_mobile,
       count_if(n_email <> 0)::BIGINT AS with_email,
       count_if(n_mobile <> 0 AND n_email <> 0)::BIGINT AS with_both
FROM typed
"""

TOP_STATES_APPLICATIONS_SQL = f"""{_T}
SELECT state, sum(n_generated + n_rejected)::BIGINT AS n_applications FROM typed GROUP BY state
ORDER BY n_applications DESC NULLS LAST, state NULLS LAST LIMIT 3
"""

MOBILE_RATE_BY_AGE_SQL = f"""{_T}
SELECT age, {_pct('sum(n_mobile)', 'count(*)')} AS mobile_pct FROM typed GROUP BY age
"""

DISTINCT_PIN_CODES_SQL = "SELECT count(DISTINCT pin_code)::BIGINT AS n_pin_codes FROM enrolment_rows"

REJECTED_IN_STATES_SQL = f"""{_T}
SELECT state, sum(n_rejected)::BIGINT AS n_rejected FROM typed
WHERE state IN ('Avanti Pradesh', 'Korwal') GROUP BY state
"""

GENERATED_BY_STATE_GENDER_SQL = f"""{_T}
SELECT state,
       sum(CASE WHEN gender = 'M' THEN n_generated ELSE 0 END)::BIGINT AS male_generated,
       sum(CASE WHEN gender = 'F' THEN n_generated ELSE 0 END)::BIGINT AS female_generated
FROM typed GROUP BY state
"""

# Totals per state joined with per-gender sums per state, as two grouped views.
_STATE_SHARES = f"""{_T},
totals AS (SELECT state, sum(n_generated) AS total FROM typed WHERE state IS NOT NULL GROUP BY state),
genders AS (
  SELECT state,
         sum(CASE WHEN gender = 'M' THEN n_generated ELSE 0 END) AS male,
         sum(CASE WHEN gender = 'F' THEN n_generated ELSE 0 END) AS female
  FROM typed WHERE state IS NOT NULL GROUP BY state),
shares AS (
  SELECT t.state, t.total, {_pct('g.male', 't.total')} AS male_pct, {_pct('g.female', 't.total')} AS female_pct
  FROM totals t JOIN genders g ON t.state = g.state)
"""

TOP_MALE_SHARE_STATES_SQL = f"""{_STATE_SHARES}
SELECT state, male_pct FROM shares WHERE male_pct > female_pct
ORDER BY male_pct DESC NULLS LAST, state NULLS LAST LIMIT 3
"""

TOP_FEMALE_SHARE_STATES_SQL = f"""{_STATE_SHARES}
SELECT state, female_pct FROM shares WHERE female_pct > male_pct
ORDER BY female_pct DESC NULLS LAST, state NULLS LAST LIMIT 3
"""

GENDER_SHARES_ALL_STATES_SQL = f"""{_STATE_SHARES}
SELECT state, total::BIGINT AS total_generated, male_pct, female_pct FROM shares
"""

_LISTED = "('Vindhara', 'Sunderkot', 'Kalinjar Hills')"

DISTRICT_REJECTIONS_SQL = f"""{_T}
SELECT district, sum(n_rejected)::BIGINT AS n_rejected,
       sum(CASE WHEN gender = 'M' THEN n_rejected ELSE 0 END)::BIGINT AS male_rejected,
       sum(CASE WHEN gender = 'F' THEN n_rejected ELSE 0 END)::BIGINT AS female_rejected
FROM typed WHERE state IN {_LISTED} GROUP BY district
"""

_DISTRICT_SHARES = f"""{_T},
d AS (
  SELECT district, sum(n_rejected) AS total,
         sum(CASE WHEN gender = 'M' THEN n_rejected ELSE 0 END) AS male,
         sum(CASE WHEN gender = 'F' THEN n_rejected ELSE 0 END) AS female
  FROM typed WHERE state IN {_LISTED} AND district IS NOT NULL GROUP BY district),
shares AS (SELECT district, {_pct('male', 'total')} AS male_pct, {_pct('female', 'total')} AS female_pct FROM d)
"""

TOP_FEMALE_REJECTION_DISTRICTS_SQL = f"""{_DISTRICT_SHARES}
SELECT district, female_pct FROM shares WHERE female_pct > male_pct
ORDER BY female_pct DESC NULLS LAST, district NULLS LAST LIMIT 3
"""

TOP_MALE_REJECTION_DISTRICTS_SQL = f"""{_DISTRICT_SHARES}
SELECT district, male_pct FROM shares WHERE male_pct > female_pct
ORDER BY male_pct DESC NULLS LAST, district NULLS LAST LIMIT 3
"""

TOP_AGES_GENERATED_SHARE_SQL = f"""{_T},
per_age AS (SELECT age, sum(n_generated) AS s FROM typed GROUP BY age),
total AS (SELECT sum(n_generated) AS t FROM typed)
SELECT age, {_pct('s', 't')} AS generated_pct FROM per_age, total
ORDER BY s DESC NULLS LAST, age NULLS LAST LIMIT 10
"""

GEO_HIERARCHY_SQL = """
WITH c AS (
  SELECT state, district, sub_district,
         CASE WHEN state IS NOT NULL AND district IS NOT NULL THEN {'s': state, 'd': district} END AS pair,
         CASE WHEN state IS NOT NULL AND district IS NOT NULL AND sub_district IS NOT NULL
              THEN {'s': state, 'd': district, 'sd': sub_district} END AS path
  FROM enrolment_rows)
SELECT 0 AS level, state, district, count(DISTINCT state)::BIGINT AS n_states,
       count(DISTINCT pair)::BIGINT AS n_districts, count(DISTINCT path)::BIGINT AS n_sub_districts
FROM c GROUP BY state, district
UNION ALL
SELECT 1, state, NULL, count(DISTINCT state)::BIGINT, count(DISTINCT pair)::BIGINT, count(DISTINCT path)::BIGINT
FROM c GROUP BY state
UNION ALL
SELECT 3, NULL, NULL, count(DISTINCT state)::BIGINT, count(DISTINCT pair)::BIGINT, count(DISTINCT path)::BIGINT
FROM c
"""

TOP_DISTRICTS_APPLICATIONS_SQL = f"""{_T}
SELECT state, district, sum(n_generated + n_rejected)::BIGINT AS n_applications FROM typed
GROUP BY state, district
ORDER BY n_applications DESC NULLS LAST, state NULLS LAST, district NULLS LAST LIMIT 3
"""

AGE_MOBILE_CORR_SQL = f"""{_T},
xy AS (SELECT age::DOUBLE AS x, CASE WHEN n_mobile <> 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS y
       FROM typed WHERE age IS NOT NULL AND n_mobile IS NOT NULL)
SELECT count(*)::BIGINT AS n_rows, covar_pop(x, y) / NULLIF(stddev_pop(x) * stddev_pop(y), 0) AS pearson_r FROM xy
"""


def _rejection_by_state(top_sql: str, gender: str, out: str) -> str:
    return f"""{_STATE_SHARES},
top AS ({top_sql.split(_STATE_SHARES, 1)[1]}),
d AS (
  SELECT state, district, sum(n_rejected) AS total,
         sum(CASE WHEN gender = '{gender}' THEN n_rejected ELSE 0 END) AS part
  FROM typed WHERE state IN (SELECT state FROM top) GROUP BY state, district),
s AS (SELECT state, district, {_pct('part', 'total')} AS {out} FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY {out} DESC NULLS LAST, district NULLS LAST) AS rnk
      FROM s WHERE {out} IS NOT NULL)
SELECT state, district, {out}, rnk::INTEGER AS rnk FROM r WHERE rnk <= 3
"""


FEMALE_REJECTION_BY_STATE_SQL = _rejection_by_state(TOP_MALE_SHARE_STATES_SQL, "F", "female_pct")
MALE_REJECTION_BY_STATE_SQL = _rejection_by_state(TOP_FEMALE_SHARE_STATES_SQL, "M", "male_pct")

ACCEPTANCE_BY_AGE_BUCKET_SQL = f"""{_T},
b AS (SELECT least(age // 10 + 1, 10)::INTEGER AS bucket, n_generated, n_rejected FROM typed WHERE age >= 0),
s AS (SELECT bucket, sum(n_generated)::BIGINT AS n_generated, sum(n_rejected)::BIGINT AS n_rejected
      FROM b GROUP BY bucket)
SELECT bucket, n_generated, n_rejected, {_pct('n_generated', 'n_generated + n_rejected')} AS acceptance_pct FROM s
"""

DISTRICT_REJECTION_SHARES_SQL = f"""{_T},
d AS (
  SELECT state, district, sum(n_rejected) AS n_rejected,
         sum(CASE WHEN gender = 'M' THEN n_rejected ELSE 0 END) AS male,
         sum(CASE WHEN gender = 'F' THEN n_rejected ELSE 0 END) AS female
  FROM typed WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district)
SELECT state, district, n_rejected::BIGINT AS n_rejected,
       {_pct('male', 'n_rejected')} AS male_pct, {_pct('female', 'n_rejected')} AS female_pct FROM d
"""

STATE_REJECTION_RATE_SQL = f"""{_T},
s AS (SELECT state, sum(n_generated)::BIGINT AS n_generated, sum(n_rejected)::BIGINT AS n_rejected
      FROM typed GROUP BY state)
SELECT state, n_generated, n_rejected, {_pct('n_rejected', 'n_generated + n_rejected')} AS rejection_pct FROM s
"""

AGENCY_TOP_STATES_SQL = f"""{_T},
s AS (SELECT agency, state, sum(n_generated)::BIGINT AS n_generated FROM typed
      WHERE agency IS NOT NULL AND state IS NOT NULL GROUP BY agency, state),
r AS (SELECT *, row_number() OVER (PARTITION BY agency ORDER BY n_generated DESC NULLS LAST, state) AS rnk FROM s)
SELECT agency, state, n_generated, rnk::INTEGER AS rnk FROM r WHERE rnk <= 3
"""

DAILY_VOLUME_BY_STATE_SQL = f"""{_T},
d AS (
  SELECT CASE
           WHEN regexp_full_match(enrol_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN try_strptime(enrol_date, '%Y-%m-%d')::DATE
           WHEN regexp_full_match(enrol_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
             THEN try_strptime(enrol_date, '%d/%m/%Y')::DATE
         END AS enrol_day, state, n_generated, n_rejected
  FROM typed)
SELECT enrol_day, state, count(*)::BIGINT AS n_rows, sum(n_generated)::BIGINT AS n_generated,
       sum(n_rejected)::BIGINT AS n_rejected
FROM d GROUP BY enrol_day, state
"""

REGISTRAR_AGENCY_COUNTS_SQL = f"""{_T}
SELECT registrar, agency, count(*)::BIGINT AS n_rows, sum(n_generated)::BIGINT AS n_generated
FROM typed GROUP BY registrar, agency
"""

_NUMERIC = ("age", "n_generated", "n_rejected", "n_mobile", "n_email")


def _fails(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*'))"


ROW_QUARANTINE_SQL = f"""
WITH f AS (
  SELECT *, {', '.join(f'{_fails(c)} AS bad_{c}' for c in _NUMERIC)} FROM enrolment_rows)
SELECT enrol_date, registrar, agency, state, district, sub_district, pin_code, gender,
       age, n_generated, n_rejected, n_mobile, n_email, source_file,
       CASE {' '.join(f"WHEN bad_{c} THEN '{c}'" for c in _NUMERIC)} END AS reason,
       ({' + '.join(f'bad_{c}::INTEGER' for c in _NUMERIC)})::INTEGER AS n_bad
FROM f WHERE {' OR '.join(f'bad_{c}' for c in _NUMERIC)}
"""

DUPLICATE_ROWS_SQL = """
SELECT enrol_date, registrar, agency, state, district, sub_district, pin_code, gender,
       age, n_generated, n_rejected, n_mobile, n_email, source_file, count(*)::BIGINT AS n_copies
FROM enrolment_rows
GROUP BY ALL HAVING count(*) >= 2
"""

GEO_CONFORMANCE_SQL = """
WITH states AS (SELECT DISTINCT state FROM geo_directory),
pairs AS (SELECT DISTINCT state, district FROM geo_directory),
checked AS (
  SELECT e.state, e.district, e.sub_district, e.pin_code,
         CASE WHEN s.state IS NULL THEN 'unknown_state'
              WHEN p.state IS NULL THEN 'unknown_district'
              WHEN g.state IS NULL THEN 'unknown_sub_district'
              WHEN e.pin_code IS DISTINCT FROM g.pin_code THEN 'pin_mismatch' END AS reason
  FROM enrolment_rows e
  LEFT JOIN states s ON e.state = s.state
  LEFT JOIN pairs p ON e.state = p.state AND e.district = p.district
  LEFT JOIN geo_directory g ON e.state = g.state AND e.district = g.district AND e.sub_district = g.sub_district)
SELECT state, district, sub_district, pin_code, any_value(reason) AS reason, count(*)::BIGINT AS n_rows
FROM checked WHERE reason IS NOT NULL GROUP BY state, district, sub_district, pin_code
"""

STATE_TOTALS_SQL = f"""{_T}
SELECT state, count(*)::BIGINT AS n_rows, sum(n_generated)::BIGINT AS n_generated,
       sum(n_rejected)::BIGINT AS n_rejected
FROM typed GROUP BY state
"""

DELIVERY_LAG_SQL = """
WITH d AS (
  SELECT try_strptime(regexp_extract(source_file, '^enrol/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')::DATE
           AS file_day,
         CASE
           WHEN regexp_full_match(enrol_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(enrol_date, '%Y-%m-%d')::DATE
           WHEN regexp_full_match(enrol_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(enrol_date, '%d/%m/%Y')::DATE
         END AS record_day
  FROM enrolment_rows)
SELECT file_day, count(*)::BIGINT AS n_rows, count(record_day)::BIGINT AS n_dated,
       count_if(date_diff('day', record_day, file_day) > 3)::BIGINT AS n_late,
       max(date_diff('day', record_day, file_day))::INTEGER AS max_lag_days
FROM d GROUP BY file_day
"""

# The twenty enrolment reports of the batch run, with the SQL of each.
_BATCH_REPORTS = {
    "enrol_latest_per_agency": LATEST_PER_AGENCY_SQL,
    "enrol_registrar_counts": REGISTRAR_COUNTS_SQL,
    "enrol_geo_counts": GEO_COUNTS_SQL,
    "enrol_gender_rows_by_state": GENDER_ROWS_BY_STATE_SQL,
    "enrol_agencies_by_state": AGENCIES_BY_STATE_SQL,
    "enrol_top_states_generated": TOP_STATES_GENERATED_SQL,
    "enrol_top_agencies_generated": TOP_AGENCIES_GENERATED_SQL,
    "enrol_contact_coverage": CONTACT_COVERAGE_SQL,
    "enrol_top_states_applications": TOP_STATES_APPLICATIONS_SQL,
    "enrol_generated_by_state": GENERATED_BY_STATE_SQL,
    "enrol_mobile_rate_by_age": MOBILE_RATE_BY_AGE_SQL,
    "enrol_distinct_pin_codes": DISTINCT_PIN_CODES_SQL,
    "enrol_rejected_in_states": REJECTED_IN_STATES_SQL,
    "enrol_generated_by_state_gender": GENERATED_BY_STATE_GENDER_SQL,
    "enrol_top_male_share_states": TOP_MALE_SHARE_STATES_SQL,
    "enrol_district_rejections": DISTRICT_REJECTIONS_SQL,
    "enrol_top_female_rejection_districts": TOP_FEMALE_REJECTION_DISTRICTS_SQL,
    "enrol_top_female_share_states": TOP_FEMALE_SHARE_STATES_SQL,
    "enrol_top_male_rejection_districts": TOP_MALE_REJECTION_DISTRICTS_SQL,
    "enrol_top_ages_generated_share": TOP_AGES_GENERATED_SHARE_SQL,
}

# Manifest of the enrolment batch run: each report with its number of rows.
ENROLMENT_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS n_rows FROM ({sql})" for name, sql in _BATCH_REPORTS.items()
)
