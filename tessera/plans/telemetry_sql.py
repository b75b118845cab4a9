"""Reference SQL for the device-log reports that need no XML parsing, written for DuckDB.

Lines are split at every '^' keeping empty fields; a line is accepted when
it has at least seven fields and its first three are 32-bit integer text.
"""

from __future__ import annotations

_INT = r"'^\s*([+-]?[0-9]+)\s*$'"


def _int_field(i: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(parts[{i}], {_INT}, 1), '') AS INTEGER)"


# Every line split into fields, with the reason it is rejected (NULL when accepted).
SPLIT_LINES_SQL = f"""
SELECT file_name, line_no, landed_at, line, len(parts)::INTEGER AS n_fields,
       {_int_field(1)} AS server_id, {_int_field(2)} AS request_type, {_int_field(3)} AS event_code,
       parts[4] AS event_ts, parts[5] AS payload, parts[6] AS device_id, parts[7] AS secondary_ts,
       CASE WHEN len(parts) < 7 THEN 'too_few_fields'
            WHEN {_int_field(1)} IS NULL OR {_int_field(2)} IS NULL OR {_int_field(3)} IS NULL
              THEN 'bad_integer' END AS reject_reason
FROM (SELECT *, string_split(line, '^') AS parts FROM stb_log_lines)
"""

_EVENTS = f"WITH s AS ({SPLIT_LINES_SQL}), events AS (SELECT * FROM s WHERE reject_reason IS NULL)"

REJECTED_LINES_SQL = f"""WITH s AS ({SPLIT_LINES_SQL})
SELECT file_name, line_no, line, reject_reason FROM s WHERE reject_reason IS NOT NULL
"""

BAD_BLOCK_COUNT_SQL = f"""{_EVENTS}
SELECT count(*)::BIGINT AS n_events FROM events WHERE event_code = 0 AND contains(payload, 'BadBlocks')
"""

ONCE_COUNT_SQL = f"""{_EVENTS}
SELECT count(*)::BIGINT AS n_events FROM events
WHERE event_code IN (115, 118) AND contains(payload, '"Frequency" v="Once"')
"""

LINE_DEDUP_SQL = f"""{_EVENTS}
SELECT line, arg_min(file_name, (landed_at, file_name, line_no)) AS file_name,
       arg_min(line_no, (landed_at, file_name, line_no)) AS line_no,
       min(landed_at) AS landed_at, count(*)::BIGINT AS n_copies
FROM events GROUP BY line
"""

DEVICE_DAILY_ACTIVITY_SQL = f"""{_EVENTS},
t AS (
  SELECT device_id, event_code,
         CASE WHEN regexp_full_match(event_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}')
              THEN try_strptime(event_ts, '%Y-%m-%dT%H:%M:%S.%g') END AS ts
  FROM events)
SELECT device_id, ts::DATE AS event_day, count(*)::BIGINT AS n_events,
       count(DISTINCT event_code)::BIGINT AS n_event_codes, min(ts) AS first_event_ts, max(ts) AS last_event_ts
FROM t WHERE ts IS NOT NULL GROUP BY device_id, ts::DATE
"""

RESENT_FILE_OVERLAP_SQL = """
WITH r AS (
  SELECT file_name, regexp_replace(file_name, '_resent[.]log$', '.log') AS original_file, landed_at, line
  FROM stb_log_lines WHERE suffix(file_name, '_resent.log')),
o AS (SELECT file_name AS original_file, landed_at, line FROM stb_log_lines
      WHERE file_name IN (SELECT original_file FROM r)),
pr AS (SELECT file_name, original_file, count(*) AS n_lines, min(landed_at) AS landed FROM r GROUP BY ALL),
po AS (SELECT original_file, count(*) AS n_original_lines, min(landed_at) AS landed FROM o GROUP BY ALL),
s AS (SELECT file_name, count(*) AS n_same FROM r
      WHERE EXISTS (SELECT 1 FROM o WHERE o.original_file = r.original_file AND o.line = r.line) GROUP BY ALL)
SELECT pr.file_name, pr.original_file, pr.n_lines::BIGINT AS n_lines,
       coalesce(po.n_original_lines, 0)::BIGINT AS n_original_lines, coalesce(s.n_same, 0)::BIGINT AS n_same,
       (epoch(pr.landed) - epoch(po.landed)) / 3600.0 AS hours_late
FROM pr LEFT JOIN po USING (original_file) LEFT JOIN s USING (file_name)
"""

LATE_EVENTS_SQL = f"""{_EVENTS},
t AS (
  SELECT file_name,
         CASE WHEN regexp_full_match(event_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}')
              THEN try_strptime(event_ts, '%Y-%m-%dT%H:%M:%S.%g') END AS ts
  FROM events),
f AS (SELECT file_name, ts, date_trunc('hour', max(ts) OVER (PARTITION BY file_name)) AS file_hour
      FROM t WHERE ts IS NOT NULL)
SELECT regexp_extract(file_name, '/(collector-[0-9]+)/', 1) AS collector,
       try_strptime(regexp_extract(file_name, '^stb/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '%Y-%m-%d')::DATE AS file_day,
       count(DISTINCT file_name)::BIGINT AS n_files, count(*)::BIGINT AS n_events,
       count_if(ts < file_hour)::BIGINT AS n_late_events,
       100.0::DOUBLE * count_if(ts < file_hour) / count(*) AS late_pct,
       max(CASE WHEN ts < file_hour THEN date_sub('minute', ts, file_hour) END)::BIGINT AS max_delay_minutes
FROM f GROUP BY 1, 2
"""
