"""Jobs that write tables: CSV feeds, quarantines, incremental loads, streams and whole report runs."""

from __future__ import annotations

import os
from collections import Counter
from glob import glob
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.catalog import shared_dir, sql_report
from tessera.jobs import main
from tessera.plans import batch
from tessera.plans.enrolment import agencies_by_state, generated_by_state
from tessera.plans import incremental as inc
from tessera.plans.enrolment_sql import ENROLMENT_REPORT_RUN_SQL
from tessera.plans.ingest import parse_to_tables, quarantined_lines, quarantine_rows
from tessera.plans.telemetry import daily_ratings, payload_attributes_job, viewing_lines
from tessera.schemas import ENROLMENT_RAW_COLUMNS, STB_EVENT_COLUMNS
from tessera.sources.enrolment import (
    read_enrolment_csv,
    type_enrolments,
    write_enrolment_csv,
)
from tessera.sources.sinks import read_report, write_report
from tessera.sources.stb_log import (
    accepted_events,
    parse_stb_lines,
    read_stb_text,
    rejected_lines,
    write_stb_text,
)
from tessera.streaming import jobs as stream
from test_enrolment_reports import run_sql


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_enrolments(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/enrolment_rows.parquet")


@pytest.fixture(scope="module")
def small_log(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/stb_log_lines.parquet")


def test_csv_feed_round_trip_keeps_nulls_blanks_and_names(spark, odd_enrolments, scratch):
    write_enrolment_csv(odd_enrolments, f"{scratch}/feed")
    back = read_enrolment_csv(spark, f"{scratch}/feed", file_names="folder", copied=True)
    assert back.columns == ENROLMENT_RAW_COLUMNS
    assert bag(back) == bag(odd_enrolments.select(*ENROLMENT_RAW_COLUMNS))


def test_csv_reader_pads_short_rows_and_cuts_long_ones(spark, scratch):
    # made-up rows: a short row, a long row and a quoted comma
    text = (
        "2026-01-01,R,A,S,D,SD,123456,M,30,1,0,1,0\n"
        "2026-01-02,R,A\n"
        "2026-01-03,R,A,S,D,SD,123456,F,31,2,0,0,1,extra,more\n"
        '2026-01-04,R,"A, Ltd",S,D,SD,123456,F,,,,,\n'
    )
    path = f"{scratch}/feed/enrolments_1.csv"
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write(text)
    rows = sorted(read_enrolment_csv(spark, f"{scratch}/feed").collect(), key=lambda r: r.enrol_date)
    assert len(rows) == 4
    assert rows[1].state is None and rows[1].n_email is None
    assert rows[2].n_email == "1"
    assert rows[3].agency == "A, Ltd" and rows[3].age is None
    assert all(r.source_file.endswith("enrolments_1.csv") for r in rows)


def test_quarantine_and_clean_sides_add_up(spark, odd_enrolments, scratch):
    bad = quarantine_rows(spark, odd_enrolments, scratch)
    stored = spark.read.parquet(f"{scratch}/rows")
    assert stored.count() == odd_enrolments.count()
    assert bad.count() == stored.where("side = 'quarantine'").count()
    assert bad.where("n_bad < 1 OR n_bad > 5 OR reason IS NULL").count() == 0


def test_parsed_tables_split_every_line_once(spark, small_log, scratch):
    parsed = parse_to_tables(spark, small_log, scratch)
    assert parsed.count() == small_log.count()
    assert bag(quarantined_lines(spark, scratch)) == bag(rejected_lines(small_log))
    assert bag(parsed) == bag(parse_stb_lines(small_log))


def _waves(df, key, cuts):
    return [df.where(key < F.lit(c)) for c in cuts] + [df]


def test_enrolment_files_load_exactly_once_across_stops(spark, odd_enrolments, scratch):
    day = F.to_date(F.regexp_extract("source_file", r"enrol/([^/]+)/", 1))
    waves = _waves(odd_enrolments, day, ["2026-03-01", "2026-07-01"])
    target = f"{scratch}/typed"
    assert inc.load_enrolment_files(spark, waves[0], target) == 0
    # stopped after writing part of its data, before committing
    b = inc.plan_batch(spark, waves[1], target, "source_file")
    inc.write_batch(spark, waves[1], target, "source_file", b, lambda rows: rows.limit(3))
    assert bag(inc.read_loaded(spark, target)) == bag(type_enrolments(waves[0]))
    # stopped after choosing its files only
    inc.plan_batch(spark, waves[2], target, "source_file")
    assert inc.load_enrolment_files(spark, waves[1], target) == 1
    assert inc.load_enrolment_files(spark, waves[2], target) == 2
    assert inc.load_enrolment_files(spark, waves[2], target) is None
    assert bag(inc.read_loaded(spark, target)) == bag(type_enrolments(odd_enrolments))


def test_log_files_ingest_exactly_once(spark, small_log, scratch):
    target = f"{scratch}/log"
    for wave in _waves(small_log, F.col("landed_at"), ["2026-11-10", "2026-11-20"]):
        inc.ingest_log_files(spark, wave, target)
    inc.ingest_log_files(spark, small_log, target)
    parsed = parse_stb_lines(small_log)
    assert bag(inc.ingested_events(spark, target)) == bag(
        parsed.where("reject_reason IS NULL").select(*STB_EVENT_COLUMNS)
    )
    assert bag(inc.ingested_quarantine(spark, target)) == bag(rejected_lines(small_log))


def test_power_state_does_not_depend_on_batch_cuts(spark, small_log, scratch):
    one, many = f"{scratch}/one", f"{scratch}/many"
    inc.merge_power_states(spark, small_log, one)
    for wave in _waves(small_log, F.col("landed_at"), ["2026-11-08", "2026-11-15", "2026-11-22"]):
        inc.merge_power_states(spark, wave, many)
    a = bag(inc.current_power_states(spark, one))
    assert a == bag(inc.current_power_states(spark, many))
    # plain check: the latest event of every device
    rows = inc.power_state_rows(small_log).collect()
    best = {}
    for r in rows:
        k = (r.last_event_ts, r.landed_at, r.file_name, r.line_no)
        if r.device_id not in best or k > best[r.device_id][0]:
            best[r.device_id] = (k, r.power_state)
    assert a == Counter((d, v[1], v[0][0]) for d, v in best.items())


def _land(df, landing, parts):
    for p in parts:
        p.repartition(3).write.mode("append").parquet(landing)
        yield


def test_stream_parse_restarts_without_loss_or_repeat(spark, small_log, scratch):
    landing, events, quarantine, ckpt = (f"{scratch}/{n}" for n in ("landing", "events", "quarantine", "ckpt"))
    lines = small_log.select("file_name", "line_no", "landed_at", "line")
    early = F.col("landed_at") < F.lit("2026-11-15")
    for _ in _land(lines, landing, [lines.where(early), lines.where(~early)]):
        stream.stream_parse_log(spark, landing, events, quarantine, ckpt)
    parsed = parse_stb_lines(small_log)
    assert bag(stream.read_sink(spark, events)) == bag(
        parsed.where("reject_reason IS NULL").select(*STB_EVENT_COLUMNS)
    )
    assert bag(stream.read_sink(spark, quarantine)) == bag(rejected_lines(small_log))


def test_stream_totals_equal_batch_totals(spark, odd_enrolments, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/totals", f"{scratch}/ckpt"
    raw = odd_enrolments.select(*ENROLMENT_RAW_COLUMNS)
    schema = raw.schema
    early = F.col("enrol_date") < F.lit("2026-06")
    first = raw.where(early)
    rest = raw.where(~early | F.col("enrol_date").isNull())
    for _ in _land(raw, landing, [first, rest]):
        stream.stream_state_totals(spark, landing, schema, sink, ckpt)
    typed = type_enrolments(raw)
    want = typed.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("n_generated").alias("n_generated"),
        F.sum("n_rejected").alias("n_rejected"),
    )
    assert bag(stream.read_totals(spark, sink, ["state"]).select(*want.columns)) == bag(want)


def test_payload_attributes_are_written(spark, data_dir):
    written = payload_attributes_job(spark, f"{data_dir}/sf0.001")
    assert all("/stb_payload_attributes/" in f for f in written.inputFiles())
    assert glob(f"{shared_dir(spark).removeprefix('file:')}/stb_payload_attributes/*/attributes/_SUCCESS")
    assert written.count() > 0


def test_stb_report_run_manifest_matches_reports(spark, small_log, scratch):
    manifest = {r.report: r.n_rows for r in batch.run_stb_reports(spark, small_log, scratch).collect()}
    assert set(manifest) == set(batch.STB_REPORTS)
    events = accepted_events(small_log)
    for name, report in batch.STB_REPORTS.items():
        direct = report(events)
        assert manifest[name] == direct.count(), name
        written = read_report(spark, f"{scratch}/reports/{name}").select(*direct.columns)
        assert bag(written) == bag(direct), name


def test_enrolment_report_run_manifest_matches_reports(spark, odd_enrolments, scratch):
    write_enrolment_csv(odd_enrolments, f"{scratch}/feed")
    manifest = {r.report: r.n_rows for r in batch.run_enrolment_reports(spark, f"{scratch}/feed", scratch).collect()}
    assert set(manifest) == set(batch.ENROLMENT_REPORTS)
    typed = type_enrolments(odd_enrolments)
    for name, report in batch.ENROLMENT_REPORTS.items():
        assert manifest[name] == report(typed).count(), name


def test_sql_over_named_views_equals_the_report(spark, odd_enrolments):
    typed = type_enrolments(odd_enrolments)
    got = sql_report(spark, "SELECT state, sum(n_generated) AS n_generated FROM ENROLMENTS GROUP BY state",
                     enrolments=typed)
    assert bag(got) == bag(generated_by_state(typed))


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc"])
def test_report_sink_round_trip(spark, odd_enrolments, scratch, fmt):
    report = agencies_by_state(type_enrolments(odd_enrolments))
    write_report(report, f"{scratch}/out", fmt=fmt)
    back = read_report(spark, f"{scratch}/out", fmt=fmt).select(*report.columns)
    assert bag(back) == bag(report)


def test_raw_log_text_files_read_one_row_per_line(spark, scratch):
    # made-up log lines, one of them empty and one cut short
    text = "11004^1^100^2026-11-01T13:08:20.778^<d/>^STB-1^2026-11-01\n\n11004^1\n"
    os.makedirs(f"{scratch}/stb/2026-11-01")
    with open(f"{scratch}/stb/2026-11-01/events_1.log", "w") as fh:
        fh.write(text)
    rows = read_stb_text(spark, f"{scratch}/stb/2026-11-01").collect()
    assert sorted(r.line for r in rows) == sorted(["11004^1^100^2026-11-01T13:08:20.778^<d/>^STB-1^2026-11-01", "", "11004^1"])
    assert all(r.file_name.endswith("events_1.log") for r in rows)


def test_command_line_runs_the_log_reports(spark, data_dir, scratch):
    main(["stb-reports", "--lines", f"{data_dir}/sf0.001/stb_log_lines.parquet", "--out", scratch])
    manifest = {r.report: r.n_rows for r in spark.read.parquet(f"{scratch}/manifest").collect()}
    assert set(manifest) == set(batch.STB_REPORTS)


def test_log_text_files_round_trip(spark, small_log, scratch):
    write_stb_text(small_log, f"{scratch}/log")
    back = read_stb_text(spark, f"{scratch}/log", file_names="folder")
    assert bag(back.select("file_name", "line")) == bag(small_log.select("file_name", "line"))


def test_command_line_runs_the_enrolment_reports(spark, odd_enrolments, scratch):
    write_enrolment_csv(odd_enrolments, f"{scratch}/feed")
    main(["enrolment-reports", "--feed", f"{scratch}/feed", "--out", f"{scratch}/run", "--file-names", "folder"])
    manifest = {r.report: r.n_rows for r in spark.read.parquet(f"{scratch}/run/manifest").collect()}
    typed = type_enrolments(odd_enrolments)
    assert manifest == {name: report(typed).count() for name, report in batch.ENROLMENT_REPORTS.items()}


def test_enrolment_manifest_matches_its_sql(spark, data_dir, odd_enrolments, scratch):
    write_enrolment_csv(odd_enrolments, f"{scratch}/feed")
    manifest = batch.run_enrolment_reports(spark, f"{scratch}/feed", scratch)
    want = run_sql(f"{data_dir}/odd", ENROLMENT_REPORT_RUN_SQL)
    assert sorted(tuple(r) for r in manifest.collect()) == sorted(want)


def test_copies_keep_line_breaks_and_markers(spark, odd_enrolments, scratch):
    # made up for the test: text that a careless copy would change
    odd = ["a\nb", "a\r\nb", "\\N", "", None, '"', "a,b", "\\", ' "x" ', "\r"]
    first = odd_enrolments.select(*ENROLMENT_RAW_COLUMNS).first()
    rows = spark.createDataFrame([(v, *first[1:13], "f.csv") for v in odd], odd_enrolments.select(*ENROLMENT_RAW_COLUMNS).schema)
    write_enrolment_csv(rows, f"{scratch}/feed")
    assert bag(read_enrolment_csv(spark, f"{scratch}/feed", file_names="folder", copied=True)) == bag(rows)
    lines = spark.createDataFrame([("f", 1, "a\rb"), ("f", 2, ""), ("f", 3, "c\r")], "file_name string, line_no long, line string")
    write_stb_text(lines, f"{scratch}/log")
    assert sorted(r.line for r in read_stb_text(spark, f"{scratch}/log", file_names="folder").collect()) == ["", "a\rb", "c\r"]


def test_a_second_load_reads_only_where_new_files_lie(spark, odd_enrolments, scratch, monkeypatch):
    scans = []
    write = inc.write_report

    def noted(df, path, **kw):
        if "/data/" in path:
            scans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, path, **kw)

    monkeypatch.setattr(inc, "write_report", noted)
    early = odd_enrolments.where(F.col("source_file") < "enrol/2026-06")
    inc.load_enrolment_files(spark, early, f"{scratch}/t")
    inc.load_enrolment_files(spark, odd_enrolments, f"{scratch}/t")
    first_new = odd_enrolments.where(F.col("source_file") >= "enrol/2026-06").agg(F.min("source_file")).first()[0]
    assert f">= {first_new}" in scans[1]


def test_stream_stopped_between_its_sinks_neither_loses_nor_repeats(spark, small_log, scratch, monkeypatch):
    landing, events, quarantine, ckpt = (f"{scratch}/{n}" for n in ("landing", "events", "quarantine", "ckpt"))
    lines = small_log.select("file_name", "line_no", "landed_at", "line")
    lines.write.parquet(landing)
    whole = stream._batch_writer

    def stopping(sinks):
        first = dict(list(sinks.items())[:1])

        def write(batch, batch_id):
            whole(first)(batch, batch_id)
            raise RuntimeError("stopped")

        return write

    monkeypatch.setattr(stream, "_batch_writer", stopping)
    with pytest.raises(Exception, match="stopped"):
        stream.stream_parse_log(spark, landing, events, quarantine, ckpt)
    monkeypatch.setattr(stream, "_batch_writer", whole)
    stream.stream_parse_log(spark, landing, events, quarantine, ckpt)
    parsed = parse_stb_lines(small_log)
    assert bag(stream.read_sink(spark, events)) == bag(parsed.where("reject_reason IS NULL").select(*STB_EVENT_COLUMNS))
    assert bag(stream.read_sink(spark, quarantine)) == bag(rejected_lines(small_log))


def test_daily_ratings_do_not_depend_on_the_runs(spark, small_log, scratch):
    early = small_log.where(F.col("landed_at") < F.lit("2026-11-12"))
    inc.publish_daily_ratings(spark, early, f"{scratch}/t")
    # a run stopped before its commit, then the same files again with the rest
    inc.write_batch(spark, small_log, f"{scratch}/t", "file_name", inc.plan_batch(spark, small_log, f"{scratch}/t", "file_name"), lambda rows: viewing_lines(accepted_events(rows)))
    again = small_log.withColumn("file_name", F.concat("file_name", F.lit("_resent.log")))
    for delivered in (small_log, small_log.union(again)):
        inc.publish_daily_ratings(spark, delivered, f"{scratch}/t")
    lines = {r.line for r in small_log.select("line").collect()}
    want = daily_ratings(viewing_lines(accepted_events(small_log)))
    found = inc.current_daily_ratings(spark, f"{scratch}/t")
    assert bag(found) == bag(want)
    assert 0 < sum(r.n_views for r in found.collect()) <= len(lines)
    per_day = found.groupBy("event_day").agg(F.sum("share_pct").alias("all")).collect()
    assert all(r["all"] is None or abs(r["all"] - 100) < 1e-6 for r in per_day)


def test_daily_ratings_read_touched_days_only(spark, small_log, scratch):
    target = f"{scratch}/t"
    inc.publish_daily_ratings(spark, small_log.where(F.col("landed_at") < F.lit("2026-11-12")), target)
    # made up for the test: the stored views of an early day can't be read any more
    old = list(Path(target).glob("data/batch_id=0/event_day=2026-11-0[1-4]/*.parquet"))
    assert old
    for file in old:
        file.write_bytes(b"unreadable")
    inc.publish_daily_ratings(spark, small_log, target)
    assert bag(inc.current_daily_ratings(spark, target)) == bag(daily_ratings(viewing_lines(accepted_events(small_log))))


def test_daily_ratings_of_files_without_views(spark, small_log, scratch):
    inc.publish_daily_ratings(spark, small_log.withColumn("line", F.lit("")), f"{scratch}/t")
    assert inc.current_daily_ratings(spark, f"{scratch}/t").count() == 0
