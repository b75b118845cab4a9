"""Physical-plan checks and invariants that must hold whatever the data."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from tessera.plans import enrolment as E
from tessera.plans import telemetry as B
from tessera.plans.ingest import parse_to_tables, read_parsed, resent_file_overlap_job
from tessera.sources.enrolment import type_enrolments
from tessera.sources.stb_log import accepted_events, parse_stb_lines, rejected_lines

REPORT_JOBS = [
    (name, fn)
    for module in (E, B)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == module.__name__
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name,job", REPORT_JOBS, ids=[n for n, _ in REPORT_JOBS])
def test_no_python_evaluation_in_any_report(spark, root, name, job):
    plan = plan_of(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, name


@pytest.mark.parametrize("name,job", REPORT_JOBS, ids=[n for n, _ in REPORT_JOBS])
def test_xml_parsed_at_most_twice_per_report(spark, root, name, job):
    # one check of the payload and one read of its nv elements, at most
    assert plan_of(job(spark, root)).count("from_xml(") <= 2, name


def test_top_k_is_take_ordered(spark, root):
    assert "TakeOrderedAndProject" in plan_of(E.top_states_generated_job(spark, root))
    assert "TakeOrderedAndProject" in plan_of(B.longest_views_device_job(spark, root))


def test_top_n_per_group_is_cut_before_the_shuffle(spark, root):
    plan = plan_of(E.latest_per_agency_job(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = plan_of(E.top_states_generated_job(spark, root))
    assert "ReadSchema: struct<state:string,n_generated:string>" in plan


def test_raw_line_tests_reach_the_scan(spark, root):
    plan = plan_of(B.power_count_job(spark, root))
    assert "Contains(line" in plan.split("FileScan")[1]


def test_aggregations_combine_before_the_shuffle(spark, root):
    plan = plan_of(E.generated_by_state_job(spark, root))
    assert "partial_try_sum" in plan


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/enrolment_rows.parquet")
    lines = spark.read.parquet(f"{data_dir}/odd/stb_log_lines.parquet")
    return raw, lines


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw, lines = odd
    for report in (E.geo_hierarchy, E.agency_top_states, E.female_rejection_by_state, E.latest_per_agency):
        a = report(type_enrolments(raw.coalesce(1)))
        b = report(type_enrolments(raw.repartition(7)))
        assert bag(a) == bag(b), report.__name__
    for report in (B.buttons_by_device, B.top_devices_watch_time, B.distinct_devices):
        a = report(accepted_events(lines.coalesce(1)))
        b = report(accepted_events(lines.repartition(5)))
        assert bag(a) == bag(b), report.__name__


def test_registrar_rows_sum_to_input(spark, odd):
    raw, _ = odd
    assert E.registrar_counts(raw).agg(F.sum("n_rows")).first()[0] == raw.count()


def test_male_and_female_leading_states_are_disjoint(spark, odd):
    raw, _ = odd
    typed = type_enrolments(raw)
    male = {r.state for r in E.top_male_share_states(typed, k=100).collect()}
    female = {r.state for r in E.top_female_share_states(typed, k=100).collect()}
    assert male and female and not male & female


def test_accepted_and_rejected_lines_cover_the_input(spark, odd):
    _, lines = odd
    parsed = parse_stb_lines(lines)
    assert parsed.count() == lines.count()
    assert accepted_events(lines).count() + rejected_lines(lines).count() == lines.count()
    assert parsed.where("reject_reason IS NULL AND payload_ok IS NULL").count() == 0
    assert parsed.where("reject_reason IS NOT NULL AND payload_ok IS NOT NULL").count() == 0


def test_geo_hierarchy_levels_add_up(spark, odd):
    raw, _ = odd
    rows = E.geo_hierarchy(raw).collect()
    top = [r for r in rows if r.level == 3]
    assert len(top) == 1
    assert top[0].n_sub_districts == sum(r.n_sub_districts for r in rows if r.level == 1)
    assert top[0].n_states == sum(1 for r in rows if r.level == 1 and r.state is not None)


def test_empty_input_gives_zero_rows_or_zeros(spark, odd):
    raw, lines = odd
    empty = type_enrolments(raw.limit(0))
    assert tuple(E.contact_coverage(empty).first()) == (0, 0, 0, 0)
    assert E.top_ages_generated_share(empty).count() == 0
    assert [tuple(r) for r in E.geo_hierarchy(raw.limit(0)).collect()] == [(3, None, None, 0, 0, 0)]
    assert tuple(B.duration_range(accepted_events(lines.limit(0))).first()) == (None, None)


def test_reports_over_parsed_events_skip_other_sides_and_codes(spark, root, tmp_path):
    lines = spark.read.parquet(f"{root}/stb_log_lines.parquet")
    parse_to_tables(spark, lines, str(tmp_path))
    events = read_parsed(spark, f"{tmp_path}/parsed").where(F.col("side") == "events")
    plan = plan_of(B.power_count(events))
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "side" in partition_filters
    assert "event_code" in plan.split("PushedFilters: [")[1].split("]")[0]


def test_folders_do_not_grow_with_event_codes(spark, tmp_path):
    # made up for the test: a log that invents a code for every line
    lines = spark.range(3000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"), F.concat(F.lit("1^1^"), F.col("id"), F.lit("^t^<d/>^a^u")).alias("line"))
    assert parse_to_tables(spark, lines, str(tmp_path)).count() == 3000
    assert [p.name for p in (tmp_path / "parsed").iterdir() if p.is_dir()] == ["side=events"]


def test_few_scans(spark, root):
    assert plan_of(B.distinct_devices_job(spark, root)).count("FileScan") == 1
    assert plan_of(resent_file_overlap_job(spark, root)).count("FileScan") <= 2
