"""Device-log reports against the plain-Python versions in ``brute_force``."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from brute_force import Log, code_profile, late_landings
from tessera.plans import telemetry as B
from tessera.sources.stb_log import accepted_events, parse_stb_lines
ORDERED = {"stb_live_tv_views"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def log(request, spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/{request.param}/stb_log_lines.parquet")
    rows = [tuple(r) for r in lines.select("file_name", "line_no", "landed_at", "line").collect()]
    return accepted_events(lines), Log(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reports_over_all_lines_match_brute_force(spark, data_dir, folder):
    lines = spark.read.parquet(f"{data_dir}/{folder}/stb_log_lines.parquet")
    plain = Log([tuple(r) for r in lines.select("file_name", "line_no", "landed_at", "line").collect()])
    assert sorted(map(tuple, B.event_code_profile(parse_stb_lines(lines)).collect()), key=_key) == sorted(code_profile(plain), key=_key)
    assert sorted(map(tuple, B.late_file_landings(lines).collect()), key=_key) == sorted(late_landings(plain), key=_key)


def test_counts_equal_row_counts_of_their_reports(log):
    events, _ = log
    assert B.live_tv_count(events).first()[0] == B.live_tv_views(events).count()
    assert B.power_count(events).first()[0] == B.power_events(events).count()


def test_button_counts_sum_to_list_lengths(log):
    events, _ = log
    lengths = {r.device_id: len(r.buttons) for r in B.buttons_by_device(events).collect()}
    sums: dict = {}
    for r in B.button_counts_by_device(events).collect():
        sums[r.device_id] = sums.get(r.device_id, 0) + r.n_presses
    assert lengths == sums


def test_approximate_devices_within_five_percent(log):
    events, _ = log
    exact = {
        r.event_code: r.n
        for r in events.groupBy("event_code").agg(F.count_distinct("device_id").alias("n")).collect()
    }
    for r in B.distinct_devices_approx(events).collect():
        assert abs(r.n_devices_est - exact[r.event_code]) <= 0.05 * exact[r.event_code]
