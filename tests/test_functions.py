"""Edge cases of the column functions: strict numbers, dates, line splitting and XML payloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import enrol_day, event_millis, event_time
from tessera.functions.numbers import pct, strict_decimal, strict_integer
from tessera.functions.xml import attribute, attribute_double, attribute_int, nv_elements, payload_ok
from tessera.sources.stb_log import payload_attributes, rejected_lines, split_lines


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_integer(spark):
    values = ["7", "07", " 45", "45 ", "+5", "-1", "45.0", "NA", "", None, "x", "2147483648", "1 2"]
    got = _one_col(spark, values, lambda c: strict_integer(c, "int"))
    assert got == [7, 7, 45, 45, 5, -1, None, None, None, None, None, None, None]
    assert _one_col(spark, ["2147483648"], lambda c: strict_integer(c, "bigint")) == [2147483648]


def test_strict_decimal(spark):
    got = _one_col(spark, ["1.5", " 2", ".5", "3.", "n/a", "", "1e3", "-0.25"], strict_decimal)
    assert got == [1.5, 2.0, 0.5, 3.0, None, None, None, -0.25]


def test_pct_is_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 2), (3, None)], "a bigint, b bigint")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [25.0, None, None, None]


def test_enrol_day(spark):
    values = ["2026-03-04", "04/03/2026", "2026-02-30", "2026-3-4", "", None, "2026-03-04 "]
    got = _one_col(spark, values, enrol_day)
    assert got == [dt.date(2026, 3, 4), dt.date(2026, 3, 4), None, None, None, None, None]


def test_event_time(spark):
    values = ["2026-11-01T13:08:20.778", "2026-11-31T00:00:00.000", "2026-11-01 13:08:20.778", "", "2026-11-01T13:08:60.000"]
    got = _one_col(spark, values, event_time)
    assert got == [dt.datetime(2026, 11, 1, 13, 8, 20, 778000), None, None, None, None]


@pytest.mark.parametrize("read", [event_time, event_millis])
def test_event_times_are_matched_once(spark, read):
    """Reports read the time of every event, so a time must not cost a match for each of its parts."""
    plan = spark.range(1).select(read(F.col("id").cast("string")).alias("ts"))._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") == 1
    assert "regexp_extract" not in plan


# Lines below are made up for the tests, including the broken ones.
LINES = [
    ("11004^1^100^2026-11-01T13:08:20.778^<d/>^STB-1^2026-11-01", None, 7),
    ("11004^1^100^2026-11-01T13:08:20.778^<d/>^STB-1^", None, 7),
    ("11004^1^100^ts^<d/>^STB-1^2026-11-01^extra", None, 8),
    (" 11004 ^+1^100^ts^<d/>^STB-1^d", None, 7),
    ("", "too_few_fields", 1),
    ("11004^1^100^ts^<d/>^STB-1", "too_few_fields", 6),
    ("11004^1^1O0^ts^<d/>^STB-1^d", "bad_integer", 7),
    ("11004^1^100.0^ts^<d/>^STB-1^d", "bad_integer", 7),
    ("11004^1^^ts^<d/>^STB-1^d", "bad_integer", 7),
    ("99999999999^1^100^ts^<d/>^STB-1^d", "bad_integer", 7),
]


def test_split_lines(spark):
    df = spark.createDataFrame(
        [("f", i, line) for i, (line, _, _) in enumerate(LINES)], "file_name string, line_no long, line string"
    )
    rows = sorted(split_lines(df).collect(), key=lambda r: r.line_no)
    for r, (line, reason, n) in zip(rows, LINES):
        assert (r.reject_reason, r.n_fields) == (reason, n), line
        if reason is None:
            assert r.event_code == 100 and r.payload == "<d/>"
        else:
            assert r.event_code is None and r.payload is None
    assert rows[1].secondary_ts == ""
    assert rows[3].server_id == 11004 and rows[3].request_type == 1
    quarantine = rejected_lines(df).collect()
    assert sorted(r.line for r in quarantine) == sorted(line for line, reason, _ in LINES if reason)


PAYLOADS = [
    ('<d><nv n="Duration" v="1940"/><nv n="ChannelNumber" v="105"/></d>', True,
     [("Duration", "1940"), ("ChannelNumber", "105")]),
    ("<d><nv v='5' n='A'/><g><nv n = \"B\" v = \"x &amp; y\"/></g></d>", True, [("A", "5"), ("B", "x & y")]),
    ('<d><nv n="Price" v=""/><nv n="OfferId"/></d>', True, [("Price", ""), ("OfferId", None)]),
    ('<d><nv n="Duration" v="19', False, []),
    ('<d><nv n="A" v="1"/></d>junk', False, []),
    ('<d><nv n="A" v="1"/></d><d/>', False, []),
    ('<d><nv n="A" v="1"/></d>  <!-- tail -->', True, [("A", "1")]),
    ('<?xml version="1.0"?><d><nv n="A" v="1"></nv></d>', True, [("A", "1")]),
    ('<d><nv n="A" v="a & b"/></d>', False, []),
    ('<d><nv n="A" v="1"/></e>', False, []),
    ("", False, []),
    ("<d/>", True, []),
    ('<nv n="Root" v="r"/>', True, [("Root", "r")]),
    # made up for the test: junk that ends like a tag, and tags of great length
    ("<d/>>", False, []),
    ("<d></d>junk>", False, []),
    ("<d/><!-- x >", False, []),
    ("<d " + "a" * 200_000, False, []),
    ("<d " + "a" * 200_000 + ">", False, []),
    ("<d " + " ".join(f'a{i}="{i}"' for i in range(150)) + ' b="' + "x" * 200_000 + '"/>', True, []),
]


@pytest.mark.parametrize("payload,ok,elements", PAYLOADS, ids=range(len(PAYLOADS)))
def test_payload_check_and_elements(spark, payload, ok, elements):
    df = spark.createDataFrame([(payload,)], "payload string")
    row = df.select(payload_ok("payload").alias("ok"), nv_elements("payload").alias("e")).first()
    assert row.ok is ok
    if ok:
        assert [(e.name, e.value) for e in row.e] == elements


def test_checked_payloads_are_not_checked_again(spark):
    rows = [("f", i, 100, "STB-1", '<d><nv n="A" v="1"/></d>', ok) for i, ok in enumerate([True, False, None])]
    events = spark.createDataFrame(rows, "file_name string, line_no bigint, event_code int, device_id string, payload string, payload_ok boolean")
    assert [(r.line_no, r.name, r.value) for r in payload_attributes(events).collect()] == [(0, "A", "1")]
    assert payload_attributes(events.drop("payload_ok")).count() == 3


def test_integers_of_a_line_are_read_once(spark):
    lines = spark.createDataFrame([(x[0],) for x in LINES], "line string")
    plan = split_lines(lines).where("reject_reason IS NULL AND event_code = 100")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 3


def test_attribute_lookup_takes_last_containing_match(spark):
    # DurationSecs contains Duration, and a value may contain the key too
    payload = '<d><nv n="Duration" v="10"/><nv n="DurationSecs" v="n/a"/><nv n="X" v="PowerState"/></d>'
    df = spark.createDataFrame([(payload,)], "payload string").select(nv_elements("payload").alias("a"))
    row = df.select(
        attribute_int("a", "Duration").alias("d"),
        attribute("a", "Duration").alias("t"),
        attribute("a", "PowerState").alias("p"),
        attribute("a", "Missing").alias("m"),
        attribute_int("a", "Missing").alias("mi"),
        attribute_double("a", "Missing").alias("md"),
    ).first()
    assert (row.d, row.t, row.p, row.m, row.mi, row.md) == (None, "n/a", "PowerState", "", 0, 0.0)


def test_exact_lookup_matches_the_name_only(spark):
    payload = '<d><nv n="Duration" v="10"/><nv n="DurationSecs" v="90"/><nv n="X" v="Duration"/></d>'
    df = spark.createDataFrame([(payload,)], "payload string").select(nv_elements("payload").alias("a"))
    row = df.select(
        attribute_int("a", "Duration", exact=True).alias("exact"),
        attribute("a", "Duration").alias("contains"),
        attribute("a", "Missing", exact=True).alias("none"),
    ).first()
    assert (row.exact, row.contains, row.none) == (10, "Duration", "")
