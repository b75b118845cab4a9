"""Small hand-worked inputs with expected results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import enrolment as E
from tessera.plans import telemetry as B
from tessera.plans.incremental import latest_state, power_state_rows
from tessera.plans.ingest import agency_rejection_ratio, conform_enrolments, resent_file_overlap
from tessera.schemas import ENROLMENT_RAW_COLUMNS
from tessera.sources.enrolment import read_enrolment_csv, type_enrolments
from tessera.sources.stb_log import accepted_events, parse_stb_lines

# Made-up enrolment rows: a NULL agency, a NULL state, a NULL pin code, a
# missing mobile count, an 'x' count and a 'T' gender.
ENROLMENT_CSV = """\
2024-01-03,R1,A1,S1,D1,U1,011001,M,30,3,1,2,0
2024-01-02,R1,A1,S1,D1,U2,011002,F,30,1,3,1,1
2024-01-02,R1,A2,S1,D2,U3,011002,M,9,2,2,0,1
2024-01-01,R2,A2,S2,D1,U4,022001,F,100,3,1,,1
2024-01-01,R2,A3,S2,D3,U5,022001,T,45,1,0,0,0
2024-01-04,R2,A3,S3,D4,U6,033001,M,45,2,0,1,0
2024-01-04,R2,A3,S3,D4,U6,033001,F,45,2,0,0,0
2024-01-05,R3,,S4,D5,U7,,M,9,0,1,0,0
2024-01-05,R3,A1,S4,D5,U7,044001,F,9,x,4,0,0
2024-01-06,R3,A1,,D6,U8,055001,M,30,6,0,1,0
"""

# Made-up log lines: nested elements, a longer name containing the key,
# entities, an empty price, attributes in the other order, a broken payload.
STB_LINES = [
    '1^1^100^t01^<d><nv n="Duration" v="50"/><nv n="ChannelNumber" v="7"/>'
    '<nv n="ChannelType" v="LiveTVMediaChannel"/></d>^a^u',
    '1^1^100^t02^<d><nv n="Duration" v="10"/><nv n="DurationSecs" v="90"/></d>^a^u',
    '1^1^100^t03^<d><nv n="ChannelType" v="LiveTVMediaChannel"/></d>^b^u',
    '1^1^100^t04^<d><g><nv n="Duration" v="70"/><nv n="ChannelNumber" v="7"/></g></d>^b^u',
    '1^1^101^t05^<d><nv n="PowerState" v="ON"/></d>^a^u',
    '1^1^101^t06^<d><nv n="PowerState" v="STANDBY"/></d>^a^u^extra',
    '1^1^102^t07^<d><nv n="OfferId" v="o1"/><nv n="Price" v="4.5"/></d>^a^u',
    '1^1^113^t08^<d><nv n="OfferId" v="o&amp;2"/><nv n="Price" v="12"/></d>^b^u',
    '1^1^113^t09^<d><nv n="OfferId" v="o3"/><nv n="Price" v=""/></d>^b^u',
    '1^1^118^t10^<d><nv n="ProgramId" v="p1"/><nv n="DurationSecs" v="30"/><nv n="Frequency" v="Once"/></d>^a^u',
    '1^1^115^t11^<d><nv n="ProgramId" v="p1"/><nv n="Duration" v="400"/><nv v="Once" n="Frequency"/></d>^b^u',
    '1^1^118^t12^<d><nv n="Duration" v="5"/></d>^b^u',
    '1^1^0^t13^<d><nv n="BadBlocks" v="0"^a^u',
    '1^1^107^t14^<d><nv n="ButtonName" v="ok"/></d>^a^u',
    '1^1^107^t15^<d><nv n="ButtonName" v="ok"/></d>^a^u',
]


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    (folder / "enrolments_1.csv").write_text(ENROLMENT_CSV)
    return type_enrolments(read_enrolment_csv(spark, str(folder))).cache()


@pytest.fixture(scope="module")
def events(spark):
    rows = [("f", i + 1, line) for i, line in enumerate(STB_LINES)]
    return accepted_events(spark.createDataFrame(rows, "file_name string, line_no long, line string")).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def rounded(df):
    return {r[0]: (None if r[1] is None else round(r[1], 2)) for r in df.collect()}


def test_gender_rows(typed):
    got = {r.state: (r.male_rows, r.female_rows) for r in E.gender_rows_by_state(typed).collect()}
    assert got == {"S1": (2, 1), "S2": (0, 1), "S3": (1, 1), "S4": (1, 1), None: (1, 0)}


def test_top_states(typed):
    assert rows(E.top_states_generated(typed)) == [("S1", 6), (None, 6), ("S2", 4)]
    assert rows(E.top_states_applications(typed)) == [("S1", 12), (None, 6), ("S2", 5)]
    assert rows(E.top_states_applications(typed, k=5))[3:] == [("S3", 4), ("S4", 1)]


def test_contact_coverage_and_pin_codes(typed):
    assert rows(E.contact_coverage(typed)) == [(10, 4, 3, 1)]
    assert rows(E.distinct_pin_codes(typed)) == [(6,)]


def test_mobile_rate_can_exceed_100(typed):
    assert rounded(E.mobile_rate_by_age(typed)) == {9: 0.0, 30: 133.33, 45: 33.33, 100: None}


def test_share_rankings(typed):
    assert rounded(E.top_male_share_states(typed)) == {"S1": 83.33}
    assert rounded(E.top_female_share_states(typed)) == {"S2": 75.0}
    assert rounded(E.top_female_rejection_districts(typed, states=["S1", "S2"])) == {"D1": 80.0}
    assert rounded(E.top_male_rejection_districts(typed, states=["S1", "S2"])) == {"D2": 100.0}


def test_age_shares_of_the_grand_total(typed):
    assert rounded(E.top_ages_generated_share(typed)) == {30: 50.0, 45: 25.0, 100: 15.0, 9: 10.0}


def test_latest_rows_per_agency_keep_at_most_n(spark):
    # 26 made-up rows of one agency on one date, differing only in age
    data = [("2024-01-01", "R", "A", "S", "D", "U", "1", "M", str(i), "1", "0", "0", "0", "f") for i in range(26)]
    raw = spark.createDataFrame(data, ", ".join(f"c{i} string" for i in range(14))).toDF(
        "enrol_date", "registrar", "agency", "state", "district", "sub_district", "pin_code", "gender",
        "age", "n_generated", "n_rejected", "n_mobile", "n_email", "source_file",
    )
    kept = E.latest_per_agency(type_enrolments(raw)).collect()
    assert sorted(r.age for r in kept) == list(range(25))


def test_viewing_rankings(events):
    assert rows(B.longest_views_channel(events)) == [(0, 90), (7, 70), (7, 50)]
    assert rows(B.longest_views_device(events)) == [("a", 90), ("b", 70), ("a", 50)]
    assert rows(B.live_tv_views(events)) == [("a", 50)]
    assert rows(B.live_tv_count(events)) == [(1,)]


def test_power_offers_and_recordings(events):
    assert sorted(rows(B.power_events(events))) == [("ON", 1), ("STANDBY", 1)]
    assert rows(B.power_count(events)) == [(2,)]
    assert rows(B.top_priced_offer(events)) == [("o&2", 12.0)]
    assert rows(B.duration_range(events)) == [(5, 30)]
    assert sorted(rows(B.duration_by_program(events))) == [("", 5), ("p1", 430)]


def test_raw_text_counts_and_buttons(events):
    assert rows(B.bad_block_count(events)) == [(1,)]
    assert rows(B.once_count(events)) == [(1,)]
    assert rows(B.buttons_by_device(events)) == [("a", ["ok", "ok"])]


def test_lines_that_cannot_be_read(spark):
    lines = [
        "",
        "1^1^100^t",
        "1^1^abc^t^<d/>^a^u",
        '1^1^100^t^<d><nv n="Duration" v="1"/></d>^a^',
        '1^1^100^t^<d><nv n="Duration" v="1"^a^u',
    ]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    got = sorted(parse_stb_lines(df).collect(), key=lambda r: r.line_no)
    assert [r.reject_reason for r in got] == ["too_few_fields", "too_few_fields", "bad_integer", None, None]
    assert got[3].secondary_ts == "" and got[3].payload_ok is True
    assert got[4].payload_ok is False
    assert rows(B.longest_views_device(accepted_events(df))) == [("a", 1)]


def test_resent_file_overlap(spark):
    day1, day2 = dt.datetime(2026, 11, 1, 6), dt.datetime(2026, 11, 2, 6)
    # made-up files: one re-sent with a changed line, one re-sent whose original never arrived
    data = [
        ("stb/f.log", 1, day1, "a"), ("stb/f.log", 2, day1, "b"), ("stb/f.log", 3, day1, "c"),
        ("stb/f_resent.log", 1, day2, "a"), ("stb/f_resent.log", 2, day2, "b"), ("stb/f_resent.log", 3, day2, "x"),
        ("stb/g_resent.log", 1, day2, "a"),
    ]
    lines = spark.createDataFrame(data, "file_name string, line_no long, landed_at timestamp, line string")
    got = sorted(tuple(r) for r in resent_file_overlap(lines).collect())
    assert got == [
        ("stb/f_resent.log", "stb/f.log", 3, 3, 2, 24.0),
        ("stb/g_resent.log", "stb/g.log", 1, 0, 0, None),
    ]


def test_late_events_are_timed_before_their_files_hour(spark):
    # made-up lines of one file: two events in its hour and one from the previous day
    texts = [
        "1^1^100^2026-11-05T10:05:00.000^<d/>^a^u",
        "1^1^100^2026-11-05T10:59:30.000^<d/>^a^u",
        "1^1^101^2026-11-04T09:30:00.000^<d/>^b^u",
        "1^1^101^not-a-time^<d/>^b^u",
    ]
    data = [("stb/2026-11-05/collector-07/events_1.log", i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(data, "file_name string, line_no long, line string")
    got = [tuple(r) for r in B.late_events(accepted_events(lines)).collect()]
    assert got == [("collector-07", dt.date(2026, 11, 5), 1, 3, 1, 100 / 3, 24 * 60 + 30)]


def test_correlation_with_a_constant_column_is_null(spark):
    rows = spark.range(147).selectExpr("cast(id % 49 + 3 as int) age", "1L n_mobile").repartition(3)
    assert tuple(E.age_mobile_corr(rows).first()) == (147, None)


def test_totals_past_64_bits_are_null(spark):
    big = (1 << 63) - 1
    rows = spark.createDataFrame([("S1", big, 1), ("S1", big, 0), ("S2", 2, 3)], "state string, n_generated long, n_rejected long")
    assert {r.state: r.n_generated for r in E.generated_by_state(rows).collect()} == {"S1": None, "S2": 2}
    assert {r.state: r.n_applications for r in E.top_states_applications(rows).collect()} == {"S1": big, "S2": 5}


def test_hours_and_states_do_not_depend_on_the_session_zone(spark):
    # in New York the clock skips from 02:00 to 03:00 on this day
    times = ("2026-03-08T02:10:00.000", "2026-03-08T03:05:00.000")
    log = [(f"1^1^100^{t}^<d><nv n=\"Duration\" v=\"5\"/></d>^a^u") for t in times]
    log += [f"1^1^101^{t}^<d><nv n=\"PowerState\" v=\"{s}\"/></d>^a^u" for t, s in zip(("2026-03-08T02:59:00.000", times[1]), ("OFF", "ON"))]
    lines = spark.createDataFrame([("f", i, dt.datetime(2026, 3, 9, 9 - i), x) for i, x in enumerate(log)], "file_name string, line_no long, landed_at timestamp, line string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(r.n_views for r in B.hourly_viewing(accepted_events(lines)).collect()) == [1, 1]
        assert [r.power_state for r in latest_state(power_state_rows(lines)).collect()] == ["ON"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_conformed_records_and_agency_ratios(spark, tmp_path):
    places = [("Korwal", "North", "A1", "100001"), ("Korwal", "North", "A2", "100002"), ("Avanti", "South", "B1", "200001"), ("Avanti", "South", "B2", "200001")]
    directory = spark.createDataFrame(places, "state string, district string, sub_district string, pin_code string")
    row = lambda *x: ("2026-01-02", "R", *x, "10", "2", "1", "0", "f.csv")
    raw = [
        row("G1", " KORWAL", "north ", "a1", None, "male"), row("G1", " KORWAL", "north ", "a1", None, "male"),
        row("G1", "?", "North", "A1", "100002", " f"), row("G2", "Avanti", "South", None, "200001", "M"), row("G2", "Avanti", "South", "B1", None, "x"),
    ]
    raw = spark.createDataFrame([(r[0], r[1], *r[2:8], "30", *r[8:]) for r in raw], ", ".join(f"{c} string" for c in ENROLMENT_RAW_COLUMNS))
    out = conform_enrolments(spark, raw, directory, str(tmp_path))
    assert sorted((r.agency, r.sub_district, r.pin_code, r.gender or "") for r in out.collect()) == [("G1", "A1", "100001", "M"), ("G1", "A2", "100002", "F"), ("G2", "B1", "200001", "")]
    assert [r.pin_code for r in spark.read.parquet(f"{tmp_path}/unplaced").collect()] == ["200001"]
    ratios = agency_rejection_ratio(out).collect()
    assert {r.agency: (r.n_applications, r.n_rejected, r.rejection_ratio) for r in ratios} == {"G1": (24, 4, pytest.approx(1)), "G2": (12, 2, pytest.approx(1))}
