"""Device histories against plain loops over every device's events."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from brute_force import Log, attr, attr_double, attr_int, event_time
from tessera.functions.dates import event_millis, from_millis

GAP = dt.timedelta(minutes=30)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def history(request, spark, data_dir):
    """The folder, and its views, power moments, recordings and offers, each line counted once."""
    lines = spark.read.parquet(f"{data_dir}/{request.param}/stb_log_lines.parquet")
    log = Log([("", 0, None, line) for line in {r.line for r in lines.select("line").collect()}])
    views, power, recordings, offers = [], defaultdict(dict), [], []
    for e in log.events:
        at, code, text = event_time(e["event_ts"]), e["event_code"], e["payload"]
        if at is None or not e["ok"]:
            continue
        if code == 100 and "Duration" in text:
            duration = attr_int(e["attrs"], "Duration")
            views.append((e["device_id"], at, attr_int(e["attrs"], "ChannelNumber"), duration, at + dt.timedelta(seconds=max(duration or 0, 0))))
        elif code == 101 and "PowerState" in text:
            on = attr(e["attrs"], "PowerState").upper() == "ON"
            power[e["device_id"]][at] = on and power[e["device_id"]].get(at, True)
        elif code in (115, 118):
            recordings.append((e["device_id"], at, attr(e["attrs"], "ProgramId")))
        elif code in (102, 113) and "Price" in text and 'n="Price" v=""' not in text and attr_double(e["attrs"], "Price") is not None:
            offers.append((e["device_id"], at, attr(e["attrs"], "OfferId"), attr_double(e["attrs"], "Price")))
    return f"{data_dir}/{request.param}", views, power, recordings, offers


def rows(df) -> Counter:
    return Counter(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def off_time(moments: dict, start: dt.datetime, end: dt.datetime) -> float:
    times = sorted(moments)
    total = 0.0
    for at, following in zip(times, [*times[1:], dt.datetime.max]):
        if not moments[at]:
            total += max(0.0, (min(end, following) - max(start, at)).total_seconds())
    return total


def test_millis_keep_the_time_as_written(spark):
    texts = ["2026-11-01T13:08:20.778", "1969-12-31T23:59:59.999", "2026-02-30T00:00:00.000", "2026-11-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(event_millis("t").alias("ms"))
    assert [r.ms for r in df.collect()] == [1793538500778, -1, None, None, None]
    assert [str(r[0]) for r in df.select(from_millis("ms").cast("string")).limit(2).collect()] == ["2026-11-01 13:08:20.778", "1969-12-31 23:59:59.999"]
