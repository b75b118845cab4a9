"""Plain-Python versions of the device-log reports, for checking the Spark ones on small tables.

Every line is handled on its own with the standard library: ``str.split``
for the fields and ``xml.etree`` for the payload.  Slow, but independent of
the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

# White space as Java regular expressions and Spark's trimming see it.
_WS = "[ \t\n\x0b\f\r]"
_INT = re.compile(f"{_WS}*([+-]?[0-9]+){_WS}*")
_DEC = re.compile(rf"{_WS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)){_WS}*")
_TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3})")


def strict_int(text, bits=32):
    if text is None:
        return None
    m = _INT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    lim = 1 << (bits - 1)
    return v if -lim <= v < lim else None


def strict_decimal(text):
    if text is None:
        return None
    m = _DEC.fullmatch(text)
    return float(m.group(1)) if m else None


def event_time(text):
    m = _TS.fullmatch(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, ms = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s, ms * 1000)
    except ValueError:
        return None


def split_line(line):
    """(n_fields, reject_reason, fields dict or None)."""
    parts = line.split("^")
    if len(parts) < 7:
        return len(parts), "too_few_fields", None
    ints = [strict_int(p) for p in parts[:3]]
    if any(v is None for v in ints):
        return len(parts), "bad_integer", None
    names = ["server_id", "request_type", "event_code", "event_ts", "payload", "device_id", "secondary_ts"]
    fields = dict(zip(names, ints + parts[3:7]))
    return len(parts), None, fields


def parse_payload(payload):
    """(well_formed, [(name, value), ...]) with nv elements at any depth, in document order."""
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return False, []
    return True, [(e.get("n"), e.get("v")) for e in root.iter("nv")]


def _last(elements, key):
    hits = [e for e in elements if (e[0] is not None and key in e[0]) or (e[1] is not None and key in e[1])]
    return hits[-1] if hits else None


def attr(elements, key):
    hit = _last(elements, key)
    return "" if hit is None or hit[1] is None else hit[1]


def attr_int(elements, key):
    hit = _last(elements, key)
    return 0 if hit is None else strict_int(hit[1] or "")


def attr_double(elements, key):
    hit = _last(elements, key)
    return 0.0 if hit is None else strict_decimal(hit[1] or "")


class Log:
    """Parsed view of a list of (file_name, line_no, landed_at, line) rows."""

    def __init__(self, rows):
        self.rows = rows
        self.events = []
        for file_name, line_no, landed_at, line in rows:
            _, reason, f = split_line(line)
            if reason is None:
                f.update(file_name=file_name, line_no=line_no, landed_at=landed_at)
                self.events.append(f)
        for e in self.events:
            e["ok"], e["attrs"] = parse_payload(e["payload"])

    def select(self, codes, *texts, parsed=True, without=None):
        out = []
        for e in self.events:
            if e["event_code"] not in codes or not all(t in e["payload"] for t in texts):
                continue
            if without is not None and without in e["payload"]:
                continue
            if parsed and not e["ok"]:
                continue
            out.append(e)
        return out


def _desc(v):
    """Sort key: value descending, NULLs last."""
    return (v is None, 0 if v is None else -v)


def _asc(v):
    return (v is None, "" if v is None else v)


def code_profile(log: Log):
    """Lines, devices and malformed payloads per event code and reject reason."""
    per = defaultdict(list)
    for _, _, _, line in log.rows:
        _, reason, f = split_line(line)
        per[f["event_code"] if reason is None else None, reason].append(f if reason is None else None)
    return [
        (*k, len(fs), len({f["device_id"] for f in fs if f}), sum(not parse_payload(f["payload"])[0] for f in fs if f))
        for k, fs in per.items()
    ]


def late_landings(log: Log):
    """Files and late files per collector and file date."""
    hours, landed = defaultdict(Counter), {}
    for file_name, _, landed_at, _ in log.rows:
        landed[file_name] = max(landed_at, landed.get(file_name, landed_at))
    for e in log.events:
        t = event_time(e["event_ts"])
        if t is not None:
            hours[e["file_name"]][t.replace(minute=0, second=0, microsecond=0)] += 1
    per = defaultdict(lambda: [0, 0])
    for name, at in landed.items():
        parts = name.split("/")
        per[parts[2], dt.date.fromisoformat(parts[1])][0] += 1
        if hours[name]:
            hour = max(hours[name], key=lambda h: (hours[name][h], h))
            per[parts[2], dt.date.fromisoformat(parts[1])][1] += at.replace(tzinfo=None) > hour + dt.timedelta(hours=25)
    return [(*k, *v) for k, v in per.items()]


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None
