"""Strict date and timestamp reading for text columns.

Only the exact layouts listed here are accepted, and impossible calendar
values (30 February) give NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# Event time as devices write it: yyyy-MM-ddTHH:mm:ss.SSS
EVENT_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def enrol_day(c: Column | str) -> Column:
    """Calendar date from text that is exactly ``yyyy-MM-dd`` or ``dd/MM/yyyy``, else NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(DMY_DAY), F.try_to_date(c, "dd/MM/yyyy"))
    )


def event_time(c: Column | str) -> Column:
    """Timestamp without zone from ``yyyy-MM-ddTHH:mm:ss.SSS`` text; NULL if malformed or invalid."""
    c = _col(c)
    # the layout is matched once and the text read once, as logs have very many event times
    return F.when(c.rlike(EVENT_TS), F.substring(c, 1, 23).try_cast("timestamp_ntz"))


def event_millis(c: Column | str) -> Column:
    """Event time as milliseconds since 1970, read without a zone, so that differences are exact; NULL if unreadable."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TS), F.unix_millis(F.concat(F.substring(c, 1, 23), F.lit("Z")).try_cast("timestamp")))


def from_millis(ms: Column | str) -> Column:
    """The timestamp behind :func:`event_millis`, typed last so that no zone shifts it before."""
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (_col(ms).cast("decimal(18,0)") / 1000).cast("decimal(18,6)"))
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since).cast("timestamp")
