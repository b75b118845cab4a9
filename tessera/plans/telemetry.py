"""Set-top-box reports.

Each report takes the accepted events (see
:func:`tessera.sources.stb_log.accepted_events`) and returns a DataFrame.
A report first keeps its event codes and applies its raw-text test on the
payload, both cheap column filters; only the surviving rows have their XML
checked and shredded.  Events whose payload is not well-formed XML are
skipped by every report that reads attribute values; reports that only
test the raw text (bad blocks, record-once) count them as they are.

An attribute value is the value of the last nv element whose name or
value contains the key (see :func:`tessera.functions.xml.attribute`).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.catalog import run_dir, table
from tessera.functions.dates import ISO_DAY, event_time
from tessera.functions.numbers import pct
from tessera.functions.xml import attribute, attribute_double, attribute_int
from tessera.operators.ranking import top_k, top_n_per_group
from tessera.schemas import BUTTON, DIAGNOSTIC, OFFER_CODES, POWER, RECORDING_CODES, RECORDING_RANGE, VIEWING
from tessera.sources.sinks import materialize
from tessera.sources.stb_log import accepted_events, payload_attributes, split_lines, well_formed, with_payload, with_payload_ok

# Raw-text tests on the payload, applied to the text as it is.
EMPTY_PRICE = 'n="Price" v=""'
ONCE_TEXT = '"Frequency" v="Once"'


def _code(*codes: int) -> Column:
    return F.col("event_code").isin(list(codes))


def _has(text: str) -> Column:
    return F.col("payload").contains(text)


def _duration(attrs: str = "attrs") -> Column:
    return attribute_int(attrs, "Duration").cast("bigint")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _line_test(codes: tuple[int, ...], *texts: str) -> Column:
    """What the raw line of such an event must contain: the digits of one of the codes and every text."""
    return reduce(and_, (F.col("line").contains(t) for t in texts), _any(F.col("line").contains(str(c)) for c in codes))


def _event_test(codes: tuple[int, ...], *texts: str) -> Column:
    """Events of ``codes`` whose raw payload contains every one of ``texts``."""
    return reduce(and_, (_has(t) for t in texts), _code(*codes))


def _select(events: DataFrame, codes: tuple[int, ...], *texts: str) -> DataFrame:
    """Events of ``codes`` whose raw payload contains every one of ``texts``.

    When the raw line is at hand, it is tested first.  That test sits below
    the line split in the plan, so most lines are dropped before they are
    split at all.
    """
    if "line" in events.columns:
        events = events.where(_line_test(codes, *texts))
    return events.where(_event_test(codes, *texts))


# --- row sets shared by several reports ---------------------------------------


def viewing(events: DataFrame) -> DataFrame:
    """Viewing events with a duration: device_id, event_ts, duration, channel and attrs."""
    rows = with_payload(_select(events, (VIEWING,), "Duration"))
    return rows.select(
        "device_id",
        "event_ts",
        "attrs",
        _duration().alias("duration"),
        attribute_int("attrs", "ChannelNumber").alias("channel"),
    )


def viewing_lines(events: DataFrame) -> DataFrame:
    """Viewing events with their line, so that copies can be told: line, event_day, channel, device_id, duration."""
    rows = with_payload(_select(events, (VIEWING,), "Duration"))
    return rows.select(
        "line", F.to_date(event_time("event_ts")).alias("event_day"), attribute_int("attrs", "ChannelNumber").alias("channel"), "device_id", _duration().alias("duration")
    )


def daily_ratings(views: DataFrame) -> DataFrame:
    """Per event day and channel: views, devices, viewing time and its share of the day's; equal lines count once."""
    rated = views.distinct().groupBy("event_day", "channel").agg(
        F.count(F.lit(1)).alias("n_views"), F.count_distinct("device_id").alias("n_devices"), F.sum("duration").alias("total_duration")
    )
    # a day has one row per channel, so the window stays small
    share = pct(F.col("total_duration"), F.sum("total_duration").over(Window.partitionBy("event_day")))
    return rated.withColumn("share_pct", share)


def live_tv(events: DataFrame) -> DataFrame:
    """Live-TV viewing events with a duration; the payload is not checked here."""
    return _select(events, (VIEWING,), "Duration", "LiveTVMediaChannel")


def power(events: DataFrame) -> DataFrame:
    """Power-change events with their reported state, text unchanged."""
    rows = with_payload(_select(events, (POWER,), "PowerState"))
    return rows.select("*", attribute("attrs", "PowerState").alias("power_state")).drop("attrs")


def priced_offers(events: DataFrame, *keep: str) -> DataFrame:
    """Offer events with a price: offer_id and price, after the event's own columns ``keep``."""
    rows = with_payload(_select(events, OFFER_CODES, "Price").where(~_has(EMPTY_PRICE)))
    return rows.select(
        *keep,
        attribute("attrs", "OfferId").alias("offer_id"),
        attribute_double("attrs", "Price").alias("price"),
    )


def recordings(events: DataFrame) -> DataFrame:
    """Recording events (both codes) with a duration: program_id and duration."""
    rows = with_payload(_select(events, RECORDING_CODES, "Duration"))
    return rows.select(
        "event_code",
        "device_id",
        attribute("attrs", "ProgramId").alias("program_id"),
        _duration().alias("duration"),
    )


def recorded_programs(events: DataFrame) -> DataFrame:
    """Recording events (both codes): device_id, event_ts, program_id, and whether they are scheduled once."""
    return with_payload(_select(events, RECORDING_CODES)).select(
        "device_id",
        "event_ts",
        attribute("attrs", "ProgramId").alias("program_id"),
        (attribute("attrs", "Frequency") == "Once").alias("once"),
    )


def button_presses(events: DataFrame) -> DataFrame:
    """Button events: device_id and button name ('' when none matches)."""
    rows = with_payload(_select(events, (BUTTON,), "ButtonName"))
    return rows.select("device_id", attribute("attrs", "ButtonName").alias("button"))


def once_recordings(events: DataFrame) -> DataFrame:
    """Recording events scheduled once, by the literal raw-text test (payload not parsed)."""
    return _select(events, RECORDING_CODES, ONCE_TEXT)


# --- core reports ---------------------------------------------------------


def longest_views_channel(events: DataFrame, k: int = 5) -> DataFrame:
    """The k longest viewing events with their channel; events are ranked, not channels."""
    return top_k(viewing(events).select("channel", "duration"), "duration", ["channel"], k)


def longest_views_device(events: DataFrame, k: int = 5) -> DataFrame:
    """The k longest viewing events with their device."""
    return top_k(viewing(events).select("device_id", "duration"), "duration", ["device_id"], k)


def live_tv_views(events: DataFrame) -> DataFrame:
    """Every live-TV viewing event, longest first, then by device."""
    rows = with_payload(live_tv(events)).select("device_id", _duration().alias("duration"))
    return rows.orderBy(F.col("duration").desc_nulls_last(), F.col("device_id").asc_nulls_last())


def live_tv_count(events: DataFrame) -> DataFrame:
    """Number of live-TV viewing events."""
    return well_formed(live_tv(events)).agg(F.count(F.lit(1)).alias("n_events"))


def power_events(events: DataFrame) -> DataFrame:
    """One row per power-change event: its state and the constant 1."""
    return power(events).select("power_state", F.lit(1).alias("n_events"))


def power_count(events: DataFrame) -> DataFrame:
    """Number of power-change events."""
    rows = well_formed(_select(events, (POWER,), "PowerState"))
    return rows.agg(F.count(F.lit(1)).alias("n_events"))


def top_priced_offer(events: DataFrame, k: int = 1) -> DataFrame:
    """The k highest-priced offer events."""
    return top_k(priced_offers(events), "price", ["offer_id"], k)


def duration_range(events: DataFrame) -> DataFrame:
    """Shortest and longest duration of recording events of the range code."""
    rows = recordings(_select(events, (RECORDING_RANGE,), "Duration"))
    return rows.agg(F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"))


def bad_block_count(events: DataFrame) -> DataFrame:
    """Diagnostic events whose raw payload mentions bad blocks."""
    return _select(events, (DIAGNOSTIC,), "BadBlocks").agg(F.count(F.lit(1)).alias("n_events"))


def buttons_by_device(events: DataFrame) -> DataFrame:
    """All button names per device, repeats kept, sorted.

    Presses are first counted per (device, button) in every task, so the
    shuffle moves one row per distinct pair; the list of a busy device is
    then rebuilt from its few distinct buttons and their counts.
    """
    counts = button_counts_by_device(events)
    per_device = counts.groupBy("device_id").agg(
        F.sort_array(F.collect_list(F.struct("button", "n_presses"))).alias("_counts")
    )
    expanded = F.flatten(
        F.transform("_counts", lambda c: F.array_repeat(c["button"], c["n_presses"].cast("int")))
    )
    return per_device.select("device_id", expanded.alias("buttons"))


def duration_by_program(events: DataFrame) -> DataFrame:
    """Total recorded duration per program, in 64 bits."""
    return recordings(events).groupBy("program_id").agg(F.sum("duration").alias("total_duration"))


def once_count(events: DataFrame) -> DataFrame:
    """Number of recording events scheduled once, by literal text match."""
    return once_recordings(events).agg(F.count(F.lit(1)).alias("n_events"))


# --- further reports ------------------------------------------------------


def top_devices_watch_time(events: DataFrame, k: int = 5) -> DataFrame:
    """The k devices with the most total viewing time, with their longest single view."""
    sums = viewing(events).groupBy("device_id").agg(
        F.sum("duration").alias("total_duration"), F.max("duration").alias("max_duration")
    )
    return top_k(sums, "total_duration", ["device_id"], k)


def top_channels_watch_time(events: DataFrame, k: int = 5) -> DataFrame:
    """The k channels with the most total viewing time, with their longest single view."""
    sums = viewing(events).groupBy("channel").agg(
        F.sum("duration").alias("total_duration"), F.max("duration").alias("max_duration")
    )
    return top_k(sums, "total_duration", ["channel"], k)


def distinct_devices(events: DataFrame) -> DataFrame:
    """Distinct devices behind the live-TV, power-on, power-off and record-once event sets.

    The events of all sets come from one scan, and their payloads are read in
    one pass; record-once events are known by their raw text, so their
    payload is left out.  Each device is then reduced to four flags (combined
    inside every task), and the flags are counted.
    """
    sets = {"live": ((VIEWING,), "Duration", "LiveTVMediaChannel"), "power": ((POWER,), "PowerState"), "once": (RECORDING_CODES, ONCE_TEXT)}
    if "line" in events.columns:
        events = events.where(_any(_line_test(*s) for s in sets.values()))
    kind = F.coalesce(*(F.when(_event_test(*s), name) for name, s in sets.items()))
    rows = events.select("device_id", kind.alias("kind"), "payload").where(F.col("kind").isNotNull() & F.col("device_id").isNotNull())
    rows = with_payload_ok(rows.withColumn("payload", F.when(F.col("kind") != "once", F.col("payload"))), with_attrs=True)
    state = F.when(F.col("payload_ok") & (F.col("kind") == "power"), F.upper(attribute("attrs", "PowerState")))
    flags = rows.groupBy("device_id").agg(
        F.bool_or(F.col("payload_ok") & (F.col("kind") == "live")).alias("live"),
        F.bool_or(state == "ON").alias("on"),
        F.bool_or(state == "OFF").alias("off"),
        F.bool_or(F.col("kind") == "once").alias("once"),
    )
    return flags.agg(
        F.count_if("live").alias("live_tv_devices"),
        F.count_if("on").alias("power_on_devices"),
        F.count_if("off").alias("power_off_devices"),
        F.count_if("once").alias("once_devices"),
    )


def max_price_by_offer(events: DataFrame) -> DataFrame:
    """Highest price seen for each offer."""
    return priced_offers(events).groupBy("offer_id").agg(F.max("price").alias("max_price"))


def offer_price_stats(events: DataFrame) -> DataFrame:
    """Per offer: priced events, lowest and highest price."""
    return priced_offers(events).groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def button_counts_by_device(events: DataFrame) -> DataFrame:
    """Presses of each button on each device: a long table that stays small for busy devices."""
    return button_presses(events).groupBy("device_id", "button").agg(
        F.count(F.lit(1)).alias("n_presses")
    )


def hourly_viewing(events: DataFrame) -> DataFrame:
    """Views, total duration and distinct devices per hour of event time; unreadable times form the NULL hour."""
    # hours are told apart without a zone and typed last, so a clock change merges none
    hourly = viewing(events).groupBy(_hour_of(event_time("event_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_views"),
        F.sum("duration").alias("total_duration"),
        F.count_distinct("device_id").alias("n_devices"),
    )
    return hourly.withColumn("hour", F.col("hour").cast("timestamp"))


def channel_type_watch_time(events: DataFrame) -> DataFrame:
    """Views and total viewing time per channel type."""
    rows = viewing(events).select(attribute("attrs", "ChannelType").alias("channel_type"), "duration")
    return rows.groupBy("channel_type").agg(
        F.count(F.lit(1)).alias("n_views"), F.sum("duration").alias("total_duration")
    )


def program_recording_summary(events: DataFrame) -> DataFrame:
    """Per recorded program: events, events scheduled once by attribute value, distinct devices."""
    return recorded_programs(events).groupBy("program_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if("once").alias("once_events"),
        F.count_distinct("device_id").alias("n_devices"),
    )


def distinct_devices_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per event code, from HyperLogLog++ sketches of bounded size."""
    return events.groupBy("event_code").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("n_devices_est")
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Per (event code, attribute name): elements, events holding one, and empty values."""
    attrs = payload_attributes(events)
    return attrs.groupBy("event_code", "name").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.count_distinct("file_name", "line_no").alias("n_events"),
        F.count_if(F.col("value").isNull() | (F.col("value") == "")).alias("n_empty"),
    )


def event_code_profile(parsed: DataFrame) -> DataFrame:
    """Per (event code, reject reason) of the parsed records: lines, devices and malformed payloads."""
    return parsed.groupBy("event_code", "reject_reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("device_id").alias("n_devices"),
        F.count_if(F.col("payload_ok") == F.lit(False)).alias("n_bad_payload"),
    )


def device_daily_activity(events: DataFrame) -> DataFrame:
    """Per device and day of event time: events, distinct event codes, first and last event time.

    Events without a readable event time are left out.  The counts are
    combined inside every task, so a device sending a large share of the
    lines still moves one row per task and day.
    """
    ts = event_time("event_ts")
    rows = events.select("device_id", "event_code", ts.alias("ts")).where(F.col("ts").isNotNull())
    return rows.groupBy("device_id", F.to_date("ts").alias("event_day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("event_code").alias("n_event_codes"),
        F.min("ts").cast("timestamp").alias("first_event_ts"),
        F.max("ts").cast("timestamp").alias("last_event_ts"),
    )


def _hour_of(ts: Column) -> Column:
    return F.try_make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def late_events(events: DataFrame) -> DataFrame:
    """Per collector and file date: files, timed events, events timed before their file's hour, and the worst delay.

    A log file holds one hour of events; its hour is taken as the hour of
    its latest event time.  An event is late when its time is before that
    hour; ``max_delay_minutes`` is the largest such gap in whole minutes
    (NULL without late events).  Event times are compared as written, with
    no time zone.

    Events are first counted per (file, event hour), combined inside every
    task, so even a file holding a large share of the lines costs one row
    per task and hour.  A file then has one row per hour it covers, a list
    bounded by how late events can be, from which its late events follow.
    """
    ts = event_time("event_ts")
    timed = events.select("file_name", ts.alias("ts")).where(F.col("ts").isNotNull())
    per_hour = timed.groupBy("file_name", _hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts")
    )
    per_file = per_hour.groupBy("file_name").agg(
        F.max("hour").alias("file_hour"),
        F.collect_list(F.struct("hour", "n", "first_ts")).alias("hours"),
    )
    earlier = F.filter("hours", lambda h: h["hour"] < F.col("file_hour"))
    files = per_file.select(
        F.regexp_extract("file_name", r"/(collector-[0-9]+)/", 1).alias("collector"),
        F.try_to_date(
            F.regexp_extract("file_name", r"^stb/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd"
        ).alias("file_day"),
        F.aggregate("hours", F.lit(0).cast("bigint"), lambda acc, h: acc + h["n"]).alias("n_events"),
        F.aggregate(earlier, F.lit(0).cast("bigint"), lambda acc, h: acc + h["n"]).alias("n_late"),
        F.timestamp_diff(
            "MINUTE", F.array_min(F.transform(earlier, lambda h: h["first_ts"])), F.col("file_hour")
        ).alias("delay"),
    )
    counts = files.groupBy("collector", "file_day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_events").alias("n_events"),
        F.sum("n_late").alias("n_late_events"),
        F.max("delay").alias("max_delay_minutes"),
    )
    return counts.select(
        "collector", "file_day", "n_files", "n_events", "n_late_events",
        pct("n_late_events", "n_events").alias("late_pct"), "max_delay_minutes",
    )


def late_file_landings(lines: DataFrame) -> DataFrame:
    """Per collector and file date: log files, and those that landed over a day after the end of their hour.

    A file's hour is the UTC hour with most of its events, the latest such
    hour on ties; a file without readable event times is not late.
    """
    ts = event_time("event_ts")
    hour = F.try_make_timestamp_ltz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0), F.lit("UTC"))
    # first per file and hour, combined inside every task, so a very large file costs one row per task and hour
    per_hour = split_lines(lines.select("file_name", "landed_at", "line")).groupBy("file_name", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("landed_at")
    )
    files = per_hour.groupBy("file_name").agg(
        F.max(F.when(F.col("hour").isNotNull(), F.struct("n", "hour")))["hour"].alias("hour"), F.max("landed_at").alias("landed_at")
    )
    parts = F.split("file_name", "/")
    day = F.get(parts, F.lit(1))
    return files.groupBy(
        F.get(parts, F.lit(2)).alias("collector"), F.when(day.rlike(ISO_DAY), F.try_to_date(day, "yyyy-MM-dd")).alias("file_date")
    ).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("landed_at") > F.col("hour") + F.expr("INTERVAL 25 HOURS")).alias("n_late_files"),
    )


def also_watched_channels(events: DataFrame, k: int = 10) -> DataFrame:
    """For each channel, the k channels whose audience overlaps most with its own.

    Overlap is the number of devices that watched both over those that
    watched either.  A device gives one row per pair of its channels, so what
    it adds is bounded by the number of channels, however much it watches.
    A channel paired with itself counts its own audience.
    """
    watched = viewing(events).where("channel != 0").groupBy("device_id").agg(F.collect_set("channel").alias("channels"))
    pairs = watched.where("device_id is not null").select(F.explode("channels").alias("channel"), "channels")
    shared = pairs.select("channel", F.explode("channels").alias("other_channel")).groupBy("channel", "other_channel").agg(F.count(F.lit(1)).alias("n_shared"))
    audience = F.when(F.col("channel") == F.col("other_channel"), F.col("n_shared"))
    either = F.sum(audience).over(Window.partitionBy("channel")) + F.sum(audience).over(Window.partitionBy("other_channel")) - F.col("n_shared")
    both = shared.withColumn("overlap", F.col("n_shared") / either).where("channel != other_channel")
    order = [F.desc("overlap"), F.desc("n_shared"), F.asc("other_channel")]
    return top_n_per_group(both, ["channel"], order, k, rank_col="rnk").select(
        "channel", "other_channel", "n_shared", "overlap", F.col("rnk").cast("int").alias("rnk")
    )


# --- jobs over stored tables -----------------------------------------------------


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The device log as collected: file_name, line_no, landed_at, line."""
    return table(spark, root, "stb_log_lines")


def stb_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted events of the stored log."""
    return accepted_events(log_lines(spark, root))


def longest_views_channel_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`longest_views_channel` on the tables stored under ``root``."""
    return longest_views_channel(stb_events(spark, root))


def longest_views_device_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`longest_views_device` on the tables stored under ``root``."""
    return longest_views_device(stb_events(spark, root))


def live_tv_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`live_tv_views` on the tables stored under ``root``."""
    return live_tv_views(stb_events(spark, root))


def live_tv_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`live_tv_count` on the tables stored under ``root``."""
    return live_tv_count(stb_events(spark, root))


def power_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`power_events` on the tables stored under ``root``."""
    return power_events(stb_events(spark, root))


def power_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`power_count` on the tables stored under ``root``."""
    return power_count(stb_events(spark, root))


def top_priced_offer_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_priced_offer` on the tables stored under ``root``."""
    return top_priced_offer(stb_events(spark, root))


def duration_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`duration_range` on the tables stored under ``root``."""
    return duration_range(stb_events(spark, root))


def bad_block_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`bad_block_count` on the tables stored under ``root``."""
    return bad_block_count(stb_events(spark, root))


def buttons_by_device_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`buttons_by_device` on the tables stored under ``root``."""
    return buttons_by_device(stb_events(spark, root))


def duration_by_program_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`duration_by_program` on the tables stored under ``root``."""
    return duration_by_program(stb_events(spark, root))


def once_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`once_count` on the tables stored under ``root``."""
    return once_count(stb_events(spark, root))


def top_devices_watch_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_devices_watch_time` on the tables stored under ``root``."""
    return top_devices_watch_time(stb_events(spark, root))


def top_channels_watch_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_channels_watch_time` on the tables stored under ``root``."""
    return top_channels_watch_time(stb_events(spark, root))


def distinct_devices_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`distinct_devices` on the tables stored under ``root``."""
    return distinct_devices(stb_events(spark, root))


def max_price_by_offer_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`max_price_by_offer` on the tables stored under ``root``."""
    return max_price_by_offer(stb_events(spark, root))


def offer_price_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`offer_price_stats` on the tables stored under ``root``."""
    return offer_price_stats(stb_events(spark, root))


def button_counts_by_device_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`button_counts_by_device` on the tables stored under ``root``."""
    return button_counts_by_device(stb_events(spark, root))


def hourly_viewing_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`hourly_viewing` on the tables stored under ``root``."""
    return hourly_viewing(stb_events(spark, root))


def channel_type_watch_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`channel_type_watch_time` on the tables stored under ``root``."""
    return channel_type_watch_time(stb_events(spark, root))


def program_recording_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`program_recording_summary` on the tables stored under ``root``."""
    return program_recording_summary(stb_events(spark, root))


def distinct_devices_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`distinct_devices_approx` on the tables stored under ``root``."""
    return distinct_devices_approx(stb_events(spark, root))


def payload_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the attribute table of the log stored under ``root`` and return it."""
    return materialize(spark, payload_attributes(stb_events(spark, root)), f"{run_dir(spark, 'stb_payload_attributes')}/attributes")


def payload_key_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`payload_key_profile` on the tables stored under ``root``."""
    return payload_key_profile(stb_events(spark, root))


def device_daily_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`device_daily_activity` on the tables stored under ``root``."""
    return device_daily_activity(stb_events(spark, root))


def late_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`late_events` on the tables stored under ``root``."""
    return late_events(stb_events(spark, root))


def late_file_landings_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`late_file_landings` on the tables stored under ``root``."""
    return late_file_landings(log_lines(spark, root))


def also_watched_channels_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`also_watched_channels` on the tables stored under ``root``."""
    return also_watched_channels(stb_events(spark, root))
