"""Judge web captures by the URL lists that were in force when they were fetched.

A list is a log of dated entries.  An entry sets what holds for a pattern from
its date on: ``block``, ``allow`` or ``none``.  The log becomes validity
intervals, each ending where the pattern's next entry begins.  An as-of join
then finds, for every capture, the entries active at its fetch time.  A pattern
is a domain, which covers its subdomains, or a host with the first parts of a
path; the most specific active pattern decides.

Captures and intervals meet on pattern and month, so neither an entry that
changes often nor a host that is captured often multiplies rows.  Domains and
paths of a depth that the list never uses, such as a bare ``com``, are left out
first, so that no key gathers the captures of half the web.

Defined results: captures without a URL or time match nothing and are allowed;
of entries for one pattern at one time ``block`` outranks ``allow``, which
outranks ``none``; entries without pattern, date or action are ignored;
repeated captures are judged alike; an empty list allows everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host, the domains above it, and its host with each leading path."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]+/([^?#]*)", 1)
    labels, parts = F.split(host, r"\."), F.array_remove(F.split(path, "/"), "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``action``, ``valid_from`` and ``valid_until`` (null: still valid) from a log of dated entries."""
    rank = F.when(F.col("action") == "block", 3).when(F.col("action") == "allow", 2).when(F.col("action") == "none", 1)
    # at one moment a pattern has one action
    dated = entries.where(F.col("pattern").isNotNull() & F.col("valid_from").isNotNull() & rank.isNotNull()).groupBy("pattern", "valid_from").agg(F.max_by("action", rank).alias("action"))
    following = F.lead("valid_from").over(W.partitionBy("pattern").orderBy("valid_from"))
    return dated.withColumn("valid_until", following).where("action != 'none'")


def depth(pattern: Column) -> Column:
    """The number of labels and of path parts of a pattern, as text."""
    return F.concat_ws("/", F.size(F.split(F.substring_index(pattern, "/", 1), r"\.")), F.size(F.split(pattern, "/")))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture (``page_id``, ``url``, ``fetched_at``) with its ``verdict`` and the ``pattern`` and date behind it."""
    month = lambda t: F.year(t) * 12 + F.month(t)
    keys = ["page_id", "url", "fetched_at"]
    months = captures.agg(F.min(month("fetched_at")).alias("first_month"), F.max(month("fetched_at")).alias("last_month"))
    active = validity_intervals(entries).crossJoin(F.broadcast(months))  # one row
    begin = F.greatest(month("valid_from"), "first_month")
    end = F.least(F.coalesce(month("valid_until"), "last_month"), "last_month")
    active = active.where(begin <= end).withColumn("month", F.explode(F.sequence(begin, end))).drop("first_month", "last_month")

    # a list has few depths, however many patterns
    used = [r.depth for r in entries.select(depth(F.col("pattern")).alias("depth")).distinct().collect()]
    asked = captures.select(*keys).distinct().withColumns({"month": month("fetched_at"), "pattern": F.explode(F.filter(url_patterns(F.col("url")), lambda p: depth(p).isin(used)))})
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    hits = asked.join(active, ["pattern", "month"]).where(valid)
    deciding = hits.groupBy(*keys).agg(F.max(F.struct(F.length("pattern").alias("n"), "pattern", "action", "valid_from")).alias("hit"))
    deciding = deciding.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [captures[k].eqNullSafe(deciding[f"_{k}"]) for k in keys]
    return captures.join(deciding, same, "left").select(*(captures[k] for k in keys), F.coalesce("hit.action", F.lit("allow")).alias("verdict"), "hit.pattern", "hit.valid_from")
