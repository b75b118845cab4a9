"""URL lists as of the fetch time, and archives that give back what went in."""

from __future__ import annotations

import hashlib
import random
from base64 import b32encode
from datetime import UTC, datetime

from pyspark.sql import functions as F

from tessera.llm import web_archive as wa
from tessera.llm.url_lists import judge_captures, url_patterns

URLS = [None, "", "no url", "http://a.b.example.com/x/y/z?q=1#f", "https://user@B.example.com:8080", "http://example.com/x", "http://other.org/x//y/", "http://[broken"]


def test_patterns_of_a_url(spark):
    rows = spark.createDataFrame([(u,) for u in URLS], "url string").select(url_patterns(F.col("url")).alias("p")).collect()
    assert rows[3].p == ["a.b.example.com", "b.example.com", "example.com", "com", "a.b.example.com/x", "a.b.example.com/x/y", "a.b.example.com/x/y/z"]
    assert rows[4].p == ["b.example.com", "example.com", "com"]
    assert [r.p for r in rows[:3]] == [None] * 3


def test_verdicts_as_of_the_fetch_time(spark):
    rng = random.Random(6)
    patterns = ["example.com", "b.example.com", "a.b.example.com/x", "example.com/x", "org", "other.org/x/y", "unseen.net"]
    log = sorted({(rng.choice(patterns), datetime(2024, rng.randint(1, 12), rng.randint(1, 28))): rng.choice(("block", "allow", "none")) for _ in range(80)}.items(), key=lambda x: x[0][1])
    captures = [(i, rng.choice(URLS), datetime(2024, rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23))) for i in range(200)] + [(900, URLS[3], None), (None, URLS[3], datetime(2025, 6, 1))]
    entries = spark.createDataFrame([(p, a, t) for (p, t), a in log] + [(None, "block", datetime(2024, 1, 1)), ("com", None, datetime(2024, 1, 1)), ("com", "block", None)], "pattern string, action string, valid_from timestamp")
    frame = spark.createDataFrame(captures + captures[:2], "page_id long, url string, fetched_at timestamp")
    covering = {u: set(r.p or ()) for u, r in zip(URLS, spark.createDataFrame([(u,) for u in URLS], "url string").select(url_patterns(F.col("url")).alias("p")).collect())}

    def verdict(url, at) -> str:
        active = {p: a for (p, t), a in log if p in covering[url] and at is not None and t <= at}
        active = {p: a for p, a in active.items() if a != "none"}
        return active[max(active, key=lambda p: (len(p), p))] if active else "allow"

    rows = judge_captures(frame, entries).collect()
    assert len(rows) == len(captures) + 2
    assert {(r.page_id, r.verdict) for r in rows} == {(i, verdict(u, t)) for i, u, t in captures}
    assert judge_captures(frame.limit(0), entries).count() == 0
    assert {r.verdict for r in judge_captures(frame, entries.limit(0)).collect()} == {"allow"}


def test_archives_give_back_every_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wa, "RANGE", 7)
    odd = [None, "", "plain", "é\r\n\r\nWARC/1.0\r\n\r\n", "x" * 300_000, "\0\x01 binary", "plain", "plain", ""]
    rows = [(i, URLS[i % len(URLS)], odd[i % len(odd)]) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    index = wa.archive_pages(spark, pages, str(tmp_path / "archive"), date="2025-01-01T00:00:00Z", archive_bytes=500)
    found = wa.read_archives(index, str(tmp_path / "archive")).collect()
    last = {html or "": i for i, _, html in rows}
    want = {}
    for i, _, html in rows:
        payload = (html or "").encode()
        first = last[html or ""]
        want[i] = (len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if first == i else ("revisit", first)))
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want
    entries = sorted(index.collect(), key=lambda r: (r.range, r.position))
    keys = [(r.url_key, r.captured_at, r.page_id) for r in entries]
    assert keys == sorted(keys) and len({r.range for r in entries}) > 3 and len({r.archive for r in entries}) > 5


def test_captures_of_a_url_are_ordered_by_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wa, "RANGE", 3)
    times = [datetime(2024, 1 + i % 12, 1 + i, 5, tzinfo=UTC) for i in range(20)]
    rows = [(i, "http://a.org/" if i % 4 else "http://b.org/", f"page {i}", times[i] if i else None) for i in random.Random(3).sample(range(20), 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, seen timestamp").repartition(4)
    index = wa.archive_pages(spark, pages, str(tmp_path / "archive"), date="2023-01-01T00:00:00Z", time="seen", archive_bytes=300)
    found = [(r.url_key, r.captured_at, r.page_id) for r in sorted(index.collect(), key=lambda r: (r.range, r.position))]
    shown = lambda i: times[i].strftime("%Y-%m-%dT%H:%M:%SZ") if i else "2023-01-01T00:00:00Z"
    assert found == sorted((wa.url_key(url), shown(i), i) for i, url, _, _ in rows)


def test_folders_of_object_stores_are_understood(monkeypatch):
    monkeypatch.setattr(wa, "FileSystem", type("Uris", (), {"from_uri": staticmethod(lambda uri: uri)}))
    assert [wa.at_path(f) for f in ("s3a://bucket/x", "file:/tmp/x", "hdfs://host/x")] == ["s3://bucket/x", "file:///tmp/x", "hdfs://host/x"]


def test_empty_and_repeated_pages(spark, tmp_path):
    shape = "page_id long, url string, html string"
    index = wa.archive_pages(spark, spark.createDataFrame([], shape), str(tmp_path / "a"))
    assert wa.read_archives(index, str(tmp_path / "a")).count() == 0
    twice = spark.createDataFrame([(1, "http://a.org/", "x"), (1, "http://a.org/", "x"), (None, None, "x")], shape)
    found = wa.read_archives(wa.archive_pages(spark, twice, str(tmp_path / "b")), str(tmp_path / "b")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found) == [(0, "revisit", 1), (1, "response", None), (1, "response", None)]


def test_loser_tree_merges_any_runs():
    rng = random.Random(8)
    for k in range(12):
        runs = [sorted(((rng.choice("abc"), "t", rng.choice((None, 1, 2, 3))) for _ in range(rng.randint(0, 9))), key=wa.sorting) for _ in range(k)]
        merged = list(wa.loser_tree_merge(runs))
        assert merged == sorted((e for r in runs for e in r), key=wa.sorting)


def test_url_keys_sort_sites_together():
    assert wa.url_key("https://www.Example.com:443/a?b=2&a=1#x") == "com,example)/a?a=1&b=2"
    assert wa.url_key(None) == "" and wa.url_key("http://[broken") == "http://[broken"
