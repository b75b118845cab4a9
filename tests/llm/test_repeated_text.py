"""Removal of repeated passages against a plain search of all strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import repeated_text as rt


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int, str]]:
    texts = {i: (t or "").encode() for i, t in rows}
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(texts[i][k : k + 50], i)
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out[i] = len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()
    return out


def odd_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (9, 12, 30, 200)]
    texts = [prose(rng.randint(0, 60)) + rng.choice(shared)[rng.randrange(20) :] + prose(rng.randint(0, 60)) for _ in range(60)]
    exact = "x" + "0123456789" * 5  # the last 50 bytes stand alone in one text and inside others
    texts += [exact[1:], "y" + exact[1:] + "z", exact[1:-1], "é" * 40, "è" + "é" * 40, "a" * 300, "a" * 49, "a" * 50, None, "", texts[0], texts[0], "ab" * 400]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize(("ranges", "piece", "sample"), [(8 << 20, 2 << 20, None), (300, 700, None), (100, 700, (60, 60))])
def test_every_byte_against_a_plain_search(spark, documents, monkeypatch, ranges, piece, sample):
    if sample:
        monkeypatch.setattr(rt, "SAMPLE", sample)  # fewer leads than ranges: ranges are parted again
    monkeypatch.setattr(rt, "RANGE_BYTES", ranges)  # many ranges make some leads fill a range alone
    monkeypatch.setattr(rt, "PIECE", piece)
    if piece < 1000:
        monkeypatch.setattr(rt, "STRINGS", 40)
    rows = odd_rows()
    found = rt.cut_repeats(spark, documents(rows)).withColumn("sha", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.sha) for r in found} == expected(rows)


def test_a_copy_after_an_empty_first_text_is_removed_whole(spark, documents):
    passage = "".join(random.Random(3).choice("abcdefgh") for _ in range(200))
    rows = [(5, None), (2, passage), (1, passage + "!")]
    found = rt.cut_repeats(spark, documents(rows).coalesce(1)).withColumn("sha", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.sha) for r in found} == expected(rows)


def test_rows_with_equal_ids_are_kept_apart(spark, documents):
    long = "some words that go on for much longer than fifty bytes, to be sure"
    found = rt.cut_repeats(spark, documents([(1, long), (2, "short"), (2, long), (None, long)])).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [(0, len(long), len(long)), (1, len(long), 0), (2, 5, 0), (2, len(long), len(long))]


def test_documents_keep_their_columns_and_whole_characters(spark, documents):
    passage = "é" * 30
    out = rt.without_repeated_passages(spark, documents([(1, passage), (2, passage), (3, "ab" + passage + "cd")]), "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in out} == {1: (passage, 30), 3: ("abcd", 4)}
    assert rt.without_repeated_passages(spark, documents([]), "").count() == 0


def test_multikey_order_sorts_suffixes_and_marks_equal_strings():
    rng = random.Random(4)
    data = np.frombuffer("".join(rng.choice("ab") * rng.randint(1, 30) for _ in range(60)).encode() * 3, np.uint8)
    at = np.array([rng.randrange(len(data) - 80) for _ in range(500)])
    lead, size = np.array([rng.choice((0, 3, 34)) for _ in at]), np.array([rng.choice((50, 57)) for _ in at])
    order, same = rt.multikey_order(data, at, lead, size)
    text = [data[a : a + n].tobytes() for a, n in zip(at, size)]
    key = [(lead[i], size[i], text[i][lead[i] :], text[i][: lead[i]]) for i in order]
    assert key == sorted(key)
    assert same.tolist() == [False, *(a == b for a, b in zip(key, key[1:]))]
    assert 0 < same.sum() < 499


def test_joined_spans_unite_touching_spans():
    doc, start, end = np.array([2, 1, 1, 1]), np.array([0, 5, 0, 20]), np.array([4, 9, 5, 30])
    rows, first, last = rt.joined_spans(doc, start, end)
    assert list(zip(doc[rows], first, last)) == [(1, 0, 9), (1, 20, 30), (2, 0, 4)]
