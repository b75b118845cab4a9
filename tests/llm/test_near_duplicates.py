"""The near-duplicate join against all pairs compared one by one."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tessera.llm import near_duplicates as nd


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(texts: dict[int, str | None]) -> tuple[dict[int, int], dict[int, int]]:
    """Links to other sets of shingles, and the smallest id connected, for every id."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    classes = {s: min(i for i in sets if sets[i] == s) for s in sets.values() if s}
    links, root = dict.fromkeys(classes.values(), 0), {i: i for i in texts}

    def top(i: int) -> int:
        return i if root[i] == i else top(root[i])

    for (a, i), (b, j) in combinations(classes.items(), 2):
        if len(a & b) >= 0.8 * len(a | b):
            links[i], links[j] = links[i] + 1, links[j] + 1
            low, high = sorted((top(i), top(j)))
            root[high] = low
    own = {i: classes.get(s, i) for i, s in sets.items()}
    return {i: links.get(own[i], 0) if sets[i] else 0 for i in texts}, {i: top(own[i]) for i in texts}


def edited(rng: random.Random, words: list[str], n: int) -> str:
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("bucket", [2000, 12])
def test_links_and_groups(spark, documents, monkeypatch, bucket):
    monkeypatch.setattr(nd, "BUCKET", bucket)  # small buckets are split, and crowded ones compared block by block
    rng = random.Random(7)
    base = [f"w{i}" for i in range(200)]
    texts = [edited(rng, base, rng.randint(0, 6)) for _ in range(60)]
    texts += [" ".join(f"v{rng.randrange(5000)}" for _ in range(60)) for _ in range(40)]
    texts += [texts[0]] * 5 + [None, "", " \n", "two words", "two words", "other words", "a b c d e"]
    rows = nd.near_duplicates(spark, documents(texts)).collect()
    links, groups = expected(dict(enumerate(texts)))
    assert {r.doc_id: r.n_links for r in rows} == links
    assert {r.doc_id: r.group_id for r in rows} == groups


def test_one_document_of_each_group_stays(spark, documents):
    rows = [(3, "a b c d e f g"), (1, "a b c d e f g"), (2, "h i j k l m"), (2, "h i j k l m"), (5, None), (None, "n o p q r s")]
    kept = nd.keep_one_of_each_group(spark, documents(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text) == [(0, "n o p q r s"), (1, "a b c d e f g"), (2, "h i j k l m")]
    assert nd.near_duplicates(spark, documents([])).count() == 0
