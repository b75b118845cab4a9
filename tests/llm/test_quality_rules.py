"""Quality rules: counts against a plain count, and the outliers they reject."""

from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm.quality_rules import COUNTS, PARTS, RATES, central_estimates, judge_quality, keep_good_documents, text_counts, with_peers

ODD = [None, "", "  \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x x x x x x x", "#1 |$| <b> & %\n#1 |$| <b> & %\n\n\n", "été ñandú \x0bÀ", "a b c d e f g a b c d e f x b c d e f"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    uses = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def test_counts_match_a_plain_count(spark, documents):
    rng = random.Random(3)
    texts = [*ODD, *(" ".join(rng.choice("ab") for _ in range(n)) for n in range(4, 40)), prose(rng, 3000)]
    rows = judge_quality(spark, documents(texts)).collect()
    assert {r.doc_id: tuple(r[c] for c in COUNTS) for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_distinct_words_and_stutter_are_counted(spark, documents):
    rows = text_counts(documents([None, " \n", "a", "a a b a a a", "A a"]).select("doc_id", "text")).collect()
    assert {r.doc_id: (r.n_distinct, r.n_stutter) for r in rows} == {0: (0, 0), 1: (0, 0), 2: (1, 0), 3: (2, 3), 4: (2, 0)}


def test_outliers_go_and_prose_stays(spark, documents):
    rng = random.Random(5)
    good = [(i, prose(rng, rng.randint(12, 400)), "en", rng.choice(("a", "a", "b", None)), 0) for i in range(400)]
    # made up for the test: prose spoiled by symbols and by capitals
    bad = [(1000 + i, " ".join(w + "###" for w in prose(rng, 80).split()), "en", "a", 0) for i in range(20)]
    bad += [(2000 + i, prose(rng, 80).upper(), "en", None, 0) for i in range(20)]
    docs = documents(good + bad + good[:3])
    kept = {r.doc_id for r in keep_good_documents(spark, docs, "").collect()}
    assert kept == {r[0] for r in good}
    assert keep_good_documents(spark, docs, "").count() == len(good) + 3


def test_stutter_and_repeated_short_lines_are_outliers(spark, documents):
    rng = random.Random(8)
    good = [(i, prose(rng, rng.randint(12, 400)), "en", "a", 0) for i in range(300)]
    # made up for the test: every word said twice, and many equal lines too short for a window of five words
    bad = [(1000 + i, " ".join(w for w in prose(rng, 20).split() for _ in "ab"), "en", "a", 0) for i in range(10)]
    bad += [(2000 + i, "\n".join(x for w in prose(rng, 40).split() for x in (w, "Read more")), "en", "a", 0) for i in range(10)]
    rows = {r.doc_id: r for r in judge_quality(spark, documents(good + bad)).collect()}
    assert not any(rows[b[0]].base_failed for b in bad)
    assert {i for i, r in rows.items() if r.kept} == {r[0] for r in good}


def test_the_start_with_the_smallest_determinant_wins(spark):
    """Two clusters: most rows lie close together, and one start lies among the others."""
    rng = random.Random(9)
    near = [("all", i % PARTS, *(0.5 + rng.gauss(0, 0.03) for _ in RATES)) for i in range(600)]
    far = [("all", i % PARTS, *(3 + rng.gauss(0, 0.5) for _ in RATES)) for i in range(200)]
    rows = spark.createDataFrame(near + far, f"peers string, part int, {', '.join(f'{a} double' for a in RATES)}")
    centre = central_estimates(spark, rows, 0.7, 4, 3).collect()
    assert len(centre) == 1
    assert all(abs(centre[0][f"m_{a}"] - 0.5) < 0.02 for a in RATES)


def test_copies_of_one_source_are_dealt_into_many_parts(spark):
    rows = spark.range(6400).selectExpr("xxhash64(id) AS row_key", "'en' AS lang", "'a' AS source")
    parts = with_peers(rows, 200).groupBy("peers", "part").count().collect()
    assert {r.peers for r in parts} == {'pair {"lang":"en","source":"a"}'}
    assert sum(r["count"] for r in parts) == 6400
    assert max(r["count"] for r in parts) < 200


def test_empty_table(spark, documents):
    assert judge_quality(spark, documents([])).count() == 0
