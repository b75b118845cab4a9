"""Benchmark search: exact, re-parameterised and innocent texts."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from tessera.llm.common import window_hashes, words_of
from tessera.llm.decontamination import NAME, NUMBER, UNIT, drop_leaking_documents, find_leaks, template_words

# made up for the test: a question, and the same question with other values
ASKED = "A train leaves the station of Oxford and travels 120 km in 2 hours while Anna waits at home. How far would the train of Anna travel in 5 hours if it kept the same speed as in the first 2 hours of its trip?"
CHANGED = "A train leaves the station of Derby and travels 90 km in 3 hours while Peter waits at home. How far would the train of Peter travel in 7 hours if it kept the same speed as in the first 3 hours of its trip?"
MIXED_UP = "A train leaves the station of Derby and travels 90 km in 3 hours while Peter waits at home. How far would the train of Simon travel in 7 hours if it kept the same speed as in the first 4 hours of its trip?"


def filler(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("lorem ipsum dolor sit amet consectetur adipiscing elit sed do".split()) for _ in range(n))


def test_templates_align_with_words(spark):
    texts = ["Then Ann paid 12.5 km, *** to Bob. And 7 dogs", "", "  a\tb \n", "x-y 'Quoted' 3kg $5,000.00 ###", "Ünder Über über!"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(template_words(F.col("text")).alias("t"), words_of(F.col("text")).alias("w")).collect()
    assert all(len(r.t) == len(r.w) for r in rows)
    assert rows[0].t == ["then", NAME, "paid", NUMBER, UNIT, "***", "to", NAME, "and", NUMBER, "dogs"]


def test_window_hashes_agree_with_windows(spark):
    words = list("abcabcabcd")
    for n in (1, 2, 3, 5, 8, 11):
        found = spark.createDataFrame([(words,)], "w array<string>").select(window_hashes(F.col("w"), n).alias("h")).first().h
        windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        assert len(found) == len(windows)
        assert len(set(found)) == len(set(windows)) == len(set(zip(found, windows)))


def test_leaks_are_found_also_with_other_values(spark, documents):
    rng = random.Random(1)
    benchmark = spark.createDataFrame([(1, ASKED), (1, ASKED), (2, "too short"), (3, None), (4, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    docs = documents([
        (10, f"{filler(rng, 40)} {ASKED} {filler(rng, 40)}"), (11, f"{filler(rng, 9)} {CHANGED}"), (12, f"{filler(rng, 9)} {MIXED_UP}"), (13, filler(rng, 400)),
        (14, None), (15, ""), (16, "5 6 7 8 9 10 11 12 13 14 15 16 17"), (17, "A train leaves the station of Oxford and travels on."),
    ])
    rows = find_leaks(spark, docs, benchmark, min_consistency=0.95).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(10, 1), (11, 1)}
    assert find_leaks(spark, documents([]), benchmark).count() == find_leaks(spark, docs, benchmark.limit(0)).count() == 0


def test_copies_are_found_beside_variants_and_in_patterns(spark, documents):
    # made up for the test: an item that repeats a pattern, and two items of one template
    pattern = "In 2010 the rate of the bank was 5 percent. In 2011 the rate of the bank was 6 percent. In 2012 the rate of the bank was 9 percent."
    benchmark = spark.createDataFrame([(1, ASKED), (2, CHANGED), (3, pattern)], "item_id long, text string")
    third = ASKED.replace("120", "70").replace("2 hours", "4 hours").replace("5 hours", "8 hours").replace("Anna", "Mary")
    docs = documents([(10, f"{ASKED} {third}"), (11, f"{third} {CHANGED} {ASKED}"), (12, pattern), (13, f"{MIXED_UP} {MIXED_UP}")])
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark, docs, benchmark, min_consistency=0.95).collect()}
    assert {(10, 1), (11, 1), (11, 2), (12, 3)} <= found
    assert not {(13, 1), (12, 1), (10, 3)} & found


def test_short_items_and_sums_are_found_word_for_word(spark, documents):
    # made up for the test
    items = [(1, "What is the capital of France?"), (2, "12 + 30 = 42 and 7 + 8 = 15 and 9 + 9 = 18"), (3, "The Old Man And The Sea By Ernest Hemingway Won Many Prizes"), (4, ASKED), (5, " ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents([(10 * i, f"Some words before. {text} Some words after.") for i, text in items] + [(11, "what is the capital of Spain?"), (21, "12 - 30 = 42 and 7 - 8 = 15 and 9 - 9 = 18"), (99, None)])
    assert {(r.doc_id, r.item_id) for r in find_leaks(spark, docs, benchmark).collect()} == {(10, 1), (20, 2), (30, 3), (40, 4)}


def test_very_short_items_count_only_as_whole_sentences_or_lines(spark, documents):
    # made up for the test
    benchmark = spark.createDataFrame([(1, "Discuss."), (2, "Why is that?"), (3, "Name two rivers of Spain.")], "item_id long, text string")
    docs = documents([
        (1, "They meet to discuss the plan and why is that so hard."), (2, "Read the text. Discuss. Then go on."), (3, "a heading\ndiscuss\nmore text"),
        (4, "It rained. Why is that? Nobody knew."), (5, "First name two rivers of Spain and then go home."),
    ])
    assert {(r.doc_id, r.item_id) for r in find_leaks(spark, docs, benchmark).collect()} == {(2, 1), (3, 1), (4, 2), (5, 3)}


def test_long_documents_take_time_in_proportion(spark, documents):
    rng = random.Random(2)
    long = filler(rng, 10_000) + " In 1999 " + ASKED + " " + filler(rng, 10_000)
    benchmark = spark.createDataFrame([(1, ASKED)], "item_id long, text string")
    began = time.monotonic()
    assert [r.doc_id for r in find_leaks(spark, documents([(1, long)]), benchmark).collect()] == [1]
    assert time.monotonic() - began < 60  # a search that reads the text anew for every window takes hours


def test_windows_agree_with_a_plain_search(spark, documents):
    """Documents with or without a copy, against a search for the item's words in a row."""
    rng = random.Random(8)
    plain = lambda n: [rng.choice("red green blue old new small big round flat soft".split()) for _ in range(n)]
    items = {i: plain(rng.randint(5, 30)) for i in range(20)}
    docs = {}
    for i in range(60):
        words = plain(40)
        if i % 2:
            words[10:10] = items[i % 20]
        docs[i] = words
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark, documents([(i, " ".join(w)) for i, w in docs.items()]), spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"), min_share=1.0).collect()}
    windows = lambda words, n: {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}
    expected = {(d, i) for d, words in docs.items() for i, item in items.items() if windows(item, min(8, len(item))) <= windows(words, min(8, len(item)))}
    assert found == expected
    assert len(expected) >= 30


def test_leaking_documents_are_dropped(spark, documents, tmp_path):
    spark.createDataFrame([(1, ASKED)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(1, ASKED), (1, "a clean text with the same id"), (2, "clean"), (None, ASKED), (None, None)])
    kept = drop_leaking_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "a clean text with the same id", "clean"]
