"""Raking to target shares, and samples that follow them."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest

from tessera.llm import mixing
from tessera.llm.mixing import DIMENSIONS, mix_documents, sample_mix


def corpus(n: int) -> list[tuple]:
    rng = random.Random(2)
    word = {"en": "the and of to".split(), "de": "der und von zu".split()}
    rows = []
    for i in range(n):
        lang = rng.choice(("en", "en", "en", "de"))
        rows.append((i, " ".join(rng.choice(word[lang]) + rng.choice("abc") for _ in range(rng.randint(1, 60))), lang, rng.choice(("a", "a", "a", "b", None)), 0))
    return rows


def test_weighted_tokens_have_the_target_shares(spark, documents):
    rows = mix_documents(spark, documents(corpus(400) + [(900, None), (901, " ")]), smoothing=0.5, topics=2).toPandas()
    for d in DIMENSIONS:
        tokens = rows.groupby(d).n_tokens.sum()
        tokens = tokens[tokens > 0]
        target = tokens**0.5 / (tokens**0.5).sum()
        weighted = (rows.n_tokens * rows.weight).groupby(rows[d]).sum() / (rows.n_tokens * rows.weight).sum()
        assert weighted[tokens.index].to_dict() == pytest.approx(target.to_dict(), abs=0.005)
    assert (rows.n_tokens * rows.probability).sum() == pytest.approx(rows.n_tokens.sum() / 2)
    assert not rows[rows.n_tokens == 0].sampled.any()
    assert rows.sampled.sum() == pytest.approx(rows[rows.n_tokens > 0].probability.sum(), rel=0.25)


def test_given_targets_hold(spark, documents):
    # the two topics are the two languages' vocabularies, so both need the same targets
    langs = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, lang_share double")
    topics = spark.createDataFrame([("0", 0.5), ("1", 0.5)], "topic string, topic_share double")
    rows = mix_documents(spark, documents(corpus(300)), targets={"lang": langs, "topic": topics}, topics=2, smoothing=1.0).toPandas()
    weighted = (rows.n_tokens * rows.weight).groupby(rows.lang).sum()
    assert weighted["en"] == pytest.approx(weighted["de"], rel=0.02)


def test_targets_that_cannot_be_met_are_reported(spark, documents):
    docs = documents([(i, "a b c", "en" if i % 4 else "de", "web" if i % 4 else "book", 0) for i in range(40)])
    langs = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, lang_share double")
    sources = spark.createDataFrame([("web", 0.9), ("book", 0.1)], "source string, source_share double")
    with pytest.warns(UserWarning, match="missed by up to"):
        mix_documents(spark, docs, targets={"lang": langs, "source": sources}, rounds=3)


def test_samples_have_the_target_shares_of_a_rare_language(spark, documents):
    rng = random.Random(5)
    text = lambda: " ".join(rng.choice("abcdefgh") for _ in range(40))
    docs = documents([(i, text(), "de" if i % 10 == 0 else "en", "a", 0) for i in range(2000)])
    langs = spark.createDataFrame([("en", 0.4), ("de", 0.6)], "lang string, lang_share double")
    rows = mix_documents(spark, docs, targets={"lang": langs}, topics=2).toPandas()
    for times in (rows.probability, rows.copies):
        tokens = (rows.n_tokens * times).groupby(rows.lang).sum()
        assert tokens["de"] / tokens.sum() == pytest.approx(0.6, abs=0.03)
        assert tokens.sum() == pytest.approx(rows.n_tokens.sum() / 2, rel=0.05)


def test_documents_are_repeated_as_often_as_drawn(spark, documents):
    rng = random.Random(6)
    docs = documents([(i, " ".join(rng.choice("abcdefgh") for _ in range(9)), "en", "small" if i == 0 else "big", 0) for i in range(300)])
    drawn = {r.doc_id: r.copies for r in mix_documents(spark, docs, smoothing=0.2, topics=2).collect()}
    assert drawn[0] > 1
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "mix_documents", partial(mix_documents, smoothing=0.2, topics=2))
        taken = Counter(r.doc_id for r in sample_mix(spark, docs, "").collect())
    assert taken == Counter({i: n for i, n in drawn.items() if n})


def test_odd_tables(spark, documents):
    assert sample_mix(spark, documents([]), "").count() == 0
    assert sample_mix(spark, documents([None, ""]), "").count() == 0
    same = documents([(1, "a b c")] * 3)
    assert sample_mix(spark, same, "").count() == 3
    assert sample_mix(spark, same, "").columns == same.columns
