"""Packing: every token in one piece, sequences without gaps, and cuts as good as those of a plain search."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.packing import OTHER_CUT, SEQUENCE, Words, best_cuts, pack_documents
from tessera.llm.hashing import text_slices


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD = [
    None, "", " \n\t ", "One. Two! Three?", "it's WE'LL don't I'M", "Straße ÉCOLE école ＡＢＣ ΌΣΟΣ ΟΣ. İstanbul", "a b c​d",
    "日本語 の テキスト", "<|endoftext|> x<|startoftext|>y", "👩‍👩‍👧 🇩🇪", "12345 3.14 x=y**2", "\x0b\x0cform\rfeed", "x" * 5000, "'s 's's ' s", "a.b,c;d:e!f?g.̸ x...y é. é. A.́", "́ a ́b",
]


def test_tokens_of_words_are_those_of_the_text(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    (_, _, data, offsets), = text_slices(pa.array(ODD))
    ids, counts = Words(tokenizer).tokens(data, offsets)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_a_word_is_encoded_once_whatever_follows_it(vocabulary):
    words = Words(Tokenizer.from_file(vocabulary))
    (_, _, data, offsets), = text_slices(pa.array(["été word, word\nété&& word", "word\t\tété ,"]))
    words.tokens(data, offsets)
    assert len(words.place) == len({"été", "word", ",", "été&&"})


@pytest.mark.parametrize("together", [1, 3, 256])
def test_words_encoded_together_have_their_own_tokens(vocabulary, monkeypatch, together):
    monkeypatch.setattr(packing, "TOGETHER", together)
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = ["İstanbul", "thanatheron", "ΟΣ", "Straße", "ﬁn", "각", "x" * 300, "Ångström", "don't", "a&&b", "Word$$$ (x) \"y\""]
    (_, _, data, offsets), = text_slices(pa.array(texts))
    ids, counts = Words(tokenizer).tokens(data, offsets)
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def padding(length: int, size: int) -> int:
    return 0 if length & (length - 1) == 0 else size - length


def test_cuts_cost_no_more_than_in_a_plain_search():
    rng = random.Random(9)
    for _ in range(200):
        size = rng.choice((8, 16, 20))
        places = np.cumsum([0] + [rng.randint(1, size) for _ in range(rng.randint(1, 12))])
        costs = np.array([0.0] + [rng.choice((0.0, 2.0, 5.0)) for _ in places[1:]])

        @cache
        def least(j: int) -> float:
            return 0.0 if j == 0 else costs[j] + min(least(i) + SEQUENCE + padding(int(places[j] - places[i]), size) for i in range(j) if places[j] - places[i] <= size)

        cuts = best_cuts(places, costs, size)
        assert cuts[0] == 0 and cuts[-1] == places[-1] and (np.diff(cuts) <= size).all()
        paid = sum(SEQUENCE + padding(int(d), size) for d in np.diff(cuts)) + sum(costs[np.searchsorted(places, cuts[1:])])
        assert paid == pytest.approx(least(len(places) - 1))


@pytest.mark.parametrize("stretch", [1 << 20, 3000])
def test_pieces_hold_every_token_once(spark, documents, vocabulary, monkeypatch, stretch):
    monkeypatch.setattr(packing, "STRETCH", stretch)
    monkeypatch.setattr(packing, "PIECE", 5000)
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(("word", "Other", "stop.", "längere", "x", "why?")) for _ in range(n))
    texts = [*ODD, *(prose(rng.choice((0, 3, 40, 400))) for _ in range(120)), prose(9000), "no end " * 4000]
    rows = pack_documents(documents([*texts, texts[3]]).repartition(3), vocabulary, size=512).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i, text in enumerate([*texts, texts[3]]):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for start, ids, total in sorted(pieces[i]):
            assert start == at and ids == expected[at : at + len(ids)] and ids and total == len(expected)
            at += len(ids)
        assert at == len(expected)
    lengths = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) <= 512
    assert sum(padding(n, 512) for n in lengths) < 0.02 * sum(lengths)


def test_ends_of_partitions_need_no_padding(spark, documents, vocabulary):
    rows = pack_documents(documents(["a few words. " * 37]), vocabulary, size=2048).collect()
    assert padding(sum(len(r.ids) // 4 for r in rows if r.sequence_id == rows[-1].sequence_id), 2048) <= 7 * OTHER_CUT
    assert pack_documents(documents([]), vocabulary).count() == 0
