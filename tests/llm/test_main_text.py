"""Main text of pages: the chain model on pages it has not seen, and odd markup."""

from __future__ import annotations

import re
from itertools import product

import numpy as np

from tessera.llm.labelled_pages import labelled_pages
from tessera.llm.main_text import MainTextModel, extract_main_text, leaf_blocks, read_labelled, trained_model

# made up for the test
STORY = """<!DOCTYPE html><html><head><title>Not text</title><style>p{}</style></head><body><header>The Site</header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><div class="cookie-notice"><p>We store cookies. Do you accept?</p></div>
<article><h1>A  headline</h1><p>First &amp; foremost,&nbsp;a <b>paragraph</b>
that goes on for a while.</p><script>var x = "<p>no</p>";</script><div class="advertisement">Buy our pills now, they are cheap and good.</div>
<p>Unclosed paragraph with &eacute; and &#233;.<p>The last one is here.</article>
<section id="comments"><h3>Comments</h3><p>I liked this story a lot, thank you for it.</p></section>
<form><label>Mail</label><p>Get our letter every week.</p></form><footer>&copy; The Site</footer></body></html>"""


def test_pages_through_spark(spark):
    pages = spark.createDataFrame([(1, "u", STORY), (2, None, None), (3, "u", ""), (4, "u", "<<<>>> &bogus; <p"), (4, "u", "plain words without any markup, quite a few of them.")], "page_id long, url string, html string")
    rows = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect())
    story = "A headline\nFirst & foremost, a paragraph that goes on for a while.\nUnclosed paragraph with é and é.\nThe last one is here."
    assert rows[0] == (1, story, len(story))
    assert rows[1:3] == [(2, "", 0), (3, "", 0)]
    assert "plain words without any markup, quite a few of them." in {r[1] for r in rows[3:]}


def test_a_head_left_open_hides_no_text():
    texts = lambda html: [text for text, _, _ in leaf_blocks(html)]
    for head in ("<head><title>T</title>", "<head><title>T</title><noscript><p>no</p><img src=x></noscript><style>p{}</style>", "<title>T</title><head><meta charset=utf-8>"):
        for body in ("<body><p>One</p>Two", "<p>One</p>Two", "\n<b>One</b><p>Two</p>", "One<p>Two"):
            assert texts(f"<html>{head}{body}</html>") == texts(f"<html>{head}</head>{body}</html>") == ["One", "Two"]
    assert texts("<html><head><title>T<body><p>One</p></body></html>") == ["One"]
    assert texts("<html><head><title>The <p> element</title><p>One</p></html>") == ["One"]


def test_accuracy_on_unseen_pages():
    model, right, n = trained_model(), 0, 0
    for page in labelled_pages(200, seed=99):
        blocks = leaf_blocks(re.sub("[\x00\x01]", "", page))
        _, labels = read_labelled(page)
        found = model.main_blocks(blocks)
        right += found == [b[0] for b, y in zip(blocks, labels) if y]
        n += 1
    assert right / n > 0.85


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    for _ in range(30):
        model = MainTextModel({f"size {s}": float(rng.normal()) for s in range(8)}, rng.normal(size=(2, 2)))
        blocks = [("w " * int(n), (), 0.0) for n in rng.integers(0, 90, 7)]
        blocks = [(f"{i} {t}".strip(), a, x) for i, (t, a, x) in enumerate(blocks)]
        scores = [model.weights[f"size {min((t.count(' ') + 1).bit_length(), 7)}"] for t, _, _ in blocks]
        total = lambda y: sum(s for s, v in zip(scores, y) if v) + sum(model.moves[a][b] for a, b in zip(y, y[1:]))
        best = max(product((0, 1), repeat=7), key=total)
        assert model.main_blocks(blocks) == [b[0] for b, v in zip(blocks, best) if v]
