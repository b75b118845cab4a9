"""Labelled web pages from which the main-text model is trained.

A page is put together from parts in the order in which sites show them.
Every part has some common ways to mark it up and a label that says whether it
belongs to the main text.  ``{}`` stands for text made up for the training.
"""

from __future__ import annotations

import random

#: Elements and names that sites use for parts outside the main text.
SURROUNDINGS = {
    "menu": ("nav", "div.menu", "ul.navbar", "div#navigation", "div.breadcrumbs", "ol.breadcrumb", "nav.pagination", "div.toc", "div.tabs"),
    "header": ("header", "div#header", "div.masthead", "div.topbar", "div.site-header", "div.logo", "div.branding"),
    "notice": ("div.cookie-notice", "div#consent", "div.notice", "div.alert", "div.gdpr", "div.popup", "div.modal", "div.cookies", "div.disclaimer", "div.paywall", "div[role=alert]", "div.warning", "dialog"),
    "advert": ("div.ad", "div.ads", "div.advert", "div#advertisement", "aside.sponsored", "div.promo", "div.banner", "div.advertisement", "ins.adsbygoogle", "section.promotion", "div.sponsor"),
    "sidebar": ("aside", "div.sidebar", "div#secondary", "div.widget", "section.related", "div.recommended", "div.popular", "div.trending", "div.tags", "div.more"),
    "form": ("form", "form.search", "div.newsletter", "form.subscribe", "div.signup", "form#login", "fieldset", "div.register"),
    "share": ("div.share", "ul.social", "div.follow", "div.sharing", "div.buttons"),
    "comments": ("div#comments", "section.comments", "div.comment", "ol.commentlist", "div.replies", "div#disqus", "section.discussion", "div.responses", "article.comment", "li.comment", "div.comment-body", "div.reviews", "div.reader-comments"),
    "footer": ("footer", "div#footer", "div.site-footer", "div.copyright", "div.legal", "div.colophon", "footer.bottom"),
}
#: Elements and names around main texts.
MAIN = ("article", "main", "div.content", "div#main", "div.post", "div.entry-content", "section.story", "div.article-body", "div.text", "body", "body", "body", "main>article", "div.page>div.body", "div[role=main]")
#: Texts of surroundings that read like sentences and those that read like labels.
PROSE = {"notice", "advert", "comments", "sidebar"}


def opened(names: str) -> tuple[str, str]:
    """Opening and closing tags for ``tag.class``, ``tag#id``, ``tag[role=x]``, joined by ``>``."""
    start, end = "", ""
    for name in names.split(">"):
        tag = name.replace("#", ".").replace("[", ".").split(".")[0]
        rest = name[len(tag) :]
        given = {".": ' class="{}"', "#": ' id="{}"', "[": " {}"}[rest[0]].format(rest[1:].rstrip("]")) if rest else ""
        start, end = f"{start}<{tag}{given}>", f"</{tag}>{end}"
    return start, end


def sentence(rng: random.Random, words: int) -> str:
    """Made-up words as a sentence; only its length and marks mean anything."""
    made = ["".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + rng.choice("....?!") if words > 4 else " ".join(made).capitalize()


def surrounding(rng: random.Random, kind: str) -> str:
    start, end = opened(rng.choice(SURROUNDINGS[kind]))
    if kind in PROSE and rng.random() < 0.7:
        lines = [sentence(rng, rng.randint(4, 45)) for _ in range(rng.randint(1, 3))]
        wrap = rng.choice(("<p>{}</p>", "<div>{}</div>", "<li><p>{}</p></li>"))
    elif kind == "footer":
        return f"{start}&copy; {sentence(rng, rng.randint(2, 14))}{end}"
    else:
        lines = [sentence(rng, rng.randint(1, 5)) for _ in range(rng.randint(1, 4))]
        wrap = rng.choice(('<li><a href="x">{}</a></li>', '<a href="x">{}</a>', "<span>{}</span>", "<label>{}</label>", "<p>{}</p>", "<h3>{}</h3>"))
    if len(lines) == 1 and rng.random() < 0.5:
        return f"{start}{lines[0]}{end}"
    return start + "".join(wrap.format(x) for x in lines) + end


def main_text(rng: random.Random) -> str:
    start, end = opened(rng.choice(MAIN))
    if start == "<body>":
        start = end = ""
    parts = [f"<h1>{sentence(rng, rng.randint(2, 12))}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 7)):
        words = rng.choice((2, 5, 12, 30, 60, 90))
        wrap = rng.choice(("<p>{}</p>",) * 8 + ("<h2>{}</h2>", "<li>{}</li>", "<blockquote>{}</blockquote>", "<p><b>{}<br>", "<div>{}</div>", '<p>{} <a href="x">more</a>.</p>', "<td>{}</td>", "<pre>{}</pre>", "{}<br><br>"))
        parts.append(wrap.format(sentence(rng, words)))
    inside = "".join(parts)
    if start and rng.random() < 0.6:  # adverts and forms also stand inside the main element
        at = rng.randrange(len(parts) + 1)
        inside = "".join(parts[:at]) + "\0" + surrounding(rng, rng.choice(("advert", "form", "share", "sidebar", "comments", "notice"))) + "\1" + "".join(parts[at:])
    return f"{start}\1{inside}\0{end}"


def labelled_pages(n: int = 1000, seed: int = 1) -> list[str]:
    """Pages in which ``\\1`` begins main text and ``\\0`` ends it."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        share = rng.choice((0.0, 0.3, 0.5, 0.7))  # some pages are bare
        some = lambda kinds: "".join(surrounding(rng, k) for k in kinds if rng.random() < share)
        before = some(("notice", "header", "menu", "advert", "form", "sidebar"))
        after = some(("share", "advert", "sidebar", "comments", "form", "notice", "menu", "footer"))
        pages.append(f"<html><body>\0{before}{main_text(rng)}{after}</body></html>")
    return pages
