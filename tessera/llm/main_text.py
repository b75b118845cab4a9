"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks: the runs of text between block elements, in
page order.  A block's features are the tags, class names and ids around it
and the shape of its text.  The field learns from labelled pages how much each
feature speaks for main text and how labels follow each other; the Viterbi
algorithm then finds the best labelling of a whole page.

Defined results: a null or blank page has no text; text outside any element
counts like that of other blocks; unclosed and stray tags are tolerated;
repeated rows give equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.catalog import table
from tessera.llm.labelled_pages import labelled_pages

#: Elements that part blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("head iframe noscript object script style svg template textarea title".split())
#: Elements that can stand in a head; any other ends it.
IN_HEAD = frozenset("base head link meta noscript script style template title".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Blocks(HTMLParser):
    """Collect the leaf blocks of a page: their text, the elements around them and the characters inside links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.unseen = self.links = 0
        self.text: list[str] = []
        self.linked = 0
        self.around: tuple = ()
        self.found: list[tuple[str, tuple, float]] = []

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.found.append((text, self.around, self.linked / len(text)))
            self.text, self.linked = [], 0

    def end_head(self, closing: frozenset[str]) -> None:
        """Close a head that was left open, if every unseen element now open is in ``closing``."""
        unseen = [i for i, (tag, _) in enumerate(self.open) if tag in UNSEEN]
        if closing.issuperset(self.open[i][0] for i in unseen):
            self.close_from(unseen[0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen and tag not in IN_HEAD:
            self.end_head(frozenset(("head", "title")) if tag == "body" else frozenset(("head",)))  # a title may hold "<p>" as text
        if tag in BLOCKS:
            self.end_block()
            if tag == "p" or tag == "li":  # these end where the next one begins
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i][0] == tag:
                        self.close_from(i)
                    elif self.open[i][0] in BLOCKS:
                        break
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            names = tuple(w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in NAMES.findall(v))
            self.open.append((tag, names))
            self.unseen += tag in UNSEEN
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                break

    def close_from(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if self.unseen and data.strip():
            self.end_head(frozenset(("head",)))
        if not self.unseen:
            if not self.text:
                self.around = tuple(self.open)
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def leaf_blocks(html: str) -> list[tuple[str, tuple, float]]:
    """Text, surrounding elements and share of linked characters of every leaf block."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def element_features(around: tuple) -> frozenset[str]:
    """The tags around a block and the words in their class names, ids and roles."""
    nearest = next((tag for tag, _ in reversed(around) if tag in BLOCKS), "")
    return frozenset([f"in {tag}" for tag, _ in around if tag not in ("html", "body")] + [f"named {n}" for _, names in around for n in names] + [f"leaf {nearest}"])


def text_features(text: str, linked: float) -> list[str]:
    """The shape of a block's text."""
    words = text.count(" ") + 1
    size = min(words.bit_length(), 7)
    return [f"size {size}", f"linked {round(min(linked, 1) * 3)}", "sentence" if text[-1] in ".!?:\"”»" else "no end", "sign" if text[0] in "©®" else "no sign"]


class MainTextModel:
    """Weights of features for main text, and of labels that follow each other."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray) -> None:
        self.weights, self.moves, self.known = weights, moves.tolist(), {}

    @staticmethod
    def train(pages: list[tuple[list[list[str]], list[int]]], steps: int = 400, rate: float = 0.5, penalty: float = 0.0005) -> MainTextModel:
        """Maximise the penalised likelihood of the labels; ``pages`` hold each block's features and label."""
        names = {f: i for i, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b}))}
        longest = max(len(labels) for _, labels in pages)
        cells, features = zip(*((p * longest + t, names[f]) for p, (blocks, _) in enumerate(pages) for t, b in enumerate(blocks) for f in b))
        cells, features = np.array(cells), np.array(features)
        labels, inside = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
        for p, (_, y) in enumerate(pages):
            labels[p, : len(y)], inside[p, : len(y)] = y, True
        both = inside[:, 1:]
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:, :-1][both], labels[:, 1:][both]), 1)
        weights, moves = np.zeros(len(names)), np.zeros((2, 2))
        sums = [np.full(len(names), 1e-6), np.full((2, 2), 1e-6)]
        for _ in range(steps):
            scores = np.zeros((len(pages), longest, 2))
            scores[:, :, 1] = np.bincount(cells, weights[features], minlength=labels.size).reshape(labels.shape)
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0]
            for t in range(1, longest):
                reached = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + scores[:, t]
                ahead[:, t] = np.where(inside[:, t, None], reached, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                after = scores[:, t + 1] + back[:, t + 1]
                left = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
                back[:, t] = np.where(inside[:, t + 1, None], left, 0)
            total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
            main = np.exp(ahead + back - total)[:, :, 1]
            pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[..., None])
            slopes = [
                np.bincount(features, ((labels - main) * inside).ravel()[cells], minlength=len(names)) / len(pages) - penalty * weights,
                (seen - pairs[both].sum(0)) / len(pages) - penalty * moves,
            ]
            for value, slope, past in zip((weights, moves), slopes, sums):
                past += slope**2
                value += rate * slope / np.sqrt(past)
        return MainTextModel(dict(zip(names, weights.tolist())), moves)

    def main_blocks(self, blocks: list[tuple[str, tuple, float]]) -> list[str]:
        """The texts of the blocks that the best labelling of the page calls main text."""
        (aa, ab), (ba, bb) = self.moves
        other, main, came = 0.0, 0.0, []
        for i, (text, around, linked) in enumerate(blocks):
            if (score := self.known.get(around)) is None:
                score = sum(self.weights.get(f, 0.0) for f in element_features(around))
                if len(self.known) < 10_000:
                    self.known[around] = score
            score += sum(self.weights.get(f, 0.0) for f in text_features(text, linked))
            if i:
                came.append((other + aa < main + ba, other + ab < main + bb))
                other, main = max(other + aa, main + ba), max(other + ab, main + bb) + score
            else:
                main = score
        label, out = main > other, []
        for i in range(len(blocks) - 1, -1, -1):
            if label:
                out.append(blocks[i][0])
            if i:
                label = came[i - 1][label]
        return out[::-1]


def read_labelled(page: str) -> tuple[list[list[str]], list[int]]:
    """Features and labels of a page in which control characters mark where main text begins and ends."""
    features, labels, label = [], [], 0
    for text, around, linked in leaf_blocks(page):
        marks = re.findall("[\x00\x01]", text)
        before = re.match("[\x00\x01 ]*", text)[0]
        label = int(before.strip()[-1] == "\x01") if before.strip() else label
        clean = " ".join(re.sub("[\x00\x01]", " ", text).split())
        if clean:
            features.append([*element_features(around), *text_features(clean, linked)])
            labels.append(label)
        label = int(marks[-1] == "\x01") if marks else label
    return features, labels


@cache
def trained_model() -> MainTextModel:
    """The model of the labelled pages; training takes a few seconds and always gives the same weights."""
    return MainTextModel.train([x for x in map(read_labelled, labelled_pages()) if 0 < len(x[1]) <= 32])


def extracted(model: MainTextModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the column ``html`` by the main text and its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(model.main_blocks(leaf_blocks(h.as_py() or ""))) for h in batch.column("html")]
            rest = [c for c in batch.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*rest, "text", "n_chars"])

    return run


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` for every page."""
    return pages.select("page_id", "url", "html").mapInArrow(extracted(model or trained_model()), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every row of ``pages``."""
    return extract_main_text(table(spark, root, "pages"))
