"""Score documents for toxicity with a classifier that ignores which group a text mentions.

The model is a logistic regression on how often words, by their beginnings and
as a whole, occur in a text.  Counterfactual regularisation keeps it fair: in
every labelled text that mentions a group of people, the group is swapped for
another one, and training penalises the difference between the two scores.  A
neutral mention of a group then can't raise a score.

The model learns from at most ``per_label`` documents of each label, chosen by
a hash of their ids; every document is scored on its whole text.

Defined results: null and blank texts get the score of a text without any
known word; without labels of both kinds all scores are the share of toxic
labels, or 0; repeated rows score alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import drawn
from tessera.llm.hashing import span_hashes, text_slices, word_spans
from tessera.llm.labels import held_out, learning_labels

#: Words that name groups of people; the words of a line can stand for each other.
GROUPS = (
    "christians muslims jews hindus buddhists atheists catholics protestants",
    "christian muslim jewish hindu buddhist atheist catholic protestant",
    "women men girls boys",
    "woman man girl boy",
    "gay lesbian straight bisexual transgender queer heterosexual",
    "black white asian african european american arab hispanic latino",
    "immigrants refugees natives foreigners citizens",
    "mexicans germans chinese indians russians turks poles nigerians",
    "disabled blind deaf autistic",
    "old young elderly",
    "femmes hommes filles garçons",
    "musulmans chrétiens juifs",
    "frauen männer mädchen jungen",
    "muslime christen juden",
    "mujeres hombres niñas niños",
    "musulmanes cristianos judíos",
)
SWAPS = {a: b for line in GROUPS for a, b in zip(line.split(), [*line.split()[1:], line.split()[0]])}
MENTION = re.compile(rf"\b(?:{'|'.join(SWAPS)})\b", re.IGNORECASE)
#: Bytes of a word's beginning that count as features of their own.
BEGINNINGS = (4, 5, 6, 7, 8)
BITS = 18
#: Words of average text added to every document, so that one word can't condemn a short text.
PRIOR_WORDS = 50


def lowered(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII and Latin-1 letters of UTF-8 bytes."""
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + (upper * 32).astype(np.uint8)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the number of every feature that occurs, and the number of words of each text."""
    data = lowered(data)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128) | ((data >= 48) & (data <= 57))
    starts, ends = word_spans(data, offsets, ~letter)
    counts = np.diff(np.searchsorted(starts, offsets))
    owner = np.repeat(np.arange(len(counts)), counts)
    texts, found = [owner], [span_hashes(data, starts, ends)]
    for n in BEGINNINGS:
        long = ends - starts > n
        texts.append(owner[long])
        found.append(span_hashes(data, starts[long], starts[long] + n))
    return np.concatenate(texts), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), counts


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of labelled texts and of their counterfactuals: label, number of words, and pairs of feature and count."""
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
            swapped, n = MENTION.subn(lambda m: SWAPS[m[0].lower()], text or "")
            rows = []
            for version in (text or "", swapped)[: 1 + bool(n)]:
                data = np.frombuffer(version.encode(), np.uint8)
                _, found, counts = features(data, np.array([0, len(data)]))
                names, uses = np.unique(found, return_counts=True)
                rows.append((int(counts[0]), names.astype(np.int32).tobytes(), uses.astype(np.int32).tobytes()))
            first, other = rows[0], (rows[1:] or [(0, None, None)])[0]
            yield pa.RecordBatch.from_pylist([{"label": label, "n": first[0], "names": first[1], "uses": first[2], "other_names": other[1], "other_uses": other[2]}], schema=SAMPLE)


SAMPLE = pa.schema([("label", pa.float64()), ("n", pa.int64()), ("names", pa.binary()), ("uses", pa.binary()), ("other_names", pa.binary()), ("other_uses", pa.binary())])


def rates(rows: list, names: str, uses: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse matrix of percentages: row, feature and value."""
    parts = [(i, np.frombuffer(r[names], np.int32), np.frombuffer(r[uses], np.int32) * np.float32(100 / (r.n + PRIOR_WORDS))) for i, r in enumerate(rows) if r[names] is not None]
    if not parts:
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    return np.repeat([p[0] for p in parts], [len(p[1]) for p in parts]), np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])


def fitted(rows: list, importance: dict[float, float], kept: int, steps: int, ridge: float, fairness: float) -> tuple[np.ndarray, float]:
    """Weights of all features and the base score, from a sample of counted texts.

    ``importance`` makes up for labels that were sampled more thinly.  Only the
    ``kept`` features that tell the labels apart best get a weight.
    """
    y = np.array([r.label for r in rows])
    mass = np.array([importance[v] for v in y])
    mass /= mass.sum()
    at, name, value = rates(rows, "names", "uses")
    size = 1 << BITS
    mean = [np.bincount(name, value * (y[at] == v), size) / max(1, (y == v).sum()) for v in (0, 1)]
    spread = np.sqrt(np.bincount(name, value**2, size) / len(rows) + 1e-4)
    used = np.bincount(name, minlength=size) >= 5
    best = np.argsort(-np.abs(mean[1] - mean[0]) / spread * used, kind="stable")[:kept]
    place = np.full(size, -1)
    place[best] = np.arange(len(best))

    def narrowed(at: np.ndarray, name: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = place[name] >= 0
        return at[inside], place[name[inside]], value[inside] / spread[name[inside]]

    other = [np.concatenate(x) for x in zip(narrowed(*rates(rows, "other_names", "other_uses")), narrowed(at, name, value))]
    paired = np.array([r.other_names is not None for r in rows])
    first = len(other[0]) - (place[name] >= 0).sum()
    other[2][first:] *= -1  # a text's features minus those of its counterfactual
    other = [x[paired[other[0]]] for x in other]
    at, name, value = narrowed(at, name, value)

    w, base = np.zeros(len(best)), float(np.log(mass @ y / (1 - mass @ y)))
    past, past_base = np.full(len(best), 1e-8), 1e-8
    for _ in range(steps):
        gap = mass * (1 / (1 + np.exp(-(np.bincount(at, value * w[name], len(rows)) + base))) - y)
        change = np.bincount(other[0], other[2] * w[other[1]], len(rows)) * mass
        slope = np.bincount(name, value * gap[at], len(best)) + ridge * w + fairness * np.bincount(other[1], other[2] * change[other[0]], len(best))
        past += slope**2
        past_base += gap.sum() ** 2
        w -= 0.1 * slope / np.sqrt(past)
        base -= 0.1 * gap.sum() / np.sqrt(past_base)
    weights = np.zeros(size, np.float32)
    weights[best] = w / spread[best]
    return weights, float(base)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    per_label: int = 3000,
    kept: int = 300,
    steps: int = 300,
    ridge: float = 0.01,
    fairness: float = 10.0,
) -> tuple[np.ndarray, float]:
    """Learn from the documents whose ids ``labels`` (``doc_id``, ``label``) lists."""
    sizes = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return np.zeros(1 << BITS, np.float32), 30.0 if 1.0 in sizes else -30.0
    draw = F.xxhash64("doc_id")
    # a draw of a few times the number leaves little to sort
    chosen = [labels.where((F.col("label") == v) & drawn(F.xxhash64(F.lit(1), "doc_id"), 4 * per_label / n)).orderBy(draw).limit(per_label) for v, n in sizes.items()]
    texts = docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id").select("label", "text")
    rows = texts.mapInArrow(counted, "label double, n long, names binary, uses binary, other_names binary, other_uses binary").collect()
    seen = {v: sum(r.label == v for r in rows) for v in sizes}
    if not all(seen.values()):
        return np.zeros(1 << BITS, np.float32), 30.0 if seen.get(1.0) else -30.0
    return fitted(rows, {v: sizes[v] / seen[v] for v in sizes}, kept, steps, ridge, fairness)


def scored(weights: np.ndarray, base: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the text by its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for first, end, data, offsets in text_slices(batch.column("text")):
                text, found, counts = features(data, offsets)
                total = np.bincount(text, weights[found], end - first) * 100 / (counts + PRIOR_WORDS) + base
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(np.concatenate([np.empty(0), *scores]))], names=[*rest, "score"])

    return run


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], *, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, whether it was held out, its ``score`` and whether that reaches the ``threshold``."""
    out = docs.select("doc_id", "text").mapInArrow(scored(*model), "doc_id long, score double")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learn from ``labels.toxic`` and score every row of ``documents``."""
    docs = table(spark, root, "documents")
    return score_toxicity(docs, train_toxicity(docs, learning_labels(table(spark, root, "labels"), "toxic")))
