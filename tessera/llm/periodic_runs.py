"""Find stretches of text that repeat with a period, and take out the repetitions.

A run is a stretch of words that repeats with its smallest period, at least
``min_periods`` times over and at least ``min_words`` long, and that no word
beside it extends.

Runs are found with a dictionary of basic factors.  For every power of two, the
stretches of that many words get numbers, equal ones the same: a number stands
for the pair of numbers of its two halves.  Inside a run with period ``p``, a
stretch of ``m`` words (``m`` being the least power of two from ``p`` up)
occurs again exactly ``p`` words later and not before.  So consecutive places
whose next occurrence lies equally far ahead propose a run, and their number
tells how far it extends.  With three periods and more, a run is proposed whole
and at one power only, so nothing is found twice.

Stretches that occur once can't repeat at any greater length, so later rounds
look at repeated ones only, and ordinary text is done after a few.  Many texts
are searched together; stretches never cross from one into the next.

Defined results: null and blank texts have no words and no runs; texts of any
length are searched whole; repeated rows are judged each; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import text_slices, word_spans


def successors(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Renumber equal ``names`` from 0; also how far ahead each place's name occurs next (0: never), and whether it is repeated at all."""
    order = np.lexsort((places, names))
    same = names[order[1:]] == names[order[:-1]]
    number, ahead, repeated = np.empty(len(names), np.int64), np.zeros(len(names), np.int64), np.zeros(len(names), bool)
    number[order] = np.concatenate(([0], np.cumsum(~same)))
    ahead[order[:-1][same]] = (places[order[1:]] - places[order[:-1]])[same]
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return number, ahead, repeated


def find_runs(words: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """All runs of a sequence of numbered words: start, length and period, by start and period.

    ``min_periods`` has to be 3 at least: only then does a run hold a stretch
    of ``m`` words and its next occurrence, whatever the period.
    """
    found = [np.empty((0, 3), np.int64)]
    places, names = np.arange(len(words)), words
    m = 1  # length of the stretches that ``names`` number
    while len(places) > 1:
        names, ahead, repeated = successors(names, places)
        # places in a row whose stretch occurs again equally far ahead
        near = np.flatnonzero((ahead <= m) & (2 * ahead > m))
        at, period = places[near], ahead[near]
        if len(at):
            new = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (period[1:] != period[:-1])))
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(at)))
            found.append(np.stack((at[first], count - 1 + m + period[first], period[first]), 1))
        places, names = places[repeated], names[repeated]
        # a stretch twice as long needs a repeated second half
        half = np.searchsorted(places, places + m)
        whole = half < len(places)
        whole[whole] = places[half[whole]] == places[whole] + m
        names = names[whole] * (names.max(initial=0) + 1) + names[half[whole]]
        places = places[whole]
        m *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def searcher(min_words: int, min_periods: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the column ``text`` by ``n_words``, ``runs`` and ``collapsed``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                starts, ends = word_spans(data, offsets)
                owner = np.searchsorted(offsets, starts, "right") - 1
                counts = np.bincount(owner, minlength=end - first)
                bounds = np.concatenate(([0], np.cumsum(counts)))
                # spans with the white space between them lie one after the other, so that Arrow can read them in place
                spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(np.append(np.stack((starts, ends), 1).ravel(), len(data))), pa.py_buffer(data)])
                words = spans.take(pa.array(np.arange(len(starts)) * 2))
                known = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                # a word of its own after each text keeps stretches apart
                after = known.max(initial=0) + 1 + np.arange(end - first)
                runs = find_runs(np.insert(known, bounds[1:], after), min_words, min_periods)
                of = np.searchsorted(bounds[1:] + np.arange(end - first), runs[:, 0])
                runs[:, 0] -= bounds[of] + of

                keep = np.ones(len(starts), bool)
                for (start, length, period), text in zip(runs.tolist(), of.tolist()):
                    keep[bounds[text] + start + period : bounds[text] + start + length] = False
                texts = words.to_pylist() if len(words) else []
                collapsed = []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    some = keep[a:b]
                    collapsed.append(b" ".join(texts[a:b] if some.all() else [texts[a + i] for i in np.flatnonzero(some).tolist()]))
                per_text = np.searchsorted(of, np.arange(end - first + 1))
                fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], names=["start", "length", "period"])
                part = batch.slice(first, end - first)
                rest = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), fields), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=[*rest, "n_words", "runs", "collapsed"],
                )

    return run


def periodic_runs(docs: DataFrame, *, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Runs of every document, and its text without their repetitions.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` in words, ``length``,
    ``period``; by start and period) and ``collapsed``, the words that no run
    holds beyond its first period, joined by single spaces.
    """
    shape = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(searcher(min_words, min_periods), shape)


def run_digest(found: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with the most periods, and hashes of all runs and of the collapsed text.

    Exponents are compared exactly, as products; of equal ones, the first run
    counts, then the one with the shortest period.
    """
    longest = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), longest)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", best)
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
