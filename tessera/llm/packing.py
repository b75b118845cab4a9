"""Pack documents into training sequences of bounded length, in their order.

The tokens of all documents, each closed by an end token, form one stream per
partition.  It is cut into sequences of at most ``size`` tokens.  A sequence is
padded to ``size``, unless its length is a power of two, which trains as it is.

Cuts are chosen by dynamic programming.  Between documents they are free, after
a sentence they cost a little, inside a sentence more; padding costs its
tokens.  The best way to end a sequence at a place follows from the best way to
end the one before it: the least value over all starts within ``size`` tokens
comes from a monotone queue, so the time grows with the number of places only.
Starts exactly a power of two away are looked up beside it.

The stream is planned in stretches.  The last sequences of a stretch are
planned again with the next one, so only the end of a partition may need short
sequences.  Rows are never shuffled.  A lost task is repeated on the same rows
and gives the same sequences; ``docs`` has to give the same rows in the same
order each time, as stored tables do.

Defined results: null and empty texts are documents of one token, the end;
texts of any length are packed whole; repeated rows are packed each; an empty
table gives an empty result.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.catalog import table
from tessera.llm.hashing import text_slices, word_spans

#: What a cut costs after a sentence and inside one, and what a sequence costs, in tokens of padding.
SENTENCE_CUT, OTHER_CUT, SEQUENCE = 4.0, 16.0, 1.0
#: Tokens planned at once, about.
STRETCH = 1 << 20
#: Places for cuts in a stretch of text without sentences: one in so many tokens.
STEP = 32
#: Sequences that are planned again with the next stretch.
AGAIN = 4
#: Bytes of text that are split into words at once.
PIECE = 4 << 20
#: Words whose tokens are remembered.
WORDS = 600_000
#: Words that are encoded as one text.
TOGETHER = 256
#: Bytes of punctuation that end a word after a letter.
MARKS = np.isin(np.arange(256), list(b'.,;:!?#$%&*("'))


class Words:
    """Tokens of texts, word by word.

    The tokenizer parts texts at white space and between letters and
    punctuation before anything else, so the tokens of a text are those of its
    words and marks, and each of these is encoded once.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        names = tokenizer.get_vocab()
        self.last = np.zeros(max(names.values(), default=0) + 1, bool)  # tokens that end words
        self.last[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self.marked = self.last.any()
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encoded(self, texts: Iterable[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Encode words that are new, and keep their tokens one after the other.

        Words of letters are encoded many at a time, which takes about half as long, and told apart by the tokens that
        end words.  Where these are more or fewer than the words, each is encoded by itself.
        """
        letters, alone = [], []
        for word in words:
            (letters if self.marked and word.decode().isalpha() else alone).append(word)
        groups = [letters[i : i + TOGETHER] for i in range(0, len(letters), TOGETHER)]
        names, ids, counts = [], [self.ids], []
        for group, found in zip(groups, self.encoded(b" ".join(g) for g in groups)):
            found = np.array(found, np.uint32)
            ends = np.flatnonzero(self.last[found]) + 1
            if len(ends) == len(group):
                names += group
                ids.append(found)
                counts.append(np.diff(ends, prepend=0))
            else:
                alone += group
        single = self.encoded(alone)
        names += alone
        ids.append(np.fromiter(chain.from_iterable(single), np.uint32))
        counts.append(np.fromiter(map(len, single), np.int64, len(single)))
        self.place.update(zip(names, range(len(self.place), len(self.place) + len(names))))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))))

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a buffer, and how many each text has."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        begins = np.zeros(len(data) + 1, bool)
        begins[word_spans(data, offsets, blank)[0]] = True
        lower = data[:-1] | 32
        begins[1:-1] |= MARKS[data[1:]] & (lower >= ord("a")) & (lower <= ord("z"))
        begins[offsets] = True
        bounds = np.flatnonzero(begins)
        # without white space, a word is the same whatever follows it
        inner = np.concatenate(([0], np.cumsum(~blank)))[bounds]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(inner), pa.py_buffer(data[~blank])]).dictionary_encode()
        names = words.dictionary.to_pylist()
        if len(self.place) > WORDS:
            self.forget()
        self.learn([w for w in names if w not in self.place])
        which = np.fromiter(map(self.place.__getitem__, names), np.int64, len(names))[words.indices.to_numpy()]
        counts = self.ends[which + 1] - self.ends[which]
        upto = np.concatenate(([0], np.cumsum(counts)))
        at = np.repeat(self.ends[which] - upto[:-1], counts) + np.arange(upto[-1])
        return self.ids[at], np.diff(upto[np.searchsorted(bounds, offsets)])


def best_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> np.ndarray:
    """The places at which sequences begin or end, from the first to the last, at the least total cost.

    ``places`` ascend by at most ``size``.  A sequence costs ``SEQUENCE``, its
    padding, and the cost of the place where it ends.
    """
    n = len(places)
    # pairs of places that are a power of two apart: a sequence between them needs no padding
    later, earlier = [], []
    for k in range(size.bit_length()):
        if 1 << k <= size:
            found = np.searchsorted(places, places - (1 << k))
            hit = np.flatnonzero(places[found] == places - (1 << k))
            later.append(hit)
            earlier.append(found[hit])
    later, earlier = np.concatenate(later), np.concatenate(earlier)
    order = np.argsort(later, kind="stable")
    exact_from = np.searchsorted(later[order], np.arange(n + 1)).tolist()
    exact = earlier[order].tolist()

    at, cost = places.tolist(), costs.tolist()
    total, back = [0.0] * n, [0] * n
    queue = deque([0])  # starts in reach, by ascending total + place
    value = [0.0] * n
    value[0] = at[0]
    for j in range(1, n):
        while at[j] - at[queue[0]] > size:
            queue.popleft()
        best = queue[0]
        least = value[best] + size - at[j]
        for i in exact[exact_from[j] : exact_from[j + 1]]:
            if total[i] < least:
                least, best = total[i], i
        total[j], back[j] = least + cost[j] + SEQUENCE, best
        value[j] = total[j] + at[j]
        while queue and value[queue[-1]] >= value[j]:
            queue.pop()
        queue.append(j)
    cuts = [n - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return places[cuts[::-1]]


class Stream:
    """The tokens that are not packed yet, and the documents they belong to.

    ``first`` is where a document's tokens begin in ``ids``, below 0 if a part
    of them is packed; ``rows`` are their keys and ``sizes`` their tokens.
    """

    def __init__(self, size: int, closing: np.ndarray) -> None:
        self.size, self.closing = size, closing
        self.ids, self.first, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.rows: list[int | None] = []
        self.sequences = 0

    def add(self, rows: list[int | None], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(sizes) - sizes))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, ids))
        self.rows += rows

    def cuts(self, last: bool) -> np.ndarray:
        """Where the sequences begin and end."""
        end = len(self.ids)
        cost = np.full(end + 1, np.inf)
        cost[1:][self.closing[self.ids]] = SENTENCE_CUT
        cost[self.first[self.first > 0]] = 0.0
        cost[[0, end]] = 0.0
        known = np.flatnonzero(np.isfinite(cost))
        # long stretches without a sentence's end may be cut anywhere, in steps
        free = np.repeat(np.diff(known) > 4 * STEP, np.diff(known))
        cost[:-1][free & np.isinf(cost[:-1]) & (np.arange(end) % STEP == 0)] = OTHER_CUT
        if last:
            tail = cost[max(0, end - 2 * self.size) :]
            tail[np.isinf(tail)] = OTHER_CUT
        places = np.flatnonzero(np.isfinite(cost))
        return best_cuts(places, cost[places], self.size)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pack what is there, but for the last few sequences unless the stream ends, as rows of ``PIECES``."""
        cuts = self.cuts(last)
        if not last:
            cuts = cuts[: max(1, len(cuts) - AGAIN)]
        end = int(cuts[-1])
        bounds = np.union1d(cuts, self.first[(self.first > 0) & (self.first < end)])
        start, length = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(self.first, start, "right") - 1
        sequence = np.searchsorted(cuts, start, "right") - 1
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds * 4), pa.py_buffer(self.ids.astype("<u4"))]) if len(start) else pa.array([], pa.large_binary())
        columns = [
            pa.array([self.rows[d] for d in doc.tolist()], pa.int64()), pa.array(start - self.first[doc]), ids.cast(pa.binary()),
            pa.array(self.sizes[doc]), pa.array(sequence + self.sequences), pa.array(start - cuts[sequence]),
        ]
        self.sequences += len(cuts) - 1
        left = int(np.searchsorted(self.first + self.sizes, end, "right"))
        self.ids, self.first, self.sizes, self.rows = self.ids[end:], self.first[left:] - end, self.sizes[left:], self.rows[left:]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def packer(vocabulary: str, end_token: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack the documents of a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        tokenizer = Tokenizer.from_str(vocabulary)
        names = tokenizer.get_vocab()
        closing = np.zeros(max([*names.values(), end_token]) + 1, bool)
        closing[[i for name, i in names.items() if name.removesuffix("</w>").endswith((".", "!", "?"))]] = True
        words, stream = Words(tokenizer), Stream(size, closing)
        stream.sequences = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text"), PIECE):
                ids, counts = words.tokens(data, offsets)
                stream.add(batch.column("doc_id")[first:end].to_pylist(), np.insert(ids, np.cumsum(counts), np.uint32(end_token)), counts + 1)
                if len(stream.ids) >= STRETCH:
                    yield stream.pack(last=False)
        if len(stream.ids):
            yield stream.pack(last=True)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, *, end_token: int = 1, size: int = 2048) -> DataFrame:
    """The pieces of documents that make up each sequence.

    ``tokenizer`` is the path of a tokenizer file that parts texts at white
    space and punctuation.  Returns ``doc_id``, ``start`` (the document's tokens before the
    piece), ``ids`` (the piece's tokens, four bytes each, little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset``, the piece's place in its sequence.
    """
    return docs.select("doc_id", "text").mapInArrow(packer(Path(tokenizer).read_text("utf-8"), end_token, size), PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every row of ``documents``; the tokenizer defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(table(spark, root, "documents"), path)
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
