"""Vectorised hashing of whole columns of text inside Python tasks.

Texts of an Arrow batch lie in one buffer.  The functions here hash that
buffer with a few passes over arrays instead of a loop over words, in slices
of bounded size so that memory stays small whatever the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of ``BASE`` modulo 2**64.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Bytes of text that are hashed at once; a longer text makes a slice of its own.
SLICE = 1 << 20


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(texts: pa.Array, size: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: first row, end row, their bytes, and each text's offset with the end.

    Nulls count as empty texts.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words are parted by ``blank`` bytes, else ASCII white space, and by the ends of texts."""
    if blank is None:
        blank = (data == 32) | ((data >= 9) & (data <= 13))
    inner = ~blank
    starts, ends = inner.copy(), inner.copy()
    starts[1:] &= blank[:-1]
    ends[:-1] &= blank[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inner[cuts]
    ends[cuts - 1] = inner[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts])


def shingles(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words, and how many each text has.

    A text of fewer words has one window with all of them, a blank text none.
    """
    starts, ends = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=total[1:])
    back = powers(INVERSE, len(words) + 1)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(made)[:-1])), made) + np.arange(made.sum())
    width = np.repeat(np.minimum(counts, n), made)
    return mixed((total[at + width] - total[at]) * back[at] + width.astype(np.uint64)), made
