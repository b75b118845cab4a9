"""Remove passages that an earlier document already holds, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller ``doc_id``.  The strings are found by sorting suffixes:

1. Suffixes are sampled by content.  Every string of ``length`` bytes picks the
   place inside it whose next ``KEY`` bytes have the least hash, so equal
   strings pick the same place wherever they stand.  A sampled suffix carries
   the bytes around it that its strings cover.
2. Splitters taken from a sample of all suffixes deal them into ranges by their
   leading bytes; a lead so frequent that it would fill a range by itself is
   dealt by the hash of each string instead, so no lead crowds one task.
3. Each range sorts its suffixes by multikey quicksort: by their first bytes,
   then those with equal ones by the next, and so on, up to the bytes before
   the suffix that its strings cover.  Neighbours that stay equal to the end
   are the same string, and the smallest document keeps it.

Equal strings have equal leads, and equal leads fall on the same side of every
splitter, so no match lies across the boundary of two ranges.

Within a task, equal suffixes with equal surroundings are merged first, so a
passage copied many thousand times is sent once per task.

Defined results: null texts are empty; texts shorter than ``length`` lose
nothing; of rows with equal ``doc_id`` none is smaller, so they keep what only
they share; rows without ``doc_id`` come after all others; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import carries_other_columns, drawn, row_key, stored
from tessera.llm.hashing import BASE, INVERSE, mixed, powers, span_hashes, text_slices

#: Bytes by which suffixes are sampled and ranged.
KEY = 16
#: Bytes of text whose suffixes one range holds on average, about one suffix in 18.
RANGE_BYTES = 8 << 20
#: Suffixes from which splitters are taken, about: ten for each range, but so many at least and at most.
SAMPLE = 100_000, 2_000_000
#: Strings that a range compares one by one at once, about.
STRINGS = 1 << 19
#: Bytes of text that a task searches at once.
PIECE = 2 << 20


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every string of ``width`` bytes in ``data``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    return mixed((total[width:] - total[:-width]) * powers(INVERSE, max(0, len(data) - width + 1)))


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the place of its least one; the first of equals."""
    place = np.arange(len(values))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        reach += step
    return place


def characters(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as one number that sorts like them."""
    out = np.empty(len(at), np.uint64)
    for i in range(0, len(at), 1 << 16):  # in parts, as the places of single bytes need much more memory than the bytes
        out[i : i + (1 << 16)] = data[at[i : i + (1 << 16), None] + np.arange(8)].view(">u8").ravel()
    return out


def multikey_order(data: np.ndarray, at: np.ndarray, lead: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings of ``data`` by the suffix that begins ``lead`` bytes into them, then by the bytes before it.

    Returns their order, and for each place in it whether the string equals the
    one before.  Multikey quicksort with characters of eight bytes: each round
    sorts by one character, and only strings that are still equal go on to the next.
    """
    order = np.lexsort((size, lead))
    same = np.zeros(len(order), bool)
    same[1:] = (lead[order[1:]] == lead[order[:-1]]) & (size[order[1:]] == size[order[:-1]])
    tail = size - lead
    after, before = -(-int(tail.max(initial=0)) // 8), -(-int(lead.max(initial=0)) // 8)
    for step in range(after + before):
        tied = same.copy()
        tied[:-1] |= same[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        rows = order[places]
        # the last character may overlap the one before it, but never leaves the string
        offset = lead[rows] + np.minimum(8 * step, tail[rows] - 8) if step < after else np.minimum(8 * (step - after), size[rows] - 8)
        character = characters(data, at[rows] + offset)
        by = np.lexsort((character, np.cumsum(~same[places], dtype=np.int32)))
        order[places] = rows[by]
        character = character[by]
        same[places[1:]] &= character[1:] == character[:-1]
    return order, same


class Suffixes:
    """Sampled suffixes as columns.

    ``doc`` and ``tag`` name the row, ``start`` the first string's place in the
    text, ``count`` how many strings share the suffix, ``lead`` where the suffix
    begins after ``start``, and ``at`` where the strings' bytes begin in ``data``.
    """

    FIELDS = {"doc": np.int64, "tag": np.int64, "start": np.uint32, "count": np.uint8, "lead": np.uint8}

    def __init__(self, data: np.ndarray, at: np.ndarray, length: int, **columns: np.ndarray) -> None:
        self.data, self.at, self.length = data, at, length
        self.columns = {k: columns[k].astype(t, copy=False) for k, t in self.FIELDS.items()}

    def __len__(self) -> int:
        return len(self.at)

    def __getattr__(self, name: str) -> np.ndarray:
        return self.__dict__["columns"][name]

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(self.data, self.at[rows], self.length, **{k: v[rows] for k, v in self.columns.items()})

    def leads(self) -> np.ndarray:
        """The suffixes' leading bytes, as text that sorts."""
        place = self.at + self.lead
        return np.ascontiguousarray(self.data[place[:, None] + np.arange(KEY)]).view(f"S{KEY}").ravel()

    def strings(self) -> Suffixes:
        """One row for every single string, in the order of their bytes."""
        order = np.argsort(self.at)
        count = self.count[order].astype(np.int64)
        row = np.repeat(order, count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        out = self.take(row)
        out.at = out.at + step
        out.columns |= {"start": out.start + step.astype(np.uint32), "lead": out.lead - step.astype(np.uint8), "count": np.ones(len(row), np.uint8)}
        return out

    def settle(self) -> tuple[Suffixes, Suffixes]:
        """Part the suffixes whose strings all stand in a smaller document from the rest."""
        order, same = multikey_order(self.data, self.at, self.lead.astype(np.int64), self.count.astype(np.int64) + (self.length - 1))
        # equal strings lie together now; the first of each keeps its smallest document
        first = np.flatnonzero(~same)
        sizes = np.diff(np.append(first, len(order)))
        doc = self.doc[order]
        least = np.repeat(np.minimum.reduceat(doc, first), sizes) if len(first) else doc
        later = doc > least
        return self.take(order[later]), self.take(order[~later])

    def pack(self) -> bytes:
        """Compressed bytes; like bytes of the columns lie together."""
        sizes = self.count.astype(np.int64) + (self.length - 1)
        spread = np.repeat(self.at - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        planes = [np.ascontiguousarray(v).view(np.uint8).reshape(len(self), -1).T.tobytes() for v in self.columns.values()]
        return zstandard.compress(b"".join([np.int64(len(self)).tobytes(), *planes, self.data[spread].tobytes()]), 1)


def unpacked(packs: list[bytes], length: int) -> Suffixes:
    """All suffixes of some packs together."""
    columns: dict[str, list[np.ndarray]] = {k: [] for k in Suffixes.FIELDS}
    texts = []
    for pack in packs:
        raw = np.frombuffer(zstandard.decompress(pack), np.uint8)
        n, at = int(raw[:8].view(np.int64)[0]), 8
        for k, t in Suffixes.FIELDS.items():
            width = np.dtype(t).itemsize
            columns[k].append(np.ascontiguousarray(raw[at : at + n * width].reshape(width, n).T).view(t).ravel())
            at += n * width
        texts.append(raw[at:])
    whole = {k: np.concatenate(v) for k, v in columns.items()}
    sizes = whole["count"].astype(np.int64) + (length - 1)
    return Suffixes(np.concatenate(texts), np.cumsum(sizes) - sizes, length, **whole)


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, doc: np.ndarray, tag: np.ndarray, length: int) -> Suffixes:
    """The sampled suffixes of some texts that lie in one buffer."""
    if len(data) < length:
        none = np.empty(0, np.int64)
        return Suffixes(data, none, length, **{k: none for k in Suffixes.FIELDS})
    places = least_places(rolling(data, KEY), length - KEY + 1)
    cuts = offsets[1:-1]
    whole = np.ones(len(places) + length, bool)
    for back in range(1, length):  # a string that starts shortly before the end of a text would run into the next
        starts = cuts - back
        whole[starts[starts >= 0]] = False
    whole = whole[: len(places)]
    changed = np.ones(len(places) + 1, bool)
    changed[1:-1] = (places[1:] != places[:-1]) | (whole[1:] != whole[:-1])
    changed[cuts[cuts < len(places)]] = True
    bounds = np.flatnonzero(changed)
    first, end = bounds[:-1], bounds[1:]
    first, end = first[whole[first]], end[whole[first]]
    text = np.searchsorted(offsets, first, "right") - 1
    return Suffixes(data, first, length, doc=doc[text], tag=tag[text], start=first - offsets[text], count=end - first, lead=places[first] - first)


def joined_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite spans of a document that overlap or touch: a row of each united span, its start and its end."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    group = np.cumsum(np.concatenate((np.zeros(min(1, len(doc)), np.int64), (doc[1:] != doc[:-1]).astype(np.int64))))
    # each document's ends get an offset of their own, so that one running maximum serves all
    far = np.int64(1) << 40
    reach = np.maximum.accumulate(end + group * far) if len(end) else end
    new = np.concatenate((np.ones(min(1, len(doc)), bool), (start + group * far)[1:] > reach[:-1]))
    last = np.concatenate((new[1:], np.ones(min(1, len(doc)), bool)))
    return order[new], start[new], (reach - group * far)[last]


DEALT = "range long, pack binary, doc long, tag long, start long, end long"


def span_rows(found: list[Suffixes], ranges: int) -> pa.RecordBatch:
    """The bytes covered by the strings of settled suffixes, as rows of ``DEALT``."""
    doc, tag, start, count = (np.concatenate([getattr(x, c) for x in found]) for c in ("doc", "tag", "start", "count"))
    start = start.astype(np.int64)
    rows, first, end = joined_spans(doc ^ mixed(tag.view(np.uint64)).view(np.int64), start, start + count + (found[0].length - 1))
    columns = [doc[rows] % ranges, pa.nulls(len(rows), pa.binary()), doc[rows], tag[rows], first, end]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["range", "pack", "doc", "tag", "start", "end"])


def dealt(length: int, splitters: np.ndarray, frequent: np.ndarray, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sample the suffixes of all texts and pack them by range, beside the spans that are settled already."""
    ranges = (len(splitters) + 1) * parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, tags = batch.column("doc").to_numpy(), batch.column("tag").to_numpy()
            for first, end, data, offsets in text_slices(batch.column("text"), PIECE):
                settled, rest = sampled_suffixes(data, offsets, docs[first:end], tags[first:end], length).settle()
                leads = rest.leads()
                often = np.isin(leads, frequent)
                also, single = rest.take(often).strings().settle()
                yield span_rows([settled, also], ranges)
                seldom = rest.take(~often)
                part = span_hashes(data, seldom.at + seldom.lead, seldom.at + seldom.lead + KEY) % np.uint64(parts) if parts > 1 else 0
                by_lead = np.searchsorted(splitters, leads[~often], "right") * parts + np.asarray(part, np.int64)
                by_string = (span_hashes(data, single.at, single.at + length) % np.uint64(ranges)).astype(np.int64)
                keys, packs = [], []
                for rows, way in ((seldom, by_lead), (single, by_string)):
                    order = np.argsort(way, kind="stable")
                    used, at = np.unique(way[order], return_index=True)
                    keys += used.tolist()
                    packs += [rows.take(part).pack() for part in np.split(order, at[1:]) if len(part)]
                none = pa.nulls(len(keys), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(packs, pa.binary()), none, none, none, none], names=["range", "pack", "doc", "tag", "start", "end"])

    return run


def repeats_in_range(length: int) -> Callable[[pa.Table], pa.Table]:
    """The spans of one range whose strings also stand in a smaller document."""

    def run(rows: pa.Table) -> pa.Table:
        packed = rows.column("pack").is_valid()
        spans = [rows.filter(pc.invert(packed)).select(["doc", "tag", "start", "end"])]
        packs = rows.filter(packed).column("pack").to_pylist()
        if packs:
            settled, rest = unpacked(packs, length).settle()
            # what is left is compared string by string, but only where a lead stands in several documents
            leads = rest.leads()
            order = np.lexsort((rest.doc, leads))
            leads, doc = leads[order], rest.doc[order]
            bounds = np.flatnonzero(np.concatenate((np.ones(min(1, len(leads)), bool), leads[1:] != leads[:-1])))
            sizes = np.diff(np.append(bounds, len(leads)))
            several = np.repeat(doc[bounds] != doc[bounds + sizes - 1], sizes) if len(bounds) else np.empty(0, bool)
            # some leads at a time, as single strings need many times the memory of their suffixes
            chosen = order[several]
            count = rest.count[chosen].astype(np.int64)
            begins = np.zeros(len(order), bool)
            begins[bounds] = True
            lead = np.flatnonzero(begins[several])
            share = (np.cumsum(count) - count)[lead] // STRINGS
            cuts = lead[1:][share[1:] != share[:-1]]
            also = [rest.take(rows).strings().settle()[0] for rows in np.split(chosen, cuts)]
            found = span_rows([settled, *also], 1)
            spans.append(pa.Table.from_batches([found]).select(["doc", "tag", "start", "end"]))
        return pa.concat_tables(spans)

    return run


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of the texts; the rest is returned as bytes in ``kept``."""
    for batch in batches:
        texts = batch.column("text").fill_null("").cast(pa.large_string()).cast(pa.large_binary())
        n_bytes, n_removed, n_spans, kept = [], [], [], []
        for text, spans in zip(texts, batch.column("spans")):
            data = text.as_buffer().to_pybytes()
            n_bytes.append(len(data))
            if spans.is_valid:
                start, end = (spans.values.field(i).to_numpy() for i in (0, 1))
                _, start, end = joined_spans(np.zeros(len(start), np.int64), start, end)
                parts = np.stack((np.append(0, end), np.append(start, len(data))), 1).tolist()
                n_spans.append(len(start))
                n_removed.append(int((end - start).sum()))
                data = b"".join([data[a:b] for a, b in parts])
            else:
                n_spans.append(0)
                n_removed.append(0)
            kept.append(data)
        rest = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in rest), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())],
            names=[*rest, "n_bytes", "n_removed", "n_spans", "kept"],
        )


def leads_of(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The leading bytes of the suffixes of some texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text"), PIECE):
                none = np.zeros(end - first, np.int64)
                leads = sampled_suffixes(data, offsets, none, none, length).leads()
                yield pa.RecordBatch.from_arrays([pa.array(leads.tolist(), pa.binary())], names=["lead"])

    return run


def range_bounds(docs: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Splitters that part all suffixes into ranges of like size, the leads that would fill a range alone, and parts per range.

    Where a corpus needs more ranges than the sample can tell apart, each is
    parted again by the hash of the lead.  None of this affects a result.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = max(1, n_bytes // RANGE_BYTES)
    # one byte in (length - KEY + 2) / 2 begins a sampled suffix
    share = min(max(SAMPLE[0], 10 * wanted), SAMPLE[1]) * (length - KEY + 2) / 2 / max(1, n_bytes)
    some = docs.where(drawn(F.xxhash64("doc_id", F.length("text")), share))
    leads = some.select("text").mapInArrow(leads_of(length), "lead binary")
    leads = np.sort(np.array(leads.toArrow().column("lead").to_pylist(), f"S{KEY}"))
    if not len(leads):
        return leads, leads, 1
    ranges = min(wanted, max(1, len(leads) // 10))
    splitters = leads[(np.arange(1, ranges) * len(leads) // ranges).astype(int)]
    return np.unique(splitters), np.unique(splitters[1:][splitters[1:] == splitters[:-1]]), -(-wanted // ranges)


def cut_repeats(spark: SparkSession, docs: DataFrame, *, length: int = 50) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and, in place of the text, the bytes ``kept``."""
    repeated_ids = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    keys = {"doc": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "tag": row_key(docs) if repeated_ids else F.lit(0).cast("long")}
    splitters, frequent, parts = range_bounds(docs, length)
    packs = docs.withColumns(keys).select("doc", "tag", "text").mapInArrow(dealt(length, splitters, frequent, parts), DEALT)
    spans = packs.groupBy("range").applyInArrow(repeats_in_range(length), "doc long, tag long, start long, end long")
    spans = stored(spark, spans.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    both = docs.withColumns(keys).join(spans, ["doc", "tag"], "left").select(*docs.columns, "spans")
    shape = both.drop("text", "spans").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return both.mapInArrow(cut_texts, shape)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every row of ``documents`` loses to passages of earlier ones."""
    docs = table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return cut_repeats(spark, docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


@carries_other_columns
def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without repeated passages; those of which nothing is left are dropped.

    Where a passage ends inside a character, the rest of that character goes too.
    """
    text = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(text), F.lit("\uFFFD"), F.lit(""))).otherwise(text)
    cut = cut_repeats(spark, docs.select("doc_id", "lang", "source", "text", *(c for c in docs.columns if c not in ("doc_id", "lang", "source", "text"))))
    cut = cut.withColumn("text", text).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
