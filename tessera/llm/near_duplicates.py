"""Join near-duplicate documents by the Jaccard similarity of their word shingles.

The join follows chosen paths.  Each text becomes a fixed-size sample of its
shingles (one minimum hash per slot), so that two texts agree in a slot with a
probability equal to their similarity.  A run splits the texts by the value in
one slot; buckets that are still large are split again by the next slot; small
buckets are compared by brute force.  Runs are repeated, each with slots of its
own, until a pair at the threshold has been missed with a probability of at
most ``1 - recall``.  Texts that agree in every split and still crowd a bucket
are compared block by block, in as many tasks as that takes.

Pairs are counted inside tasks and never written out, because their number
grows with the square of a group.  A pair that meets in several runs counts in
the first: the slots tell both texts' earlier paths.  Buckets first compare
slot samples; only texts with a likely partner are then compared exactly.

Defined results: a text with fewer words than a shingle is one shingle; null
and blank texts resemble nothing; texts with the same set of shingles are
copies of one class, however many there are; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import carries_other_columns, row_key, stored
from tessera.llm.hashing import mixed, powers, shingles, text_slices

SLOTS = 64
#: Slots by which one run may split.
DEPTH = 3
#: Least agreement of the samples at which a pair is compared exactly; five standard deviations below the threshold.
MARGIN = 0.25
#: Texts that are compared by brute force in one bucket or block.
BUCKET = 2000
SEEDS = (powers(np.uint64(0xBF58476D1CE4E5B9), SLOTS + 1)[1:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def slot_samples(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The least hash of every text in each slot; zeros for texts without shingles."""
    out = np.zeros((len(counts), SLOTS), np.uint32)
    some = np.flatnonzero(counts)
    if len(some):
        starts = np.concatenate(([0], np.cumsum(counts[some])[:-1]))
        low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
        for i, seed in enumerate(SEEDS):
            out[some, i] = np.minimum.reduceat((low * seed) ^ (high * SEEDS[i - 1]), starts)
    return out


def sampled(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the ``text`` column by the slots, a hash of the set of shingles, and its size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, end, data, offsets in text_slices(texts):
                hashes, counts = shingles(data, offsets, width)
                owner = np.repeat(np.arange(end - first), counts)
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                hashes, sizes = hashes[new], np.bincount(owner[new], minlength=end - first)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(1)), dtype=np.uint64)))
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in ("doc_id", "row_key")),
                        pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                        pa.array(sizes.astype(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(slot_samples(hashes, sizes).view(np.int32).ravel()), SLOTS).cast(pa.list_(pa.int32())),
                    ],
                    names=["doc_id", "row_key", "class_key", "n_shingles", "slots"],
                )

    return run


def leaves(spark: SparkSession, samples: DataFrame, threshold: float, recall: float) -> DataFrame:
    """The bucket of every text in every run it needs, for buckets of two and more.

    Returns ``samples`` with ``run``, ``leaf``, ``depths`` (by run, where a
    text was split more than once) and, for crowded buckets, ``block`` and ``part``.
    """
    runs = min(SLOTS // DEPTH, ceil(log(1 - recall) / log(1 - threshold**DEPTH)))
    paths = samples.select("class_key", F.explode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.struct(
        r.alias("run"), *(F.xxhash64(r, F.slice("slots", r * DEPTH + 1, d)).alias(f"k{d}") for d in range(1, DEPTH + 1))
    ))).alias("p")).select("class_key", "p.*")

    found, deeper = None, paths
    for d in range(1, DEPTH + 1):
        sizes = deeper.groupBy(f"k{d}").agg(F.count("*").alias("n"))
        # a text alone in its bucket leaves the run, unless it was split before: then its depth has to be known
        at = deeper.join(sizes.where("n > 1") if d == 1 else sizes, f"k{d}")
        done = at if d == DEPTH else at.where(F.col("n") <= BUCKET)
        done = done.select("class_key", "run", F.col(f"k{d}").alias("leaf"), "n", F.lit(d).alias("depth"))
        found = done if found is None else found.unionByName(done)
        deeper = at.where(F.col("n") > BUCKET).drop("n")
    found = stored(spark, found, "near-buckets")

    deep = found.where("depth > 1").groupBy("class_key").agg(F.map_from_entries(F.collect_list(F.struct("run", "depth"))).alias("by_run"))
    depths = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.get(F.map_values(F.map_filter("by_run", lambda k, _: k == r)), F.lit(0)), F.lit(1)))
    rows = found.where("n > 1").join(deep, "class_key", "left").withColumn("depths", depths)
    missed = F.aggregate(F.slice("depths", 1, F.col("run")), F.lit(1.0), lambda m, d: m * (1 - F.pow(F.lit(threshold), d)))
    rows = rows.where(missed > 1 - recall)
    parts = F.ceil(F.col("n") * 2 / BUCKET).cast("int")
    part = F.when(F.col("n") > BUCKET, F.pmod(F.xxhash64("class_key"), parts).cast("int")).otherwise(0)
    rows = rows.withColumn("part", part).withColumn("other", F.explode(F.when(F.col("n") > BUCKET, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.lit(0)))))
    block = F.xxhash64("leaf", F.least("part", "other"), F.greatest("part", "other"))
    return rows.select("class_key", "run", block.alias("block"), "depths", "part", (F.col("part") != F.col("other")).alias("across"))


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``block`` so that each table holds whole blocks."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch.column("block").to_numpy()
        last = int(np.searchsorted(blocks, blocks[-1]))
        if held and (last > 0 or held[-1].column("block")[0].as_py() != blocks[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def first_meetings(rows: pa.Table, agree: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a block whose samples agree well enough and which share no bucket of an earlier run."""
    block, run, part, across = (rows.column(c).to_numpy() for c in ("block", "run", "part", "across"))
    slots, depths = (rows.column(c).combine_chunks().flatten().to_numpy().reshape(len(block), -1) for c in ("slots", "depths"))
    at, step = np.arange(len(block) - 1), 1
    while len(at := at[at + step < len(block)]) and len(at := at[block[at] == block[at + step]]):
        a = at[(part[at] != part[at + step]) == across[at]]
        b = a + step
        same = slots[a] == slots[b]
        likely = same.mean(1) >= agree
        a, b, same = a[likely], b[likely], same[likely]
        met = np.zeros(len(a), bool)
        for r in range(depths.shape[1]):
            shared = np.cumprod(same[:, r * DEPTH : (r + 1) * DEPTH], axis=1).sum(1)
            met |= (r < run[a]) & (shared >= depths[a, r])
        yield a[~met], b[~met]
        step += 1


def likely_partners(agree: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the rows that have a likely partner in their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_blocks(batches):
            keep = np.zeros(len(rows), bool)
            for a, b in first_meetings(rows, agree):
                keep[a] = keep[b] = True
            yield from rows.filter(pa.array(keep)).to_batches()

    return run


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of all pairs of sets, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(uses > 1)
    place = np.full(len(values), -1)
    place[common] = np.arange(len(common))
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(common), 4096):
        inside = slice(*np.searchsorted(column, (first, first + 4096)))
        held = np.zeros((len(sets), min(4096, len(common) - first)), np.float32)
        held[owner[inside], column[inside] - first] = 1
        out += held @ held.T
    return out


def exact_links(width: int, threshold: float, agree: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text and block: its number of partners, and one text of its linked group in the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_blocks(batches):
            sets: list[np.ndarray] = []
            for _, _, data, offsets in text_slices(rows.column("text").combine_chunks()):
                hashes, counts = shingles(data, offsets, width)
                sets += [np.unique(s) for s in np.split(hashes, np.cumsum(counts)[:-1])]
            keys, blocks = rows.column("class_key").to_numpy(), rows.column("block").to_numpy()
            bounds = np.flatnonzero(np.concatenate(([True], blocks[1:] != blocks[:-1], [True])))
            links, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
            for first, end in zip(bounds[:-1], bounds[1:]):
                if end - first < 2:
                    continue
                common, sizes = shared_shingles(sets[first:end]), np.array([len(s) for s in sets[first:end]])
                linked = np.zeros((end - first, end - first), bool)
                for a, b in first_meetings(rows.slice(first, end - first), agree):
                    linked[a, b] = linked[b, a] = common[a, b] >= threshold * (sizes[a] + sizes[b] - common[a, b]) - 1e-6
                links[first:end] = linked.sum(1)
                # the smallest position reachable over links, found by repeated minimum over neighbours
                least = np.arange(end - first)
                while True:
                    near = np.minimum(least, np.where(linked, least, end - first).min(1))
                    near = near[near]
                    if (near == least).all():
                        break
                    least = near
                group[first:end] = first + least
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(keys[group[some]]), pa.array(links[some])], names=["class_key", "near", "links"])

    return run


def connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest key in each key's connected group: ``class_key``, ``group_key``.

    Every round takes the least label among neighbours and then the label of
    that label, so the number of rounds grows with the logarithm of a group's width.
    """
    both = stored(spark, edges.select("class_key", "near").union(edges.select("near", "class_key")).distinct(), "near-edges")
    labels = stored(spark, both.groupBy("class_key").agg(F.least("class_key", F.min("near")).alias("group_key")), "near-labels")
    while True:
        named = labels.withColumnsRenamed({"class_key": "near", "group_key": "theirs"})
        seen = both.join(named, "near").groupBy("class_key").agg(F.min("theirs").alias("theirs"))
        least = labels.join(seen, "class_key").select("class_key", F.col("group_key").alias("old"), F.least("group_key", "theirs").alias("near"))
        labels = stored(spark, least.join(named, "near").select("class_key", "old", F.least("near", "theirs").alias("group_key")), "near-labels")
        if labels.where("old != group_key").isEmpty():
            return labels.drop("old")
        labels = labels.drop("old")


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """One row per document: its class of equal texts, its links and its group of near duplicates.

    ``class_id`` names the texts with the same shingles, ``n_copies`` counts
    them, ``n_links`` counts the other classes of at least ``threshold``
    similarity, and ``group_id`` names everything connected by links.  Each
    name is the smallest ``doc_id`` inside.  ``is_first`` marks one document of
    each group; fully equal rows are marked together.
    """
    keyed = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
    fields = "doc_id long, row_key long, class_key long, n_shingles long, slots array<int>"
    samples = stored(spark, keyed.mapInArrow(sampled(width), fields), "near-samples")
    # blank texts are classes of their own
    lone = F.col("n_shingles") == 0
    member = samples.select("doc_id", "row_key", F.when(lone, F.xxhash64("doc_id", "row_key")).otherwise(F.col("class_key")).alias("class_key"), lone.alias("blank"))
    classes = samples.where(~lone).groupBy("class_key").agg(F.min("row_key").alias("row_key"), F.first("slots").alias("slots"))
    classes = stored(spark, classes, "near-classes")

    agree = threshold - MARGIN
    slots = classes.select("class_key", "slots")
    shape = "class_key long, run int, block long, depths array<int>, part int, across boolean, slots array<int>"
    by_block = lambda df: df.repartition("block").sortWithinPartitions("block")
    buckets = leaves(spark, slots, threshold, recall).join(slots, "class_key")
    likely = stored(spark, by_block(buckets).mapInArrow(likely_partners(agree), shape), "near-likely")
    texts = keyed.join(classes.select("row_key", "class_key").join(likely.select("class_key").distinct(), "class_key"), "row_key").dropDuplicates(["class_key"]).select("class_key", "text")
    found = by_block(likely.join(texts, "class_key")).mapInArrow(exact_links(width, threshold, agree), "class_key long, near long, links long")
    found = stored(spark, found, "near-links")

    groups = connected(spark, found)
    links = found.groupBy("class_key").agg(F.sum("links").alias("n_links"))
    sizes = member.groupBy("class_key").agg(F.min(F.struct("doc_id", "row_key")).alias("first"), F.count("*").alias("n_copies"))
    about = sizes.join(links, "class_key", "left").join(groups, "class_key", "left").withColumn("group_key", F.coalesce("group_key", "class_key"))
    leaders = about.groupBy("group_key").agg(F.min("first").alias("leader"))
    about = about.join(leaders, "group_key")
    is_first = F.struct("doc_id", "row_key") == F.col("leader")
    return member.join(about, "class_key").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies",
        F.col("leader.doc_id").alias("group_id"), is_first.alias("is_first"), "row_key",
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Join every row of ``documents`` with its near duplicates."""
    return near_duplicates(spark, table(spark, root, "documents")).drop("row_key")


@carries_other_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group of near duplicates, unchanged; fully equal rows stay once."""
    first = near_duplicates(spark, docs).where("is_first").select("row_key").distinct()
    return docs.withColumn("row_key", row_key(docs)).join(first, "row_key").dropDuplicates(["row_key"]).select(*docs.columns)
