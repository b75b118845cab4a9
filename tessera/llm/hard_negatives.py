"""Find hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Each anchor's positives are the rows of its own label with the highest inner
product.  The hard negatives of a positive are the best rows of other labels
within a band below the positive's score; higher ones may be mislabelled, lower
ones teach little.

Anchors are searched against all rows, in blocks.  A block sorts its rows by
the length of their vectors into buckets.  Each bucket keeps a sorted list of
values per coordinate of its unit vectors.  The score that an anchor still needs
bounds the angle to a row, and with it the values that the row may have in the
anchor's largest coordinates.  Only rows inside all of these ranges are
candidates, whose scores are then computed exactly.  A bucket whose vectors are
too short to reach the needed score is skipped.

Scores are exact: components are scaled and rounded down to integers first.
Higher scores come first, of equal ones the smaller id.

Defined results: rows without id, label or vector and those with a component
that is null or not finite take no part; of rows with one id, the one with the
smallest label and vector counts; shorter vectors count as if filled up with
zeros; anchors without positives and positives without negatives give no rows; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored

#: Rows and anchors that one task compares, and rows of like length that share sorted lists.
ROWS, ANCHORS, BUCKET = 8192, 2048, 1024
#: Largest coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Widens the ranges by more than rounding can move a value.
SLACK = 1e-6


class Bucket:
    """Rows of similar length: their vectors, and a sorted list of values for every coordinate of their unit vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.shortest, self.longest = lengths.min(), lengths.max()
        unit = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        by_value = np.argsort(unit, axis=0)
        self.lists = np.take_along_axis(unit, by_value, 0)
        self.rank = np.empty(unit.T.shape, np.int32)  # each row's place in the list of each coordinate
        np.put_along_axis(self.rank, by_value.T, np.arange(len(ids), dtype=np.int32)[None, :], 1)

    def candidates(self, units: np.ndarray, lengths: np.ndarray, focus: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Per anchor and row: whether the score can reach what the anchor needs."""
        reach = lengths * np.where(needed > 0, self.longest, self.shortest)
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.where(needed > reach * (1 + SLACK), 2.0, np.where(needed <= -reach, -1.0, needed / reach))
        possible = least < 1.5
        between = np.arccos(np.clip(least - SLACK, -1, 1))[:, None]
        own = np.arccos(np.clip(np.take_along_axis(units, focus, 1), -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + between)) - SLACK, np.cos(np.maximum(0.0, own - between)) + SLACK
        first, end = np.empty(focus.shape, np.int32), np.empty(focus.shape, np.int32)
        for c in np.unique(focus):
            here = focus == c
            first[here] = np.searchsorted(self.lists[:, c], low[here], "left")
            end[here] = np.searchsorted(self.lists[:, c], high[here], "right")
        some = np.flatnonzero(possible & (first < end).all(1))
        out = np.zeros((len(units), len(self.ids)), bool)
        inside = np.ones((len(some), len(self.ids)), bool)
        for k in range(focus.shape[1]):
            # a range that spans the whole list rules nothing out
            narrow = np.flatnonzero(end[some, k] - first[some, k] < len(self.ids))
            rank = self.rank[focus[some[narrow], k]]
            inside[narrow] &= (rank >= first[some[narrow], k, None]) & (rank < end[some[narrow], k, None])
        out[some] = inside
        return out


class Best:
    """The best rows found so far for each anchor and each of its bands, by score and id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int) -> None:
        self.low, self.high, self.k = low, high, k
        self.scores = np.full((*low.shape, k), -np.inf)
        self.ids = np.zeros((*low.shape, k), np.int64)

    def needed(self) -> np.ndarray:
        """The least score that can still change an anchor's result; infinite for anchors without bands."""
        return np.maximum(self.low, self.scores[:, :, -1]).min(1, initial=np.inf)

    def offer(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some anchors with rows in the order of their ids; -inf marks rows that don't count."""
        n, k = len(ids), min(self.k, len(ids))
        for band in range(self.low.shape[1]):
            fits = (scores >= self.low[anchors, band, None]) & (scores <= self.high[anchors, band, None]) & np.isfinite(scores)
            some = np.flatnonzero(fits.any(1))
            if not len(some):
                continue
            # one number ranks by score, then by place
            rated = np.where(fits[some], scores[some] * n - np.arange(n), -np.inf)
            top = np.argpartition(-rated, k - 1, axis=1)[:, :k]
            found = np.where(np.take_along_axis(fits[some], top, 1), np.take_along_axis(scores[some], top, 1), -np.inf)
            at = anchors[some]
            both = np.concatenate((self.scores[at, band], found), 1)
            names = np.concatenate((self.ids[at, band], ids[top]), 1)
            order = np.lexsort((names, -both), axis=1)[:, : self.k]
            self.scores[at, band], self.ids[at, band] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix, filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def block_search(width: int, k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``k`` rows of a block for every anchor and band."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        vectors, own_ids, own_labels = matrix(anchors.column("anchor_vector"), width), anchors.column("anchor_id").to_numpy(), anchors.column("anchor_label").to_numpy()
        bands = anchors.column("bands").combine_chunks()
        n_bands = bands.value_lengths().to_numpy()
        shape = (len(own_ids), int(n_bands.max(initial=0)))
        low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
        at = np.repeat(np.arange(len(own_ids)), n_bands), np.arange(n_bands.sum()) - np.repeat(np.cumsum(n_bands) - n_bands, n_bands)
        low[at], high[at] = (bands.flatten().field(f).to_numpy() for f in ("low", "high"))
        best = Best(low, high, k)

        lengths = np.linalg.norm(vectors, axis=1)
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        focus = np.argsort(-np.abs(units), axis=1)[:, :FOCUS]
        others = matrix(rows.column("vector"), width)
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        by_length = np.argsort(-np.linalg.norm(others, axis=1), kind="stable")
        for start in range(0, len(ids) if len(own_ids) else 0, BUCKET):
            part = by_length[start : start + BUCKET]
            bucket = Bucket(ids[part], labels[part], others[part])
            possible = bucket.candidates(units, lengths, focus, best.needed())
            possible &= (own_labels[:, None] == bucket.labels) == same_label
            possible &= own_ids[:, None] != bucket.ids
            some, used = np.flatnonzero(possible.any(1)), np.flatnonzero(possible.any(0))
            if len(some):
                scores = np.where(possible[np.ix_(some, used)], vectors[some] @ bucket.vectors[used].T, -np.inf)
                best.offer(some, scores, bucket.ids[used])
        anchor, band, place = np.nonzero(np.isfinite(best.scores))
        columns = [own_ids[anchor], band.astype(np.int32), best.ids[anchor, band, place], best.scores[anchor, band, place].astype(np.int64)]
        return pa.table([pa.array(c) for c in columns], names=["anchor_id", "band", "id", "score"])

    return run


def best_in_bands(anchors: DataFrame, rows: DataFrame, width: int, blocks: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its ``bands`` of scores: the best ``k`` rows of the same or of other labels, with their ``place``."""
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    named = (F.col(c).alias(f"anchor_{c}") for c in ("id", "label", "vector"))
    ours = anchors.select(*named, "bands", F.pmod(F.xxhash64("id"), F.lit(blocks[0])).cast("int").alias("a"), each(blocks[1]).alias("b"))
    theirs = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks[1])).cast("int").alias("b"), each(blocks[0]).alias("a"))
    found = ours.groupBy("a", "b").cogroup(theirs.groupBy("a", "b")).applyInArrow(block_search(width, k, same_label), "anchor_id long, band int, id long, score long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def whole_vectors(rows: DataFrame, id_column: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label`` and the scaled integer ``vector`` of every usable row, one per id."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = rows.where(usable).select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def mine_negatives(
    spark: SparkSession,
    rows: DataFrame,
    anchor: Column,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
) -> DataFrame:
    """Hard negatives for the rows that the condition ``anchor`` on ``id`` and ``label`` picks.

    For each of an anchor's best ``positives``, the best ``negatives`` rows of
    other labels whose score lies within ``low_percent`` and ``high_percent``
    of the positive's.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    whole = stored(spark, whole_vectors(rows, id_column, vector, label, scale), "negative-vectors")
    asked = whole.where(anchor)
    n, width = whole.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, -(-asked.count() // ANCHORS)), max(1, -(-n // ROWS))
    search = lambda anchors, k, same: best_in_bands(anchors, whole, width or 0, blocks, k, same)

    any_score = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = stored(spark, search(asked.withColumn("bands", any_score), positives, True), "negative-positives")
    # a band holds whole scores only, so its bounds may be rounded inwards
    band = F.struct("place", F.ceil(F.col("score") * low_percent / 100).cast("double").alias("low"), F.floor(F.col("score") * high_percent / 100).cast("double").alias("high"))
    bands = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(band)).alias("bands"))
    found = search(asked.join(bands, "id"), negatives, False)
    pairs = best.select("anchor_id", (F.col("place") - 1).alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
