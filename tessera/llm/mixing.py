"""Sample documents so that sources, languages and topics take their target shares of the tokens.

The corpus is counted in cells of source, language and topic.  Iterative
proportional fitting rakes the cells' weights: it scales them to the target
shares of the sources, then of the languages, then of the topics, and repeats
until all three hold together.  A document is taken in proportion to its
cell's weight, so the expected sample has the target shares.  Where that asks
for more tokens than a cell has, its documents are repeated.

Without given targets, a value's share follows its token count to the power
``smoothing``, which lifts small sources and languages.  Topics are clusters of
documents with similar vocabulary.

Defined results: a null source or language is a value of its own; texts without
words weigh nothing and are never sampled; repeated rows share one fate, as
the draw depends on the row alone; an empty table gives an empty sample.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tessera.catalog import table
from tessera.llm.common import carries_other_columns, row_key, stored
from tessera.llm.hashing import span_hashes, text_slices, word_spans

DIMENSIONS = ("source", "lang", "topic")
#: Groups of words whose frequencies describe a document's vocabulary.
WORD_GROUPS = 32


def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by its number of words and the square root of each word group's frequency."""
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text")):
            starts, ends = word_spans(data, offsets)
            counts = np.diff(np.searchsorted(starts, offsets))
            group = (span_hashes(data, starts, ends) % np.uint64(WORD_GROUPS)).astype(np.int64)
            owner = np.repeat(np.arange(end - first), counts)
            held = np.bincount(owner * WORD_GROUPS + group, minlength=(end - first) * WORD_GROUPS).reshape(-1, WORD_GROUPS)
            rates = np.sqrt(held / np.maximum(counts, 1)[:, None]).astype(np.float32)
            part = batch.slice(first, end - first)
            rest = [c for c in part.schema.names if c != "text"]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rates.ravel()), WORD_GROUPS).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(counts.astype(np.int64)), lists], names=[*rest, "n_tokens", "rates"])


def with_topics(spark: SparkSession, docs: DataFrame, topics: int) -> DataFrame:
    """``doc_id``, ``row_key``, source, language, ``n_tokens`` and ``topic`` of every document."""
    missing = F.lit("(none)")
    keyed = docs.select("doc_id", row_key(docs).alias("row_key"), F.coalesce("source", missing).alias("source"), F.coalesce("lang", missing).alias("lang"), "text")
    shape = keyed.drop("text").schema.add("n_tokens", "long").add("rates", ArrayType(FloatType()))
    rows = stored(spark, keyed.mapInArrow(vocabulary, shape), "mixing-rates")
    vectors = rows.withColumn("features", array_to_vector("rates"))
    worded = vectors.where("n_tokens > 0")
    some = worded.select("rates").first()
    if some is None or worded.where(F.col("rates") != F.lit(some.rates).cast("array<float>")).isEmpty():
        # nothing to tell apart
        return rows.drop("rates").withColumn("topic", F.lit("0"))
    model = KMeans(k=topics, seed=1, maxIter=10).fit(worded.select("features"))
    return model.setPredictionCol("cluster").transform(vectors).withColumn("topic", F.col("cluster").cast("string")).drop("rates", "features", "cluster")


def smoothed_shares(cells: DataFrame, dimension: str, smoothing: float) -> DataFrame:
    """A target share for every value of a dimension: its tokens to the power ``smoothing``, scaled to sum to 1."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("n_tokens"), F.lit(smoothing)).alias("part"))
    return sums.crossJoin(sums.agg(F.sum("part").alias("all"))).select(dimension, (F.col("part") / F.col("all")).alias(f"{dimension}_share"))


def raked(spark: SparkSession, cells: DataFrame, tolerance: float, rounds: int) -> DataFrame:
    """Fit the column ``weight`` so that weighted tokens have the shares in ``<dimension>_share``."""
    cells = stored(spark, cells.withColumn("weight", F.lit(1.0)), "mixing-cells")
    all_tokens = cells.agg(F.sum("n_tokens")).first()[0] or 0
    for _ in range(rounds):
        off = []
        for d in DIMENSIONS:
            now = cells.groupBy(d).agg(F.sum(F.col("n_tokens") * F.col("weight")).alias("now"))
            scale = F.when(F.col("now") > 0, F.col(f"{d}_share") * all_tokens / F.col("now")).otherwise(0.0)
            cells = cells.join(now, d).withColumns({"weight": F.col("weight") * scale, f"{d}_off": F.abs(scale - 1)}).drop("now")
            off.append(f"{d}_off")
        cells = stored(spark, cells, "mixing-cells")
        worst = cells.agg(F.max(F.greatest(*off))).first()[0]
        cells = cells.drop(*off)
        if worst is None or worst <= tolerance:
            return cells
    warnings.warn(f"after {rounds} rounds, target shares are still missed by up to {worst:.1%}: no weights of the given cells may reach them all", stacklevel=3)
    return cells


def sampling_scale(cells: DataFrame, keep: float) -> float:
    """The factor that turns weights into expected copies of a document which hold a share of all tokens."""
    weighted, total = cells.agg(F.sum(F.col("n_tokens") * F.col("weight")), F.sum("n_tokens")).first()
    return keep * total / weighted if weighted else 0.0


def mix_documents(
    spark: SparkSession,
    docs: DataFrame,
    *,
    targets: dict[str, DataFrame] | None = None,
    smoothing: float = 0.8,
    keep: float = 0.5,
    topics: int = 6,
    tolerance: float = 0.001,
    rounds: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Weight, probability and draw of every document.

    ``probability`` is the expected number of ``copies`` in the sample; above
    1, the document is taken more than once.
    ``targets`` gives shares for a dimension as a table of its values and
    ``<dimension>_share``; values that it leaves out get no share.  Targets that
    can't all be met raise a warning which says by how much they are missed.
    """
    rows = stored(spark, with_topics(spark, docs, topics), "mixing-rows")
    cells = rows.where("n_tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens"))
    shared = cells
    for d in DIMENSIONS:
        given = (targets or {}).get(d)
        shares = smoothed_shares(cells, d, smoothing) if given is None else given
        shared = shared.join(shares, d, "left").fillna(0.0, f"{d}_share")
    weights = raked(spark, shared, tolerance, rounds)
    weights = weights.select(*DIMENSIONS, "weight", (F.col("weight") * sampling_scale(weights, keep)).alias("probability"))
    draw = F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    whole = F.floor("probability")
    copies = F.when(F.col("n_tokens") > 0, whole + (draw < F.col("probability") - whole).cast("long")).otherwise(0)
    out = rows.join(weights, list(DIMENSIONS), "left").fillna(0.0, ["weight", "probability"])
    return out.withColumn("copies", copies).select("doc_id", *DIMENSIONS, "n_tokens", "weight", "probability", (F.col("copies") > 0).alias("sampled"), "copies", "row_key")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Weigh and draw every row of ``documents``."""
    return mix_documents(spark, table(spark, root, "documents")).drop("row_key")


@carries_other_columns
def sample_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sampled documents, unchanged, each as often as it was drawn."""
    chosen = mix_documents(spark, docs).where("sampled").select("row_key", "copies").dropDuplicates(["row_key"])
    drawn = docs.withColumn("row_key", row_key(docs)).join(chosen, "row_key")
    return drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
