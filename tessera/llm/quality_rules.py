"""Reject documents whose text statistics are outliers for their language and source.

Every document gets plain counts (words, symbols, repeated lines and word
windows).  Two fixed rules come first: too few words, or too many words in
repeated five-word windows.  For the rest, rates derived from the counts are
compared with what is normal for documents of the same language and source.

"Normal" is a minimum-covariance-determinant estimate: the mean and
covariance of the most central part of each group, found by concentration
steps.  A step computes every document's Mahalanobis distance, keeps the
closest ``support`` share, and takes mean and covariance of those.  Steps only
reach the nearest minimum, so they set out from several centres, and the one
that comes to the smallest determinant goes on.  Sums are gathered per group
and distance bin, so a step is one grouped aggregation that combines inside
each task; no group is ever collected, however large.

Repeated five-word windows are left to their fixed rule: texts that quote
themselves within its limit are no outliers.

Defined results: a null text has no words and fails the fixed rules; null
languages and sources are groups of their own; groups with fewer than
``min_group`` rows are judged with their language, small languages with all
documents; repeated rows are judged alike; an empty table gives an empty
result.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import carries_other_columns, row_key, stored, window_hashes, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Transformed rates, each about normal over ordinary prose.
RATES = ("r_length", "r_symbols", "r_capitals", "r_lines", "r_stutter")
#: Columns of an estimate: the mean and the Cholesky factor of the covariance.
ESTIMATE = (*(f"m_{a}" for a in RATES), *(f"l_{a}_{b}" for i, a in enumerate(RATES) for b in RATES[: i + 1]))
WINDOW = 5
#: Words of average prose added to each document, so that short texts are not outliers by chance.
PRIOR_WORDS = 50
#: The same for words said twice in a row, which prose hardly ever has.
PRIOR_STUTTER_WORDS = 20
#: Least standard deviation of a rate: differences below it never matter.
LEAST_SD = 0.02
#: Width of the bins of the logarithm of the distance.
BIN = 0.05
#: Parts into which every group's rows are dealt when they are joined with what is known of the group.
PARTS = 64


def repeated_window_words(windows: Column) -> Column:
    """Number of words inside windows that occur at least twice; ``windows`` holds the hash of each window."""
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(r: Column) -> Column:
        same = lambda s, j: F.coalesce(F.get(r, j)["h"] == s["h"], F.lit(False))
        twice = F.transform(r, lambda s, i: F.when(same(s, i - 1) | same(s, i + 1), s["i"]))
        return F.sort_array(F.filter(twice, lambda p: p.isNotNull()))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    # a one-element array binds each intermediate array to a name, so that it is computed once
    bind = lambda value, then: F.transform(F.array(value), then)[0]
    return bind(bind(ranked, positions), covered)


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` (long) and those of capitals, distinct words and words equal to the one before; the text is dropped."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    same = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")), lambda a, b: a == b)
    return (
        docs.withColumns({
            "words": words_of(text),
            "lines": lines,
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
        })
        .drop("text")
        .withColumns({"n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")).cast("long")})
        .withColumns({"n_distinct": F.size(F.array_distinct("words")).cast("long"), "n_stutter": F.size(F.array_remove(same, False)).cast("long")})
        .withColumn("windows", window_hashes(F.col("words"), WINDOW))
        .withColumns({
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_window_words(F.col("windows"))).otherwise(0).cast("long"),
            "n_words": F.col("n_words").cast("long"),
        })
        .drop("words", "lines", "windows")
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the columns of ``RATES``: smoothed rates, most as square roots or logarithms."""
    n = F.col("n_words") + PRIOR_WORDS
    chars = F.col("word_chars") + 5 * PRIOR_WORDS
    return counts.withColumns({
        "r_length": F.log(chars / n),
        "r_symbols": F.sqrt(F.col("n_symbols") / chars),
        "r_capitals": F.sqrt((F.col("n_capitals") + 0.15 * PRIOR_WORDS) / chars),
        "r_lines": F.col("n_dup_lines") / n,
        "r_stutter": F.sqrt(F.col("n_stutter") / (F.col("n_words") + PRIOR_STUTTER_WORDS)),
    })


def for_every_part(groups: DataFrame) -> DataFrame:
    """Repeat the one row per group for each ``part``, so that a join spreads a large group's rows over many tasks."""
    return groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def with_peers(rows: DataFrame, min_group: int) -> DataFrame:
    """Add ``part`` and ``peers``: the language and source, or a wider group where those have too few rows."""
    pair, lang = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    sizes = (
        rows.groupBy(pair.alias("pair"), lang.alias("of_lang")).count()
        .withColumn("lang_rows", F.sum("count").over(W.partitionBy("of_lang")))
        .select("pair", F.when(F.col("count") >= min_group, F.concat(F.lit("pair "), "pair")).when(F.col("lang_rows") >= min_group, F.concat(F.lit("lang "), "of_lang")).otherwise("all").alias("peers"))
    )
    part = F.pmod("row_key", F.lit(PARTS)).cast("int")
    return rows.withColumns({"pair": pair, "part": part}).join(for_every_part(sizes), ["pair", "part"]).drop("pair")


def moments(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key: the number of rows and the sums of the rates and of their products."""
    sums = {f"s_{a}": F.sum(a) for a in RATES} | {f"p_{a}_{b}": F.sum(F.col(a) * F.col(b)) for i, a in enumerate(RATES) for b in RATES[: i + 1]}
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), *(v.alias(k) for k, v in sums.items()))


def whitening(sums: DataFrame) -> DataFrame:
    """The columns of ``ESTIMATE`` for every row of ``sums``, that is, for every group and start."""
    out = sums.withColumns({f"m_{a}": F.col(f"s_{a}") / F.col("n") for a in RATES})
    for i, a in enumerate(RATES):
        for j, b in enumerate(RATES[: i + 1]):
            cov = F.col(f"p_{a}_{b}") / F.col("n") - F.col(f"m_{a}") * F.col(f"m_{b}")
            done = reduce(add, (F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}") for c in RATES[:j]), F.lit(0.0))
            # the floor on the variance keeps the factor real where a rate hardly varies
            entry = F.sqrt(F.greatest(cov + LEAST_SD**2 - done, F.lit(LEAST_SD**2))) if i == j else (cov - done) / F.col(f"l_{b}_{b}")
            out = out.withColumn(f"l_{a}_{b}", entry)
    return out.select("peers", "start", *ESTIMATE)


def with_distance(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``start`` and ``distance``, the Mahalanobis distance from each centre of the row's group."""
    out = rows.join(for_every_part(centres), ["peers", "part"])
    for i, a in enumerate(RATES):
        rest = reduce(add, (F.col(f"l_{a}_{b}") * F.col(f"z_{b}") for b in RATES[:i]), F.lit(0.0))
        out = out.withColumn(f"z_{a}", (F.col(a) - F.col(f"m_{a}") - rest) / F.col(f"l_{a}_{a}"))
    distance = F.sqrt(reduce(add, (F.col(f"z_{a}") ** 2 for a in RATES)))
    return out.withColumn("distance", distance).select(*rows.columns, "start", "distance")


def closest(binned: DataFrame, support: float) -> DataFrame:
    """Sums over each group's closest bins, up to the first bin that reaches the ``support`` share of its rows."""
    group = W.partitionBy("peers", "start")
    inside = binned.withColumns({"before": F.sum("n").over(group.orderBy("bin")) - F.col("n"), "all": F.sum("n").over(group)}).where(F.col("before") < support * F.col("all"))
    return inside.groupBy("peers", "start").agg(*(F.sum(c).alias(c) for c in binned.columns if c not in ("peers", "start", "bin")))


def first_centres(rows: DataFrame, starts: int) -> DataFrame:
    """``starts`` centres per group, each with the same round spread: the median of every rate, and rows drawn by hash."""
    grid = rows.select("peers", F.explode(F.array(*(F.struct(F.lit(a).alias("rate"), F.floor(F.col(a) / LEAST_SD).alias("cell")) for a in RATES))).alias("x"))
    cells = grid.groupBy("peers", "x.rate", "x.cell").count()
    up = W.partitionBy("peers", "rate").orderBy("cell")
    centres = (
        cells.withColumns({"upto": F.sum("count").over(up), "all": F.sum("count").over(W.partitionBy("peers", "rate"))})
        .where(F.col("upto") * 2 >= F.col("all"))
        .groupBy("peers").pivot("rate", list(RATES)).agg(F.min("cell"))
        .select("peers", F.lit(0).alias("start"), *((F.col(a) * LEAST_SD + LEAST_SD / 2).alias(a) for a in RATES))
    )
    if starts > 1:
        draws = rows.groupBy("peers").agg(F.array(*(F.min_by(F.struct(*RATES), F.xxhash64(F.lit(i), *RATES)) for i in range(1, starts))).alias("drawn"))
        centres = centres.union(draws.select("peers", F.posexplode("drawn").alias("start", "at")).select("peers", F.col("start") + 1, "at.*"))
    spread = (F.lit(0.1 if a == b else 0.0).alias(f"l_{a}_{b}") for i, a in enumerate(RATES) for b in RATES[: i + 1])
    return centres.select("peers", "start", *(F.col(a).alias(f"m_{a}") for a in RATES), *spread)


def central_estimates(spark: SparkSession, rows: DataFrame, support: float, starts: int, steps: int) -> DataFrame:
    """Minimum-covariance-determinant estimate per ``peers`` group: two steps from every start, ``steps`` more from the best."""

    def concentrated(centres: DataFrame) -> DataFrame:
        binned = with_distance(rows, centres).withColumn("bin", F.floor(F.log(F.col("distance") + 0.01) / BIN))
        return stored(spark, whitening(closest(moments(binned, "peers", "start", "bin"), support)), "quality-centres")

    centres = concentrated(concentrated(stored(spark, first_centres(rows, starts), "quality-centres")))
    determinant = reduce(add, (F.log(f"l_{a}_{a}") for a in RATES))
    best = F.min_by(F.struct("start", *ESTIMATE), F.struct(determinant, "start"))
    centres = stored(spark, centres.groupBy("peers").agg(best.alias("best")).select("peers", "best.*"), "quality-centres")
    for _ in range(steps):
        centres = concentrated(centres)
    return centres


def judge_quality(
    spark: SparkSession,
    docs: DataFrame,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_distance: float = 8.0,
    support: float = 0.75,
    starts: int = 3,
    steps: int = 3,
    min_group: int = 200,
) -> DataFrame:
    """Counts and verdict of every document.

    Returns ``doc_id``, ``row_key``, the counts, ``base_failed`` (a fixed rule
    rejects it), ``distance`` from what is normal for its ``peers``, and
    ``kept``.  The estimates use only documents that pass the fixed rules.
    """
    counted = text_counts(docs.select("doc_id", "lang", "source", "text", row_key(docs).alias("row_key"))).drop("n_distinct")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counts = stored(spark, counted.withColumn("base_failed", failed), "quality-counts")
    rows = stored(spark, with_peers(with_rates(counts), min_group), "quality-rates")
    centres = central_estimates(spark, rows.where(~F.col("base_failed")).select("peers", "part", *RATES), support, starts, steps)
    # groups in which every row failed a fixed rule have no centre and need none
    passed = with_distance(rows.where(~F.col("base_failed")), centres).drop("start")
    result = passed.unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    kept = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    return result.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance", "peers", "row_key")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every row of the ``documents`` table."""
    return judge_quality(spark, table(spark, root, "documents")).drop("row_key")


@carries_other_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    rejected = judge_quality(spark, docs).where(~F.col("kept")).select("doc_id", "row_key")
    keyed = docs.withColumn("row_key", row_key(docs))
    same = keyed["doc_id"].eqNullSafe(rejected["doc_id"]) & (keyed["row_key"] == rejected["row_key"])
    return keyed.join(rejected, same, "left_anti").select(*docs.columns)
