"""Find documents that contain benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: each number, each unit after a number and
each capitalised word inside a sentence becomes a typed placeholder, and the
rest is lower-cased without punctuation.  Windows of ``window`` template words
are compared by hash.  A document is a candidate for an item when it holds
enough of the item's windows.  The words behind the placeholders then have to
agree: wherever the question repeats a value, the document must repeat one as
well, or the likeness is only one of form.  Each occurrence of the question is
judged by itself, so a copy counts also beside variants with other values.

Windows that are mostly placeholders say too little and are left out.  Items
without any other window, as short ones and sums, are searched for by their
literal words, in windows of at most ``window`` words.  Items of fewer than
``min_literals`` words, such as "Discuss.", are everyday phrases inside other
text, so they count only as a whole sentence or a whole line.

Defined results: null and blank texts match nothing; case and punctuation
around words do not matter; equal ``item_id``s count as one item; repeated
documents are each reported; empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import BLANKS, bound, carries_other_columns, row_key, stored, window_hashes, words_of

NUMBER, UNIT, NAME = "\u0001", "\u0002", "\u0003"
#: Units of measure and money, as written after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons pound pounds ounce ounces "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years degree degrees percent dollar dollars euro euros cent cents"
).split()
#: Punctuation before or after a word; signs that stand alone are words.
EDGES = r"(?<!\S)[^\p{L}\p{N}\s]+(?=[\p{L}\p{N}])|(?<=[\p{L}\p{N}])[^\p{L}\p{N}\s]+(?!\S)"
#: Marks items that count only as a whole sentence or line.
WHOLE = -1
#: Most distinct benchmark windows (16 bytes each) that are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 4_000_000


def template_words(text: Column) -> Column:
    """The template of a text, word for word: element ``i`` stands for word ``i`` of ``words_of``."""
    template = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "))
    for pattern, by in (
        (r"(?<=[^.!?:]\x20)\p{Lu}\p{Ll}+", NAME),
        (r"\d+(?:[.,:/]\d+)*", NUMBER),
        (rf"(?<={NUMBER}\x20)(?:{'|'.join(UNITS)})\b", UNIT),
        (r"(?<=[\p{L}\x01-\x03])[^\p{L}\x01-\x03\x20]+|[^\p{L}\x01-\x03\x20]+(?=[\p{L}\x01-\x03])", ""),
    ):
        template = F.regexp_replace(template, pattern, by)
    return F.array_remove(F.split(F.lower(template), " "), "")


def bare_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation around them."""
    return words_of(F.regexp_replace(F.lower(text), EDGES, ""))


def whole_hashes(pieces: Column) -> Column:
    """A hash of all the words of each piece of text together."""
    return F.transform(pieces, lambda p: F.xxhash64(F.lit("whole"), F.array_join(bare_words(p), " ")))


def literal_hashes(text: Column, n: int) -> Column:
    """A hash of every ``n`` consecutive words of a text as they stand; of every sentence and line if ``n`` is ``WHOLE``."""
    if n == WHOLE:
        return whole_hashes(F.concat(F.split(F.coalesce(text, F.lit("")), r"\n"), F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?])\s+|\n")))
    return window_hashes(bare_words(text), n)


def as_windows(hashes: Column) -> Column:
    """Hashes of literal words in the form of template windows; they have no placeholders."""
    return F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"), F.array().cast("array<string>").alias("values")))


def with_windows(rows: DataFrame, window: int) -> DataFrame:
    """Add ``windows``, the template windows of each text: hash ``h``, place ``at`` and the ``values`` behind the placeholders."""
    slots = F.zip_with("words", "template", lambda w, t: F.when(t.rlike("[\x01-\x03]"), F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")))
    values = lambda i: F.filter(F.slice("slots", i + 1, window), lambda v: v.isNotNull())
    split = bound(rows, words=words_of(F.col("text")), template=template_words(F.col("text")))
    hashed = bound(split, slots=slots, hashes=window_hashes(F.col("template"), window))
    windows = F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at"), values(i).alias("values")))
    return bound(hashed, windows=windows).select(*rows.columns, "windows")


def item_windows(benchmark: DataFrame, window: int, min_literals: int) -> DataFrame:
    """Windows of every item: ``item_id``, ``h``, ``at``, ``values`` and ``literal``, the words in a literal window.

    ``literal`` is 0 for template windows and ``WHOLE`` for items that have to be a whole sentence or line.
    """
    usable = F.filter("windows", lambda w: F.size(w["values"]) <= window - min_literals)
    n_words = F.size(bare_words(F.col("text")))
    literal = F.when(F.size("usable") > 0, 0).when(n_words == 0, 0).when(n_words < min_literals, WHOLE).otherwise(F.least(n_words, F.lit(window)))
    ways = {WHOLE: whole_hashes(F.array("text"))} | {n: literal_hashes(F.col("text"), n) for n in range(min_literals, window + 1)}
    chosen = F.coalesce(*(F.when(F.col("literal") == n, as_windows(hashes)) for n, hashes in ways.items()), F.col("usable"))
    return (
        with_windows(benchmark.select("item_id", "text"), window)
        .select("item_id", "text", usable.alias("usable"))
        .withColumn("literal", literal)
        .select("item_id", "literal", F.explode(chosen).alias("w"))
        .select("item_id", "literal", "w.*")
        .dropDuplicates(["item_id", "h", "at", "values"])
    )


def find_leaks(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_literals: int = 5,
    min_share: float = 0.3,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    Returns ``doc_id``, ``row_key``, ``item_id``, ``n_windows`` (distinct
    windows of the item found), ``share`` of the item's windows, and
    ``consistency``, the share of placeholder values that follow one mapping in
    the best occurrence.
    """
    items = stored(spark, item_windows(benchmark, window, min_literals), "benchmark-windows")
    lengths = sorted(r.literal for r in items.where("literal != 0").select("literal").distinct().collect())
    hashes = items.select("h").distinct()
    n_hashes = hashes.count()
    if n_hashes <= BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)
    searched = F.concat(window_hashes(template_words(F.col("text")), window), *(literal_hashes(F.col("text"), n) for n in lengths))
    seen = docs.select("doc_id", row_key(docs).alias("row_key"), F.explode(searched).alias("h"))
    found = seen.join(hashes, "h", "left_semi").distinct()

    totals = items.groupBy("item_id").agg(F.countDistinct("h").alias("n_item"))
    hits = found.join(items.select("item_id", "h").distinct(), "h").groupBy("doc_id", "row_key", "item_id").agg(F.count("*").alias("n_windows"))
    likely = hits.join(totals, "item_id").withColumn("share", F.col("n_windows") / F.col("n_item")).where(F.col("share") >= min_share).drop("n_item")
    likely = stored(spark, likely, "benchmark-candidates")
    return likely.join(slot_consistency(spark, docs, likely, items, totals, window, lengths, min_share), ["row_key", "item_id"]).where(F.col("consistency") >= min_consistency)


def slot_consistency(spark: SparkSession, docs: DataFrame, likely: DataFrame, items: DataFrame, totals: DataFrame, window: int, lengths: list[int], min_share: float) -> DataFrame:
    """Per candidate pair: the best agreement of the values in any one occurrence of the item, or in all of them together.

    Windows at the same distance from their places in the item are one
    occurrence.  Windows with equal values need no further agreement.
    """
    pair = ["row_key", "item_id"]
    pairs = likely.select(*pair).distinct()
    texts = docs.select(row_key(docs).alias("row_key"), "text").join(pairs.select("row_key").distinct(), "row_key", "left_semi").dropDuplicates(["row_key"])
    windows = F.concat("windows", *(as_windows(literal_hashes(F.col("text"), n)) for n in lengths))
    theirs = with_windows(texts, window).select("row_key", F.explode(windows).alias("w")).select("row_key", "w.h", F.col("w.at").alias("place"), "w.values")
    asked = items.select("item_id", "h", "at", F.col("values").alias("asked"))
    both = theirs.join(pairs, "row_key").join(asked, ["item_id", "h"])
    both = stored(spark, both.select(*pair, "h", (F.col("place") - F.col("at")).alias("shift"), "asked", "values"), "benchmark-matches")

    def enough(rows: DataFrame, keys: list[str]) -> DataFrame:
        found = rows.groupBy(*keys).agg(F.countDistinct("h").alias("n"))
        return found.join(totals, "item_id").where(F.col("n") / F.col("n_item") >= min_share).select(*keys)

    one = [*pair, "shift"]
    equal = enough(both.where(F.col("asked") == F.col("values")), pair).withColumn("consistency", F.lit(1.0))
    single = agreement(both.join(enough(both, one), one, "left_semi"), one).select(*pair, "consistency")
    return equal.unionByName(single).unionByName(agreement(both, pair)).groupBy(*pair).agg(F.max("consistency").alias("consistency"))


def agreement(matched: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of matched windows: the share of values whose counterpart is the usual one."""
    counted = matched.select(*keys, F.explode(F.arrays_zip("asked", "values")).alias("v")).groupBy(*keys, "v.asked", "v.values").count()
    usual = counted.groupBy(*keys, "asked").agg(F.max("count").alias("usual"), F.sum("count").alias("all"))
    return usual.groupBy(*keys).agg((F.sum("usual") / F.sum("all")).alias("consistency"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Search every row of ``documents`` for the items of ``benchmark``."""
    return find_leaks(spark, table(spark, root, "documents"), table(spark, root, "benchmark")).drop("row_key")


@carries_other_columns
def drop_leaking_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    leaks = find_leaks(spark, docs, table(spark, root, "benchmark")).select("doc_id", "row_key").distinct()
    keyed = docs.withColumn("row_key", row_key(docs))
    same = keyed["doc_id"].eqNullSafe(leaks["doc_id"]) & (keyed["row_key"] == leaks["row_key"])
    return keyed.join(leaks, same, "left_anti").select(*docs.columns)
