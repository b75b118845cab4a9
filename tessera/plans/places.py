"""Suggest corrections for places that the master directory does not know as delivered.

A misspelt name is within a few edits of the right one.  Two texts that are at
most ``k`` edits apart have a text in common that each reaches by deleting at
most ``k`` characters.  So both sides are indexed by their shortened texts and
joined on these: only places that share one are compared, never all pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.plans.ingest import BLANKS, geo_conformance_job

PLACE = ("state", "district", "sub_district", "pin_code")
#: The column by which a place is looked up: the first of these that is filled in.
LOOKED_UP = ("sub_district", "pin_code", "district", "state")


def plain(c: Column | str) -> Column:
    """Text as it is compared: trimmed, in lower case, '' for NULL."""
    return F.lower(F.btrim(F.coalesce(c, F.lit("")), F.lit(BLANKS)))


def shortened(text: Column, deletions: int) -> Column:
    """All texts that ``text`` becomes by deleting at most ``deletions`` characters, itself included."""
    def without_one(s: Column) -> Column:
        places = F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(s.substr(F.lit(1), i - 1), s.substr(i + 1, F.length(s))))

    found = step = F.array(text)
    for _ in range(deletions):
        step = F.array_distinct(F.flatten(F.transform(step, without_one)))
        found = F.array_union(found, step)
    return found


def repair_places(places: DataFrame, directory: DataFrame, max_distance: int = 2) -> DataFrame:
    """``places`` with the one directory row that is clearly nearest: ``to_<column>`` and its ``distance``.

    The distance is the number of edits over all four columns; columns that are
    not filled in cost nothing.  Nothing is suggested beyond ``max_distance``
    or where two rows are equally near.
    """
    known = directory.select(*(F.col(c).alias(f"to_{c}") for c in PLACE), *(plain(c).alias(f"_to_{c}") for c in PLACE))
    longest = known.agg(*(F.coalesce(F.max(F.length(f"_to_{c}")), F.lit(0)) for c in PLACE)).first()
    asked = places.select(*PLACE, *(plain(c).alias(f"_{c}") for c in PLACE))
    # longer texts than these are out of reach, and would have very many shortened forms
    asked = asked.where(reduce(and_, (F.length(f"_{c}") <= n + max_distance for c, n in zip(PLACE, longest))))

    by = F.coalesce(*(F.when(F.col(f"_{c}") != "", F.lit(c)) for c in LOOKED_UP), F.lit(""))
    text = F.coalesce(*(F.when(F.col(f"_{c}") != "", F.col(f"_{c}")) for c in LOOKED_UP), F.lit(""))
    queries = asked.select("*", by.alias("by"), F.explode(shortened(text, max_distance)).alias("key"))
    entries = F.array(*(F.struct(F.lit(c).alias("by"), shortened(F.col(f"_to_{c}"), max_distance).alias("keys")) for c in LOOKED_UP), F.struct(F.lit("").alias("by"), F.array(F.lit("")).alias("keys")))
    index = known.select("*", F.explode(entries).alias("e")).select(*known.columns, "e.by", F.explode("e.keys").alias("key"))

    pairs = queries.join(index, ["by", "key"]).drop("by", "key").distinct()
    edits = reduce(add, (F.when(F.col(f"_{c}") == "", 0).otherwise(F.levenshtein(f"_{c}", f"_to_{c}")) for c in PLACE))
    near = pairs.withColumn("distance", edits).where(F.col("distance") <= max_distance)
    ranked = near.groupBy(*PLACE, "distance").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*(f"to_{c}" for c in PLACE))).alias("to"))
    best = ranked.groupBy(*(F.col(c).alias(f"_{c}") for c in PLACE)).agg(F.min(F.struct("distance", "n", "to")).alias("best")).where("best.n = 1")
    same = reduce(and_, (places[c].eqNullSafe(best[f"_{c}"]) for c in PLACE))
    return places.join(best, same, "left").select(*places.columns, *(F.col(f"best.to.to_{c}").alias(f"to_{c}") for c in PLACE), F.col("best.distance").cast("int").alias("distance"))


def place_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Suggest corrections for the places of the enrolment feed that do not conform."""
    return repair_places(geo_conformance_job(spark, root).drop("reason"), table(spark, root, "geo_directory"))
