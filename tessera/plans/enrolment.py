"""Enrolment reports.

Each report takes the typed enrolment table (see
:func:`tessera.sources.enrolment.type_enrolments`) and returns a DataFrame;
none of them runs an action.  Text columns are compared exactly, so case
and white space count and NULL is a group of its own unless a report says
otherwise.  "Count of rows" and "sum of a count column" are kept apart:
one row is one enrolment record, which carries counts of people.

The ``*_job`` functions at the end bind each report to the tables stored
under a root folder, with the default parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.functions.dates import enrol_day
from tessera.functions.numbers import pct
from tessera.operators.ranking import ranking_order, top_k, top_n_per_group
from tessera.operators.shares import gender_shares, gender_sum, gender_totals, share_of_total
from tessera.schemas import ENROLMENT_COLUMNS, FEMALE, MALE
from tessera.sources.enrolment import type_enrolments

# Default state lists of the rejection reports.
REJECTION_STATES = ("Avanti Pradesh", "Korwal")
DISTRICT_STATES = ("Vindhara", "Sunderkot", "Kalinjar Hills")


def _applications() -> F.Column:
    # a row with either count NULL, or a total past 64 bits, adds nothing
    return F.try_add("n_generated", "n_rejected")


# --- core reports ---------------------------------------------------------


def latest_per_agency(enrolments: DataFrame, n: int = 25) -> DataFrame:
    """For each agency (NULL one group), the n rows with the greatest date text.

    Dates compare as text, NULLs last; ties go by the other twelve columns
    ascending, NULLs last.
    """
    others = [c for c in ENROLMENT_COLUMNS if c not in ("agency", "enrol_date")]
    order = [F.col("enrol_date").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in others]]
    return top_n_per_group(enrolments.select(*ENROLMENT_COLUMNS), ["agency"], order, n)


def registrar_counts(enrolments: DataFrame) -> DataFrame:
    """Rows per registrar."""
    return enrolments.groupBy("registrar").agg(F.count(F.lit(1)).alias("n_rows"))


def geo_counts(enrolments: DataFrame) -> DataFrame:
    """Per (state, district): rows with a state, distinct districts (0 or 1) and distinct sub-districts.

    The district is part of the key, so its distinct count follows from the
    key itself; only the sub-district needs a distinct count.
    """
    return enrolments.groupBy("state", "district").agg(
        F.count("state").alias("n_rows"),
        F.count_distinct("sub_district").alias("n_sub_districts"),
    ).select(
        "state",
        "district",
        "n_rows",
        F.when(F.col("district").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n_districts"),
        "n_sub_districts",
    )


def gender_rows_by_state(enrolments: DataFrame) -> DataFrame:
    """Rows with gender exactly 'M' and exactly 'F' per state."""
    return enrolments.groupBy("state").agg(
        F.count_if(F.col("gender") == MALE).alias("male_rows"),
        F.count_if(F.col("gender") == FEMALE).alias("female_rows"),
    )


def agencies_by_state(enrolments: DataFrame) -> DataFrame:
    """Sorted distinct agencies per state, states ascending with NULL first.

    Sets are built partially in every task; a state's set is bounded by the
    number of agencies, not by its rows.
    """
    return (
        enrolments.groupBy("state")
        .agg(F.sort_array(F.collect_set("agency")).alias("agencies"))
        .orderBy(F.col("state").asc_nulls_first())
    )


def generated_by_state(enrolments: DataFrame) -> DataFrame:
    """Identities generated per state."""
    return enrolments.groupBy("state").agg(F.try_sum("n_generated").alias("n_generated"))


def top_states_generated(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """The k states with the most identities generated."""
    return top_k(generated_by_state(enrolments), "n_generated", ["state"], k)


def top_agencies_generated(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """The k agencies with the most identities generated."""
    sums = enrolments.groupBy("agency").agg(F.try_sum("n_generated").alias("n_generated"))
    return top_k(sums, "n_generated", ["agency"], k)


def contact_coverage(enrolments: DataFrame) -> DataFrame:
    """All rows, and rows with a non-zero mobile count, e-mail count and both."""
    mobile = F.col("n_mobile") != 0
    email = F.col("n_email") != 0
    return enrolments.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(mobile).alias("with_mobile"),
        F.count_if(email).alias("with_email"),
        F.count_if(mobile & email).alias("with_both"),
    )


def top_states_applications(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """The k states with the most applications (generated plus rejected, added per row)."""
    sums = enrolments.groupBy("state").agg(F.try_sum(_applications()).alias("n_applications"))
    return top_k(sums, "n_applications", ["state"], k)


def mobile_rate_by_age(enrolments: DataFrame) -> DataFrame:
    """Per typed age: summed mobile count as a percentage of rows (can exceed 100)."""
    return enrolments.groupBy("age").agg(
        pct(F.try_sum("n_mobile"), F.count(F.lit(1))).alias("mobile_pct")
    )


def distinct_pin_codes(enrolments: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pin codes."""
    return enrolments.agg(F.count_distinct("pin_code").alias("n_pin_codes"))


def rejected_in_states(enrolments: DataFrame, states: Sequence[str] = REJECTION_STATES) -> DataFrame:
    """Rejections per listed state (exact names); absent states give no row."""
    return (
        enrolments.where(F.col("state").isin(list(states)))
        .groupBy("state")
        .agg(F.try_sum("n_rejected").alias("n_rejected"))
    )


def generated_by_state_gender(enrolments: DataFrame) -> DataFrame:
    """Identities generated for 'M' and for 'F' per state."""
    return enrolments.groupBy("state").agg(
        gender_sum("n_generated", MALE).alias("male_generated"),
        gender_sum("n_generated", FEMALE).alias("female_generated"),
    )


def _top_share(
    shares: DataFrame, keys: Sequence[str], lead: str, other: str, k: int
) -> DataFrame:
    kept = shares.where(F.col(lead) > F.col(other))
    return top_k(kept.select(*keys, lead), lead, keys, k)


def top_male_share_states(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """The k states with the highest male share of identities, where males outnumber females."""
    shares = gender_shares(enrolments, ["state"], "n_generated")
    return _top_share(shares, ["state"], "male_pct", "female_pct", k)


def top_female_share_states(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """The k states with the highest female share of identities, where females outnumber males."""
    shares = gender_shares(enrolments, ["state"], "n_generated")
    return _top_share(shares, ["state"], "female_pct", "male_pct", k)


def district_rejections(enrolments: DataFrame, states: Sequence[str] = DISTRICT_STATES) -> DataFrame:
    """Rejections per district name in the listed states: total, male and female.

    Districts are grouped by name alone, so namesakes in different listed
    states merge.
    """
    totals = gender_totals(
        enrolments.where(F.col("state").isin(list(states))), ["district"], "n_rejected"
    )
    return totals.select(
        "district",
        F.col("total").alias("n_rejected"),
        F.col("male").alias("male_rejected"),
        F.col("female").alias("female_rejected"),
    )


def top_female_rejection_districts(
    enrolments: DataFrame, states: Sequence[str] = DISTRICT_STATES, k: int = 3
) -> DataFrame:
    """Across the listed states, the k districts with the highest female share of rejections."""
    shares = gender_shares(enrolments.where(F.col("state").isin(list(states))), ["district"], "n_rejected")
    return _top_share(shares, ["district"], "female_pct", "male_pct", k)


def top_male_rejection_districts(
    enrolments: DataFrame, states: Sequence[str] = DISTRICT_STATES, k: int = 3
) -> DataFrame:
    """Across the listed states, the k districts with the highest male share of rejections."""
    shares = gender_shares(enrolments.where(F.col("state").isin(list(states))), ["district"], "n_rejected")
    return _top_share(shares, ["district"], "male_pct", "female_pct", k)


def top_ages_generated_share(enrolments: DataFrame, k: int = 10) -> DataFrame:
    """The k ages with the most identities, each as a percentage of all identities generated.

    The grand total is taken over all ages before the top k are cut.
    """
    per_age = enrolments.groupBy("age").agg(F.try_sum("n_generated").alias("s"))
    shared = share_of_total(per_age, "s", "generated_pct")
    return top_k(shared, "s", ["age"], k).select("age", "generated_pct")


def generated_by_state_preview(enrolments: DataFrame, n: int = 2) -> DataFrame:
    """Any n rows of :func:`generated_by_state`, for a quick look."""
    return generated_by_state(enrolments).limit(n)


# --- further reports ------------------------------------------------------


def geo_hierarchy(enrolments: DataFrame) -> DataFrame:
    """Distinct states, districts and sub-districts per district (level 0), per state (1) and overall (3).

    Districts and sub-districts are counted by their full key path, so
    namesakes in different states count apart.  The rows are reduced once
    to their distinct (state, district, sub_district) paths, which the
    geography bounds; each level is then counted from the level below it,
    so the feed is read and shuffled once.
    """
    paths = enrolments.select("state", "district", "sub_district").distinct()
    has_state = F.col("state").isNotNull()
    has_district = has_state & F.col("district").isNotNull()
    by_district = paths.groupBy("state", "district").agg(
        F.count_if(has_district & F.col("sub_district").isNotNull()).alias("n_sub_districts")
    ).select(
        F.lit(0).alias("level"),
        "state",
        "district",
        has_state.cast("bigint").alias("n_states"),
        has_district.cast("bigint").alias("n_districts"),
        "n_sub_districts",
    )
    by_state = by_district.groupBy("state").agg(
        F.sum("n_districts").alias("n_districts"), F.sum("n_sub_districts").alias("n_sub_districts")
    ).select(
        F.lit(1).alias("level"),
        "state",
        F.lit(None).cast("string").alias("district"),
        has_state.cast("bigint").alias("n_states"),
        "n_districts",
        "n_sub_districts",
    )
    overall = by_state.agg(
        F.sum("n_states").alias("n_states"),
        F.sum("n_districts").alias("n_districts"),
        F.sum("n_sub_districts").alias("n_sub_districts"),
    ).select(
        F.lit(3).alias("level"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("district"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_states", "n_districts", "n_sub_districts")],
    )
    return by_district.unionByName(by_state).unionByName(overall)


def top_districts_applications(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """The k (state, district) pairs with the most applications."""
    sums = enrolments.groupBy("state", "district").agg(F.try_sum(_applications()).alias("n_applications"))
    return top_k(sums, "n_applications", ["state", "district"], k)


def age_mobile_corr(enrolments: DataFrame) -> DataFrame:
    """Pearson r of age and the 0/1 flag "a mobile number was given", over rows with both.

    Computed as population covariance over the product of population
    deviations.  A constant column gives NULL; its smallest and largest value
    tell it apart, because a deviation merged from several tasks may not be
    exactly 0.
    """
    rows = enrolments.where(F.col("age").isNotNull() & F.col("n_mobile").isNotNull()).select(
        F.col("age").cast("double").alias("x"),
        F.when(F.col("n_mobile") != 0, 1.0).otherwise(0.0).alias("y"),
    )
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.when(
            (F.min("x") < F.max("x")) & (F.min("y") < F.max("y")),
            F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")),
        ).alias("pearson_r"),
    )


def _rejection_share_by_state(
    enrolments: DataFrame, states: DataFrame, gender: str, out: str, n: int
) -> DataFrame:
    # the state list is a top-k result, at most k rows
    rows = enrolments.join(F.broadcast(states.select("state")), "state", "left_semi")
    sums = rows.groupBy("state", "district").agg(
        F.try_sum("n_rejected").alias("total"), gender_sum("n_rejected", gender).alias("part")
    )
    shares = sums.select("state", "district", pct("part", "total").alias(out)).where(F.col(out).isNotNull())
    order = ranking_order(out, ["district"])
    return top_n_per_group(shares, ["state"], order, n, rank_col="rnk").select(
        "state", "district", out, F.col("rnk").cast("int").alias("rnk")
    )


def female_rejection_by_state(enrolments: DataFrame, k: int = 3, n: int = 3) -> DataFrame:
    """In each of the top k male-share states, the n districts with the highest female share of rejections."""
    states = top_male_share_states(enrolments, k)
    return _rejection_share_by_state(enrolments, states, FEMALE, "female_pct", n)


def male_rejection_by_state(enrolments: DataFrame, k: int = 3, n: int = 3) -> DataFrame:
    """In each of the top k female-share states, the n districts with the highest male share of rejections."""
    states = top_female_share_states(enrolments, k)
    return _rejection_share_by_state(enrolments, states, MALE, "male_pct", n)


def acceptance_by_age_bucket(enrolments: DataFrame, buckets: int = 10) -> DataFrame:
    """Acceptance percentage of applications per ten-year age bucket, the last bucket open-ended."""
    bucket = F.least(F.floor(F.col("age") / 10) + 1, F.lit(buckets)).cast("int")
    sums = (
        enrolments.where(F.col("age") >= 0)
        .groupBy(bucket.alias("bucket"))
        .agg(F.try_sum("n_generated").alias("n_generated"), F.try_sum("n_rejected").alias("n_rejected"))
    )
    return sums.withColumn(
        "acceptance_pct", pct("n_generated", F.col("n_generated") + F.col("n_rejected"))
    )


def gender_shares_all_states(enrolments: DataFrame) -> DataFrame:
    """Male and female shares of identities generated for every non-NULL state."""
    return gender_shares(enrolments, ["state"], "n_generated").withColumnRenamed(
        "total", "total_generated"
    )


def district_rejection_shares(enrolments: DataFrame) -> DataFrame:
    """Male and female shares of rejections per (state, district), both non-NULL."""
    return gender_shares(enrolments, ["state", "district"], "n_rejected").withColumnRenamed(
        "total", "n_rejected"
    )


def state_rejection_rate(enrolments: DataFrame) -> DataFrame:
    """Identities generated, rejections and the rejection percentage per state."""
    sums = enrolments.groupBy("state").agg(
        F.try_sum("n_generated").alias("n_generated"), F.try_sum("n_rejected").alias("n_rejected")
    )
    return sums.withColumn(
        "rejection_pct", pct("n_rejected", F.col("n_generated") + F.col("n_rejected"))
    )


def agency_top_states(enrolments: DataFrame, n: int = 3) -> DataFrame:
    """For each agency, its n states with the most identities generated."""
    sums = (
        enrolments.where(F.col("agency").isNotNull() & F.col("state").isNotNull())
        .groupBy("agency", "state")
        .agg(F.try_sum("n_generated").alias("n_generated"))
    )
    ranked = top_n_per_group(sums, ["agency"], ranking_order("n_generated", ["state"]), n, rank_col="rnk")
    return ranked.select("agency", "state", "n_generated", F.col("rnk").cast("int").alias("rnk"))


def daily_volume_by_state(enrolments: DataFrame) -> DataFrame:
    """Rows, identities and rejections per (calendar day, state); unreadable dates form the NULL day."""
    return enrolments.groupBy(enrol_day("enrol_date").alias("enrol_day"), "state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.try_sum("n_generated").alias("n_generated"),
        F.try_sum("n_rejected").alias("n_rejected"),
    )


def registrar_agency_counts(enrolments: DataFrame) -> DataFrame:
    """Rows and identities generated per (registrar, agency)."""
    return enrolments.groupBy("registrar", "agency").agg(
        F.count(F.lit(1)).alias("n_rows"), F.try_sum("n_generated").alias("n_generated")
    )


def distinct_pin_codes_approx(enrolments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pin codes from a HyperLogLog++ sketch of bounded size."""
    return enrolments.agg(
        F.approx_count_distinct("pin_code", rsd).cast("double").alias("n_pin_codes_est")
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Delivered rows that occur more than once, all columns equal, with their number of copies."""
    cols = raw.columns
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def delivery_lag(raw: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per delivered-file date: rows, rows with a readable record date, rows delivered late, largest lag.

    The file date is the ``yyyy-MM-dd`` folder of ``source_file``
    (``enrol/<file date>/...``); the lag is the number of days from the
    record's date to it.  A row is late when its lag exceeds
    ``late_after_days``.  Files whose name carries no date form the NULL group.
    """
    file_day = F.try_to_date(
        F.regexp_extract("source_file", r"^enrol/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd"
    )
    lag = F.datediff(F.col("file_day"), F.col("record_day"))
    rows = raw.select(file_day.alias("file_day"), enrol_day("enrol_date").alias("record_day"))
    return rows.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("record_day").alias("n_dated"),
        F.count_if(lag > late_after_days).alias("n_late"),
        F.max(lag).alias("max_lag_days"),
    )


# --- jobs over stored tables -----------------------------------------------------


def raw_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """The enrolment feed as delivered: 13 text columns and ``source_file``."""
    return table(spark, root, "enrolment_rows")


def typed_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """The typed enrolment table built from the delivered feed."""
    return type_enrolments(raw_enrolments(spark, root))


def latest_per_agency_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`latest_per_agency` on the tables stored under ``root``."""
    return latest_per_agency(typed_enrolments(spark, root))


def registrar_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`registrar_counts` on the tables stored under ``root``."""
    return registrar_counts(typed_enrolments(spark, root))


def geo_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`geo_counts` on the tables stored under ``root``."""
    return geo_counts(typed_enrolments(spark, root))


def gender_rows_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`gender_rows_by_state` on the tables stored under ``root``."""
    return gender_rows_by_state(typed_enrolments(spark, root))


def agencies_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`agencies_by_state` on the tables stored under ``root``."""
    return agencies_by_state(typed_enrolments(spark, root))


def top_states_generated_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_states_generated` on the tables stored under ``root``."""
    return top_states_generated(typed_enrolments(spark, root))


def top_agencies_generated_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_agencies_generated` on the tables stored under ``root``."""
    return top_agencies_generated(typed_enrolments(spark, root))


def contact_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`contact_coverage` on the tables stored under ``root``."""
    return contact_coverage(typed_enrolments(spark, root))


def top_states_applications_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_states_applications` on the tables stored under ``root``."""
    return top_states_applications(typed_enrolments(spark, root))


def generated_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`generated_by_state` on the tables stored under ``root``."""
    return generated_by_state(typed_enrolments(spark, root))


def generated_by_state_preview_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`generated_by_state_preview` on the tables stored under ``root``."""
    return generated_by_state_preview(typed_enrolments(spark, root))


def mobile_rate_by_age_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`mobile_rate_by_age` on the tables stored under ``root``."""
    return mobile_rate_by_age(typed_enrolments(spark, root))


def distinct_pin_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`distinct_pin_codes` on the tables stored under ``root``."""
    return distinct_pin_codes(typed_enrolments(spark, root))


def distinct_pin_codes_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`distinct_pin_codes_approx` on the tables stored under ``root``."""
    return distinct_pin_codes_approx(raw_enrolments(spark, root))


def rejected_in_states_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`rejected_in_states` on the tables stored under ``root``."""
    return rejected_in_states(typed_enrolments(spark, root))


def generated_by_state_gender_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`generated_by_state_gender` on the tables stored under ``root``."""
    return generated_by_state_gender(typed_enrolments(spark, root))


def top_male_share_states_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_male_share_states` on the tables stored under ``root``."""
    return top_male_share_states(typed_enrolments(spark, root))


def top_female_share_states_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_female_share_states` on the tables stored under ``root``."""
    return top_female_share_states(typed_enrolments(spark, root))


def district_rejections_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`district_rejections` on the tables stored under ``root``."""
    return district_rejections(typed_enrolments(spark, root))


def top_female_rejection_districts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_female_rejection_districts` on the tables stored under ``root``."""
    return top_female_rejection_districts(typed_enrolments(spark, root))


def top_male_rejection_districts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_male_rejection_districts` on the tables stored under ``root``."""
    return top_male_rejection_districts(typed_enrolments(spark, root))


def top_ages_generated_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_ages_generated_share` on the tables stored under ``root``."""
    return top_ages_generated_share(typed_enrolments(spark, root))


def geo_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`geo_hierarchy` on the tables stored under ``root``."""
    return geo_hierarchy(raw_enrolments(spark, root))


def top_districts_applications_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_districts_applications` on the tables stored under ``root``."""
    return top_districts_applications(typed_enrolments(spark, root))


def age_mobile_corr_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`age_mobile_corr` on the tables stored under ``root``."""
    return age_mobile_corr(typed_enrolments(spark, root))


def female_rejection_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`female_rejection_by_state` on the tables stored under ``root``."""
    return female_rejection_by_state(typed_enrolments(spark, root))


def male_rejection_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`male_rejection_by_state` on the tables stored under ``root``."""
    return male_rejection_by_state(typed_enrolments(spark, root))


def acceptance_by_age_bucket_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`acceptance_by_age_bucket` on the tables stored under ``root``."""
    return acceptance_by_age_bucket(typed_enrolments(spark, root))


def gender_shares_all_states_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`gender_shares_all_states` on the tables stored under ``root``."""
    return gender_shares_all_states(typed_enrolments(spark, root))


def district_rejection_shares_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`district_rejection_shares` on the tables stored under ``root``."""
    return district_rejection_shares(typed_enrolments(spark, root))


def state_rejection_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`state_rejection_rate` on the tables stored under ``root``."""
    return state_rejection_rate(typed_enrolments(spark, root))


def agency_top_states_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`agency_top_states` on the tables stored under ``root``."""
    return agency_top_states(typed_enrolments(spark, root))


def daily_volume_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`daily_volume_by_state` on the tables stored under ``root``."""
    return daily_volume_by_state(typed_enrolments(spark, root))


def registrar_agency_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`registrar_agency_counts` on the tables stored under ``root``."""
    return registrar_agency_counts(typed_enrolments(spark, root))


def duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`duplicate_rows` on the tables stored under ``root``."""
    return duplicate_rows(raw_enrolments(spark, root))


def delivery_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`delivery_lag` on the tables stored under ``root``."""
    return delivery_lag(raw_enrolments(spark, root))
