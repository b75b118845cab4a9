"""Applications for the public and for planning: a table that gives no one away, and a forecast per state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import run_dir, table
from tessera.plans.ingest import conformed_load_job
from tessera.sources.sinks import materialize

CELL = ("state", "district", "sub_district", "gender", "age_band")


def counted_rows(conformed: DataFrame) -> DataFrame:
    """Conformed records whose two counts can be used, with their sum ``n_applications``."""
    return conformed.where("n_generated >= 0 and n_rejected >= 0").withColumn("n_applications", F.col("n_generated") + F.col("n_rejected"))


def open_data_release(spark: SparkSession, conformed: DataFrame, path: str, k: int = 10) -> DataFrame:
    """Write identities and rejections by place, gender and age band such that no row stands for fewer than ``k`` applications.

    Smaller cells are merged within their gender and age band: per district,
    then per state, then over all states.  What stays below ``k`` is withheld.
    """
    band = F.when(F.col("age") >= 0, F.least(F.floor(F.col("age") / 10), F.lit(9)).cast("int"))
    sums = [F.sum(c).alias(c) for c in ("n_generated", "n_rejected", "n_applications")]
    small = materialize(spark, counted_rows(conformed).withColumn("age_band", band).groupBy(*CELL).agg(*sums), f"{path}/cells")
    public = None
    for wider in ("sub_district", "district", "state", None):
        big = small.where(F.col("n_applications") >= k)
        public = big if public is None else public.unionByName(big)
        if wider:
            small = small.where(F.col("n_applications") < k).withColumn(wider, F.lit(None).cast("string")).groupBy(*CELL).agg(*sums)
    return materialize(spark, public.select(*CELL, "n_generated", "n_rejected"), f"{path}/public")


def forecast_applications(conformed: DataFrame, states: DataFrame, first_day: date, horizon: int = 31, history: int = 56) -> DataFrame:
    """Expected and actual applications of each state for ``horizon`` days from ``first_day`` on.

    A state is expected to go on as in the ``history`` days before, with the
    weekdays' usual shares, which all states are taken to have in common.
    Days from ``first_day`` on have no influence on the forecast.
    """
    daily = counted_rows(conformed).where(F.col("enrol_day").isNotNull()).groupBy("state", "enrol_day").agg(F.sum("n_applications").alias("n_applications"))
    start = F.lit(first_day)
    past = daily.where(F.col("enrol_day").between(F.date_sub(start, history), F.date_sub(start, 1)))
    level = past.groupBy("state").agg((F.sum("n_applications") / history).alias("level"))
    weekdays = past.groupBy(F.weekday("enrol_day").alias("weekday")).agg(F.sum("n_applications").alias("n"))
    # as if another 500 applications were spread evenly, so that few records don't make a pattern
    usual = weekdays.crossJoin(weekdays.agg(F.sum("n").alias("all"))).select("weekday", ((F.col("n") + 500 / 7) * 7 / (F.col("all") + 500)).alias("factor"))

    days = F.explode(F.sequence(start, F.date_add(start, horizon - 1))).alias("enrol_day")
    asked = states.select("state").distinct().select("state", days).withColumn("weekday", F.weekday("enrol_day"))
    expected = F.coalesce(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return asked.join(level, "state", "left").join(usual, "weekday", "left").join(daily, ["state", "enrol_day"], "left").select(
        "state", "enrol_day", F.coalesce("n_applications", F.lit(0)).alias("n_applications"), expected.alias("forecast")
    )


def open_data_release_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the enrolment feed and write its public table."""
    return open_data_release(spark, conformed_load_job(spark, root), run_dir(spark, "open-data"))


def application_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast December 2026 from the cleaned enrolment feed."""
    return forecast_applications(conformed_load_job(spark, root), table(spark, root, "geo_directory"), date(2026, 12, 1))
