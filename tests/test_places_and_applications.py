"""Place repair, the public table and the forecast against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans.applications import application_forecast_job, counted_rows, forecast_applications, open_data_release
from tessera.plans.ingest import conformed_load_job
from tessera.plans.places import PLACE, repair_places

PLACES = ", ".join(f"{c} string" for c in PLACE)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggestion(place: tuple, directory: list[tuple]) -> tuple:
    clean = lambda t: (t or "").strip(" \t\n\x0b\f\r").lower()
    scored = sorted((sum(edits(clean(a), clean(b)) if clean(a) else 0 for a, b in zip(place, row)), row) for row in directory)
    if scored[0][0] > 2 or (len(scored) > 1 and scored[1][0] == scored[0][0]):
        return (None,) * 5
    return (*scored[0][1], scored[0][0])


def test_repairs_equal_those_of_a_plain_comparison(spark, data_dir):
    directory = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/geo_directory.parquet").select(*PLACE).limit(150).collect()]
    rng = random.Random(5)

    def damaged(text: str) -> str | None:
        if rng.random() < 0.15:
            return rng.choice((None, "", " "))
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            i = rng.randrange(len(text) + 1)
            text = rng.choice((text[:i] + text[i + 1 :], text[:i] + "é" + text[i:], text[:i] + "x" + text[i + 1 :], text.upper(), f" {text}\t"))
        return text

    places = {tuple(damaged(t) for t in rng.choice(directory)) for _ in range(400)}
    places |= {(None,) * 4, ("", None, " ", ""), ("x" * 30_000, *directory[0][1:]), (None, None, None, directory[3][3])}
    rows = [(*p, i) for i, p in enumerate(sorted(places, key=str))]
    found = repair_places(spark.createDataFrame(rows, f"{PLACES}, n_rows long"), spark.createDataFrame(directory, PLACES)).collect()
    assert len(found) == len(rows)
    assert {r.n_rows: tuple(r)[5:] for r in found} == {n: suggestion(tuple(p), directory) if len(p[0] or "") < 1000 else (None,) * 5 for *p, n in rows}


def test_no_public_figure_stands_for_fewer_than_k(spark, scratch):
    rng = random.Random(6)
    rows = []
    for i in range(800):
        state = rng.choice("ABC")
        district = f"{state}{rng.randrange(3)}"
        rows.append((state, district, f"{district}-{rng.randrange(4)}", rng.choice(("M", "F", "F", None)), rng.choice((None, -1, 7, 35, 36, 104)), rng.choice((0, 1, 1, 2, None, -3)), rng.choice((0, 0, 1))))
    frame = spark.createDataFrame(rows, "state string, district string, sub_district string, gender string, age int, n_generated long, n_rejected long")
    found = {tuple(r)[:5]: tuple(r)[5:] for r in open_data_release(spark, frame, scratch).collect()}

    cells = defaultdict(Counter)
    for state, district, sub, gender, age, generated, rejected in rows:
        if generated is not None and generated >= 0:
            band = None if age is None or age < 0 else min(age // 10, 9)
            cells[state, district, sub, gender, band].update(g=generated, r=rejected)
    expected = {}
    for blank in (2, 1, 0, None):
        wider = defaultdict(Counter)
        for key, n in cells.items():
            if n["g"] + n["r"] >= 10:
                expected[key] = (n["g"], n["r"])
            elif blank is not None:
                wider[tuple(None if i == blank else v for i, v in enumerate(key))].update(n)
        cells = wider
    assert found == expected
    assert {sum(v is None for v in k[:3]) for k in found} >= {0, 1}


def test_forecasts_are_no_worse_than_the_mean_and_see_no_later_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = application_forecast_job(spark, root).toPandas()
    conformed = conformed_load_job(spark, root)
    first = dt.date(2026, 12, 1)
    past = counted_rows(conformed).where(F.col("enrol_day").between(first - dt.timedelta(56), first - dt.timedelta(1)))
    mean = {r.state: r.n / 56 for r in past.groupBy("state").agg(F.sum("n_applications").alias("n")).collect()}
    plain = ((rows.state.map(mean).fillna(0) - rows.n_applications) ** 2).sum()
    assert ((rows.forecast - rows.n_applications) ** 2).sum() <= 1.05 * plain
    assert len(rows) == 31 * rows.state.nunique()
    states = spark.read.parquet(f"{root}/geo_directory.parquet")
    earlier = forecast_applications(conformed.where(F.col("enrol_day") < first), states, first).toPandas()
    key = ["state", "enrol_day"]
    assert earlier.sort_values(key).forecast.tolist() == pytest.approx(rows.sort_values(key).forecast.tolist())
    assert earlier.n_applications.sum() == 0
