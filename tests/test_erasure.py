"""Erasing devices from the stored log and from the tables built from it."""

from __future__ import annotations

from collections import Counter
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tessera.jobs import main
from tessera.plans import erasure

DEVICE = "STB-07F3A0C9E1"


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    """Lines of a log, with three cases made up for the test: repeated rows, a file without the device, and one of broken lines of it alone."""
    log = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/stb_log_lines.parquet").select("file_name", "line_no", "landed_at", "line").collect()]
    clean = [("other devices.log", *r[1:]) for r in log if DEVICE not in r[3]][:20]
    broken = [("this=device/only.log", n, log[0][2], f"broken ^ {DEVICE}") for n in range(5)]
    return log + log[:30] + clean + broken


@pytest.fixture(scope="module")
def lines(spark, rows):
    return spark.createDataFrame(rows, erasure.LINES)


def test_a_device_goes_from_all_tables_even_after_a_stopped_run(spark, rows, lines, scratch, monkeypatch):
    store = f"{scratch}/store"
    erasure.store_log_files(spark, lines, store)
    assert bag(erasure.current(spark, store, "log")) == Counter(rows)

    with monkeypatch.context() as stopped:
        stopped.setattr(erasure, "_make_visible", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_devices(spark, store, [DEVICE])
    assert bag(erasure.current(spark, store, "log")) == Counter(rows)

    account = {r.file_name: (r.n_removed, r.n_kept) for r in erasure.erase_devices(spark, store, [DEVICE]).collect()}
    assert account == {f: (sum(r[0] == f and DEVICE in r[3] for r in rows), sum(r[0] == f and DEVICE not in r[3] for r in rows)) for f in {r[0] for r in rows}}
    kept = [r for r in rows if DEVICE not in r[3]]
    assert bag(erasure.current(spark, store, "log")) == Counter(kept)
    for name in ("events", "attributes"):
        expected = erasure.TABLES[name](spark.createDataFrame(kept, erasure.LINES))
        assert bag(erasure.current(spark, store, name)) == bag(expected)

    # whatever still names the device lies in a folder that is listed for deletion; the untouched file is not listed
    listed = {r.folder for r in erasure.superseded_folders(spark, store).collect()}
    stored = spark.read.parquet(f"{store}/log").withColumn("path", F.input_file_name())
    folder = lambda r: unquote(r.path).removeprefix("file://").rsplit("/", 1)[0]
    found = stored.select("path", "file_name", F.col("line").contains(DEVICE).alias("named")).distinct().collect()
    assert any(r.named for r in found)
    assert {folder(r) for r in found if r.named} <= listed
    assert not {folder(r) for r in found if r.file_name == "other devices.log"} & listed

    # neither a second erasure nor loading the files again changes anything
    assert erasure.erase_devices(spark, store, [DEVICE]).agg(F.sum("n_removed")).first()[0] == 0
    erasure.store_log_files(spark, lines, store)
    assert bag(erasure.current(spark, store, "log")) == Counter(kept)


def test_commands(spark, lines, scratch):
    lines.write.parquet(f"{scratch}/lines")
    main(["store-log-files", "--lines", f"{scratch}/lines", "--store", f"{scratch}/store"])
    main(["erase-devices", "--store", f"{scratch}/store", "--out", f"{scratch}/out", "--devices", DEVICE, "STB-other"])
    assert spark.read.parquet(f"{scratch}/out/account").where("n_removed > 0").count() > 0
    assert spark.read.parquet(f"{scratch}/out/superseded").count() > 0


def test_odd_requests(spark, lines, scratch):
    for names in ([], [""], [DEVICE, " "]):
        with pytest.raises(ValueError, match="blank name"):
            erasure.erase_devices(spark, f"{scratch}/store", names)
    erasure.store_log_files(spark, lines.limit(0), f"{scratch}/store")
    assert erasure.erase_devices(spark, f"{scratch}/store", [DEVICE]).count() == 0
    assert erasure.superseded_folders(spark, f"{scratch}/store").count() == 0
