"""What every stage of the corpus pipeline owes its documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_leaking_documents
from tessera.llm.mixing import sample_mix
from tessera.llm.near_duplicates import keep_one_of_each_group
from tessera.llm.quality_rules import keep_good_documents
from tessera.llm.repeated_text import without_repeated_passages

STAGES = [keep_good_documents, keep_one_of_each_group, without_repeated_passages, drop_leaking_documents, sample_mix]
#: Names that stages use for columns of their own.
CLASHING = ["row_key", "doc", "tag", "kept", "spans", "n_bytes", "copies", "copy", "words", "o0", "a.b", "back`tick"]


@pytest.mark.parametrize("stage", STAGES, ids=lambda s: s.__name__)
def test_extra_columns_pass_unchanged(spark, documents, tmp_path, stage):
    spark.createDataFrame([(1, "never found in any of these texts at all, not once")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(30)) + "."
    docs = documents([(i, prose()) for i in range(12)])
    docs = docs.select("*", *(F.concat(F.lit(f"{i}-"), "doc_id").alias(c) for i, c in enumerate(CLASHING)))
    kept = stage(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows
    assert all(list(r)[5:] == [f"{i}-{r.doc_id}" for i in range(len(CLASHING))] for r in rows)
