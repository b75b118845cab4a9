"""Turn raw documents into a training corpus.

The stages run in order.  Each gets the documents that the one before kept,
and its result is written to the shared folder and read again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.catalog import table
from tessera.llm.common import stored
from tessera.llm.decontamination import drop_leaking_documents
from tessera.llm.mixing import sample_mix
from tessera.llm.near_duplicates import keep_one_of_each_group
from tessera.llm.quality_rules import keep_good_documents
from tessera.llm.repeated_text import without_repeated_passages

#: Name and function of every stage; a function takes the session, the documents and the folder of the tables.
STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark leaks", drop_leaking_documents),
    ("mixing", sample_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the table ``documents`` under ``root`` and return the corpus."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
