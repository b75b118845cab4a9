"""Score documents for quality with a sparse ensemble of rules.

Small trees are grown over text statistics of the labelled documents.  Every
path from a root to a leaf is a rule: a conjunction of comparisons, such as
"few symbols and many distinct words".  A logistic regression with a lasso
penalty weighs the rules and drops most of them; what is left is compiled into
one Spark column expression that scores any number of documents.

Defined results: null and blank texts have all counts 0 and are scored like
others; without labels of both kinds, or if no statistic tells the labelled
texts apart, every score is the share of good labels, or 0.5 without any;
repeated rows score alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from functools import reduce
from math import log
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import stored
from tessera.llm.labels import held_out, learning_labels
from tessera.llm.quality_rules import text_counts

#: One comparison: statistic, whether it is at most the bound, and the bound.
Comparison = tuple[str, bool, float]
Rule = frozenset[Comparison]


def statistics() -> dict[str, Column]:
    """The statistics that rules compare, from the counts of a text."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "capitals": F.col("n_capitals") / chars,
        "repeated": F.col("n_repeat_words") / words,
        "distinct": F.col("n_distinct") / words,
        "dup_lines": F.col("n_dup_lines").cast("double"),
    }


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The paths of the trees in a model's description; conditions are indented by their depth."""
    rules: set[Rule] = set()
    path: list[tuple[int, Comparison]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if found := re.search(r"\(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[1])], found[2] == "<=", float(found[3])))]
        elif "Predict" in line:
            rules.add(frozenset(c for d, c in path if d < depth))
        else:
            path = []
    return rules - {frozenset()}


def applies(rule: Rule) -> Column:
    """Whether a row fulfils every comparison of a rule."""
    return reduce(and_, (F.col(name) <= bound if at_most else F.col(name) > bound for name, at_most, bound in sorted(rule)))


def rule_score(weights: dict[Rule, float], base: float) -> Column:
    """The ensemble as one expression over the statistics."""
    total = reduce(add, (F.when(applies(rule), w).otherwise(0.0) for rule, w in weights.items()), F.lit(base))
    return 1 / (1 + F.exp(-total))


def train_rules(rows: DataFrame, *, trees: int = 20, depth: int = 3, lasso: float = 0.001) -> tuple[dict[Rule, float], float]:
    """Weights of the rules that survive the lasso, and the base score, from rows with statistics and a ``label``."""
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return {}, 0.0 if not sizes else 30.0 if 1.0 in sizes else -30.0
    names = list(statistics())
    vectors = rows.select("label", *names, array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names), key=sorted)
    if not rules:
        return {}, log(sizes[1.0] / sizes[0.0])
    met = rows.select("label", array_to_vector(F.array(*(applies(r).cast("double") for r in rules))).alias("features"))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False).fit(met)
    return {r: float(w) for r, w in zip(rules, fit.coefficients) if w}, float(fit.intercept)


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, *, threshold: float = 0.7) -> DataFrame:
    """Learn from the documents in ``labels`` (``doc_id``, ``label``) and score all of ``docs``."""
    rows = text_counts(docs.select("doc_id", "text")).select("doc_id", *(v.alias(k) for k, v in statistics().items()))
    rows = stored(spark, rows, "quality-statistics")
    learning = stored(spark, rows.join(labels, "doc_id").drop("doc_id"), "quality-learning")
    score = rule_score(*train_rules(learning))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learn from ``labels.quality`` and score every row of ``documents``."""
    return score_quality(spark, table(spark, root, "documents"), learning_labels(table(spark, root, "labels"), "quality"))
