"""Document quality by a sparse ensemble of rules.

A small forest over text statistics proposes rules: each path from a root is a
conjunction of thresholds. A lasso-penalised logistic regression keeps few of them and
weighs them. What remains is one Spark column expression, so scoring never leaves the JVM.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.common import materialise

# Labelled documents that the rules are fitted on, at most.
TRAINING_ROWS = 12_000

TREES, DEPTH, LASSO = 12, 3, 0.001

_SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)")


class Condition(NamedTuple):
    """A threshold on one statistic."""

    statistic: str
    above: bool
    threshold: float


class RuleModel(NamedTuple):
    """Weighted conjunctions of conditions and an intercept, on the logit scale."""

    intercept: float
    rules: list[tuple[frozenset[Condition], float]]


def statistics(text: Column | str) -> dict[str, Column]:
    """Statistics of a whole text by name; all are defined for null and empty texts."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words, lines, chars = F.split(text, r"\s+"), F.split(text, "\n"), F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / chars

    return {
        "words": F.size(words).cast("double"),
        "word_length": chars / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": chars / F.size(lines),
        "upper_case": share(r"\p{Lu}+"),
        "digits": share(r"\p{N}+"),
        "stops": share(r"[.]+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]+"),
    }


def _paths(trees: str, names: list[str]) -> list[frozenset[Condition]]:
    """The distinct conjunctions on the way from a root to any node, in a forest's description."""
    found, path = {}, []
    for line in trees.splitlines():
        if split := _SPLIT.match(line):
            depth = len(split[1])
            path = [x for x in path if x[0] < depth] + [
                (depth, Condition(names[int(split[2])], split[3] == ">", float(split[4])))]
            found[frozenset(condition for _, condition in path)] = None
        elif line.lstrip().startswith("Tree "):
            path = []
    return list(found)


def _holds(rule: frozenset[Condition]) -> Column:
    holds = F.lit(True)
    for name, above, threshold in sorted(rule):
        holds &= F.col(name) > threshold if above else F.col(name) <= threshold
    return holds


def fit_rules(sample: DataFrame) -> RuleModel:
    """Learn from ``sample`` (text, label 0.0 or 1.0). With one label or none, the score is constant."""
    measured = statistics("text")
    rows = materialise(sample.select("label", *(column.alias(name) for name, column in measured.items())).repartition(8))
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(float(20 * (1.0 in counts) - 10 * len(counts)), [])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=5)
    trees = forest.fit(rows.select("label", array_to_vector(F.array(*measured)).alias("features")))
    rules = _paths(trees.toDebugString, list(measured))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False)
    fitted = lasso.fit(rows.select("label", array_to_vector(F.array(
        *(_holds(rule).cast("double") for rule in rules))).alias("features")))
    weights = zip(rules, fitted.coefficients.toArray().tolist(), strict=True)
    return RuleModel(float(fitted.intercept), [(rule, weight) for rule, weight in weights if weight])


def with_quality(docs: DataFrame, model: RuleModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality as column ``name`` (replaced if it is there).

    The statistics pass through a generator of one row. A filter on the score then stays above
    them; pushed below, it would compute them anew for each rule that uses them.
    """
    measured = {f"_stat_{key}": column for key, column in statistics("text").items()}
    logit = F.lit(model.intercept)
    for rule, weight in model.rules:
        holds = _holds(frozenset(x._replace(statistic=f"_stat_{x.statistic}") for x in rule))
        logit += F.when(holds, weight).otherwise(0.0)
    rows = docs.withColumn("_stats", F.struct(*(column.alias(key) for key, column in measured.items())))
    rows = rows.select("*", F.inline(F.array("_stats"))).drop("_stats")
    return rows.withColumn(name, 1 / (1 + F.exp(-logit))).drop(*measured)
