"""Score text quality with a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.labelled import labelled_sample
from tallyspark.llm.storage import stage

# A rule is a set of conditions (statistic, "<=" or ">", threshold) that must all hold.
Condition = tuple[str, str, float]
Rule = frozenset[Condition]
SPLIT_LINE = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)")


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text without nulls, all finite: 0 where there is nothing to divide by."""
    per = lambda count, of: F.coalesce(F.try_divide(count.cast("double"), of), F.lit(0.0))
    found = lambda pattern: F.regexp_count(text, F.lit(pattern))
    lines = F.split(text, "\n")
    words = F.split(F.lower(text), r"\s+")
    length = F.length(text)
    return {
        "log_length": F.log1p(length.cast("double")),
        "word_length": per(found(r"\S"), F.size(words)),
        "symbols": per(found(r"[#*$%&|<>{}\[\]\\/=_~^+@]"), length),
        "capitals": per(found(r"\p{Lu}"), length),
        "digits": per(found(r"\d"), length),
        "exclamations": per(found(r"[!?]"), length),
        "sentence_marks": per(found(r"[.,;:]"), length),
        "distinct_words": per(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": per(F.size(F.array_distinct(lines)), F.size(lines)),
        "line_length": per(length, F.size(lines)),
    }


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """One rule for each node below the root of a decision tree, given its printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        if split := SPLIT_LINE.match(line):
            depth = len(split[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(split[2])], split[3], float(split[4])))]
            rules.add(frozenset(condition for _, condition in path))
    return rules


def holds(rule: Rule) -> Column:
    """1.0 if all conditions of the rule hold, else 0.0."""
    tests = [F.col(name) <= at if sign == "<=" else F.col(name) > at for name, sign, at in sorted(rule)]
    return F.when(reduce(Column.__and__, tests), 1.0).otherwise(0.0)


def fit_rules(
    sample: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7
) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules that a lasso keeps, learned from ``sample`` (text, label)."""
    named = statistics(F.col("text"))
    rows = stage(sample.select("label", *[c.alias(n) for n, c in named.items()]).coalesce(4), "statistics")
    ones, n = rows.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not ones or ones == n:
        return (0.0 if not n else 20.0 if ones else -20.0), {}
    names = list(named)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)), key=sorted)
    if not rules:
        share = F.log(F.lit(ones / (n - ones)))
        return float(rows.select(share).first()[0]), {}
    held = rows.select("label", F.array(*map(holds, rules)).alias("held"))
    from pyspark.ml.functions import array_to_vector

    held = held.select("label", array_to_vector("held").alias("features")).cache()
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(held)
    held.unpersist()
    return model.intercept, {r: float(w) for r, w in zip(rules, model.coefficients) if w}


def quality_scores(docs: DataFrame, labels: DataFrame, max_sample: int = 20_000) -> DataFrame:
    """Probability that each document of ``docs`` (doc_id, text) is of good quality.

    ``labels`` (doc_id, quality 0 or 1) marks documents to learn from; about
    ``max_sample`` of them are used. Small trees over text statistics propose
    conjunctive rules, a lasso logistic regression weighs them, and the rules that
    keep a weight become one column expression for all documents. Returns doc_id and
    score per row. A null text counts as empty; labels that are null or neither 0 nor
    1 are ignored. With labels of one kind only, every document gets that kind's
    score, and without any 0.5. Other columns are ignored.
    """
    intercept, weights = fit_rules(labelled_sample(docs, labels, "quality", max_sample))
    named = statistics(F.coalesce("text", F.lit("")))
    measured = docs.select("doc_id", *[c.alias(n) for n, c in named.items()])
    total = reduce(Column.__add__, [holds(r) * w for r, w in weights.items()], F.lit(float(intercept)))
    return measured.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
