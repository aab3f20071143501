"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees are grown over a dozen statistics of each text. Every path from a
root is a rule: a conjunction of comparisons. A logistic regression with a lasso
penalty then weighs all rules at once and sets most weights to zero. The few that
remain compile into one Spark column expression, so scoring needs no Python and
the model can be read, line by line, by the people who use it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import SPACES
from ledgerlake.operators.staging import materialize

STATISTICS = (
    "characters", "words", "word_length", "distinct_words", "distinct_lines", "line_words",
    "capitals", "marks", "digits", "lone_marks", "repeats",
)
#: A comparison: statistic, whether it must be above the bound, bound.
Condition = tuple[str, bool, float]


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without its text, with :data:`STATISTICS` as doubles; all 0 for null and blank texts."""
    kept = [F.col(c) for c in documents.columns if c != text and c not in STATISTICS]
    body = F.trim(F.coalesce(F.col(text), F.lit("")))
    split = documents.select(*kept, body.alias("_text")).withColumns(
        {"_words": F.split("_text", SPACES), "_lines": F.split("_text", "\n")}
    )
    counted = split.withColumns({"_n": F.size("_words"), "_length": F.length("_text")})

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace("_text", pattern, "")) / F.col("_length")

    values = {
        "characters": F.log1p("_length"),
        "words": F.log1p("_n"),
        "word_length": F.col("_length") / F.col("_n"),
        # Long texts repeat words by nature; this stays level for ordinary prose of any length.
        "distinct_words": F.log1p(F.size(F.array_distinct("_words"))) / F.log1p("_n"),
        "distinct_lines": F.size(F.array_distinct("_lines")) / F.size("_lines"),
        "line_words": F.log1p(F.col("_n") / F.size("_lines")),
        "capitals": share(r"[^\p{Lu}]+"),
        "marks": share(r"[\p{L}\p{N}\s]+"),
        "digits": share(r"[^0-9]+"),
        "lone_marks": share(r"[^|•*=_~#-]+"),
        "repeats": F.length(F.regexp_replace("_text", r"(?<!\S)(\S{1,40})(?=\s\1(?!\S))", "")) / F.col("_length"),
    }
    empty = F.col("_length") == 0
    return counted.select(*kept, *[F.when(empty, 0.0).otherwise(v).cast("double").alias(k) for k, v in values.items()])


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights; a text's score is the logistic of the weights of the rules it meets."""

    rules: list[tuple[float, tuple[Condition, ...]]]
    intercept: float

    def score(self) -> Column:
        """The score, 0 to 1, as an expression over :data:`STATISTICS`."""
        met = [F.when(_holds(rule), weight).otherwise(0.0) for weight, rule in self.rules]
        total = reduce(lambda a, b: a + b, met, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """One line per rule, strongest first."""
        strongest = sorted(self.rules, key=lambda r: -abs(r[0]))
        return [
            f"{weight:+.2f} if " + " and ".join(f"{name} {'>' if above else '<='} {bound:.4g}" for name, above, bound in rule)
            for weight, rule in strongest
        ]


def _holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n) > v if above else F.col(n) <= v for n, above, v in rule])


def fit_rules(
    statistics: DataFrame, label: str, sample: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.001
) -> RuleModel:
    """Learn a :class:`RuleModel` from at most ``sample`` labelled rows of :func:`with_statistics`.

    Without rows of both labels every text scores the share of label 1, or 0.5 without any.
    """
    known = statistics.where(F.col(label).isNotNull()).select(*STATISTICS, F.col(label).cast("double").alias("label"))
    known = materialize(known.orderBy(F.xxhash64(*STATISTICS), *STATISTICS).limit(sample))
    share = known.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleModel([], 0.0 if share is None else 30.0 * (2 * share - 1))
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(known)
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=5, featureSubsetStrategy="0.5", seed=7
    ).fit(table)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    if not rules:
        return RuleModel([], 0.0)
    met = known.select("label", *[_holds(r).cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    met = materialize(VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met).select("label", "features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=200).fit(met)
    weights = [float(w) for w in lasso.coefficients]
    return RuleModel([(w, r) for w, r in zip(weights, rules, strict=True) if w], float(lasso.intercept))


def _paths(node, path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """Every path from the root to a node below it, each a rule; bounds that a later one tightens are dropped."""
    found = [path] if path else []
    if node.subtreeDepth():
        name, bound = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            rest = tuple(c for c in path if c[:2] != (name, above))
            found += _paths(child, tuple(sorted((*rest, (name, above, bound)))))
    return found
