"""Quality scores from a sparse ensemble of rules over text statistics.

A small random forest proposes rules: every path from a root to a node is a
conjunction of conditions on the statistics.  A logistic regression with a lasso
penalty weighs the rules and sets most weights to zero.  What remains compiles
into one column expression, so scoring all documents needs no model object.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerline.llm.columns import unused_name
from ledgerline.sources.workspace import materialize

# Labelled documents used for fitting at most: those with the smallest hashes of their identifiers.
SAMPLE_ROWS = 20_000

STATISTICS = (
    "log_words",  # natural logarithm of 1 + number of words
    "word_length",  # mean bytes in a word
    "short_words",  # share of words of a single byte
    "distinct_words",  # distinct words / words
    "repeated_words",  # share of words equal to the word before
    "upper_case",  # share of A-Z among ASCII letters
    "symbols",  # share of ASCII punctuation among bytes
    "digits",  # share of 0-9 among bytes
    "beyond_ascii",  # share of other bytes
)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT


def statistics_of(text: bytes | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one whole text in UTF-8; all are 0 for null and empty texts."""
    text = text or b""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n, size = len(words), len(text)
    return (
        float(np.log1p(n)),
        float(lengths.mean()),
        float((lengths == 1).mean()),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        float(counts[_UPPER].sum() / max(1, counts[_LETTER].sum())),
        float(counts[_SYMBOL].sum() / size),
        float(counts[_DIGIT].sum() / size),
        float(counts[128:].sum() / size),
    )


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([statistics_of(t) for t in texts], columns=list(STATISTICS), dtype=float)


# One condition: number of the statistic, whether the value must be above, and the threshold.
Condition = tuple[int, bool, float]


def rules_of_trees(printed_forest: str) -> list[tuple[Condition, ...]]:
    """The distinct paths of a printed forest, each a conjunction of conditions.

    Every condition stands on a line of its own, one space further in for each level.
    """
    found = re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", printed_forest, re.MULTILINE)
    top = min((len(indent) for indent, *_ in found), default=0)
    path: list[Condition] = []
    rules: dict[tuple[Condition, ...], None] = {}
    for indent, feature, sign, threshold in found:
        path[len(indent) - top :] = [(int(feature), sign == ">", float(threshold))]
        rules[tuple(sorted(path))] = None
    return list(rules)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` compiles them into a column expression."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, statistics: Column) -> Column:
        """Probability of label 1 from a struct of ``STATISTICS``."""
        terms = [F.when(holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))


def holds(rule: tuple[Condition, ...], statistics: Column) -> Column:
    value = lambda i: statistics[STATISTICS[i]]
    return reduce(and_, [value(i) > t if above else value(i) <= t for i, above, t in rule])


def fit_rules(
    sample: DataFrame, label: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7
) -> RuleModel:
    """Fit on rows of ``statistics`` and a 0/1 ``label``.

    With one class only, or no rows, the score is constant: the share of label 1,
    smoothed by one row of each class.
    """
    counts = {r[0]: r[1] for r in sample.groupBy(label).count().collect()}
    if len(counts) < 2:
        ones, zeros = counts.get(1, 0) + 1, counts.get(0, 0) + 1
        return RuleModel(float(np.log(ones / zeros)), ())
    vectors = VectorAssembler(inputCols=[f"x{i}" for i in range(len(STATISTICS))], outputCol="features").transform(
        sample.select(F.col(label).cast("double").alias("label"), *[F.col(f"statistics.{s}").alias(f"x{i}") for i, s in enumerate(STATISTICS)])
    )
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(vectors)
    rules = rules_of_trees(forest.toDebugString)
    fired = sample.select(
        F.col(label).cast("double").alias("label"),
        *[holds(rule, F.col("statistics")).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)],
    )
    features = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(fired)
    features = features.select("label", "features").cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(features)
    features.unpersist()
    weighed = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(float(lasso.intercept), tuple(weighed))


def held_out(identifier: Column) -> Column:
    """Whether a document is kept from fitting: the CRC-32 of its identifier as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(identifier.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> RuleModel:
    """Fit on at most ``sample_rows`` documents with a label in ``labels`` (``doc_id``, ``quality``) that are not held out."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    chosen = materialize(chosen.select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label")), "labelled")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen), texts["id"] == chosen["labelled_id"]).select(
        "label", text_statistics("text").alias("statistics")
    )
    return fit_rules(materialize(sample, "quality-sample"))


def with_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in column ``name``; null texts score like empty ones."""
    statistics = unused_name(docs, "text_statistics")
    described = docs.withColumn(statistics, text_statistics(F.col(text_col).cast("binary")))
    return described.withColumn(name, model.score(F.col(statistics))).drop(statistics)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.5, columns unchanged."""
    score = unused_name(docs, "quality_score")
    return with_quality(docs, fit_quality(docs, labels), name=score).where(F.col(score) >= 0.5).drop(score)
