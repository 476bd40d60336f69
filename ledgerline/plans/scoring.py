"""Customer value segments and return-likelihood scores.

Segments rank known customers by recency, frequency and net revenue against
quintile cut points from Spark's quantile sketch, taken as scalar subqueries,
so no customer list is ever sorted in one partition.  Return scores combine
smoothed per-feature return rates (product, delivery country, price band)
learned by grouped aggregation, in the manner of naive Bayes log-odds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import as_double, date_from_key, money_sum
from ledgerline.operators import broadcast_if_bounded
from ledgerline.schemas import UNKNOWN_KEY
from ledgerline.sources.workspace import materialize

QUINTILES = [0.2, 0.4, 0.6, 0.8]
SKETCH_ACCURACY = 10_000

# Segment of a customer from its recency, frequency and monetary scores (1-5), first match wins.
SEGMENT_RULES = [
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "f >= 4 AND m >= 3"),
    ("new", "r >= 4 AND f <= 2"),
    ("at_risk", "r <= 2 AND f >= 3"),
    ("lost", "r <= 2 AND f <= 2"),
]
DEFAULT_SEGMENT = "regular"


def _score_above(value: Column, cuts: Column) -> Column:
    """1 plus the number of cut points strictly below ``value``: a score from 1 to 5."""
    score = F.lit(1)
    for i in range(len(QUINTILES)):
        score = score + F.when(value > cuts[i], 1).otherwise(0)
    return score.cast("int")


def customer_value_segments(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores and a value segment per known customer.

    Recency is counted in days up to the day after the latest invoice in the
    fact; a recent customer scores high on recency.
    """
    known = fact.where(F.col("customer_id") != UNKNOWN_KEY)
    per_customer = known.groupBy("customer_id").agg(
        date_from_key(F.max("date_id")).alias("last_date"),
        F.count_distinct("invoiceno").alias("frequency"),
        as_double(money_sum("line_amount")).alias("monetary"),
    )
    day_after_last = F.date_add(date_from_key(fact.agg(F.max("date_id")).scalar()), 1)
    measures = per_customer.withColumn("recency_days", F.datediff(day_after_last, F.col("last_date")))

    def cuts(column: str) -> Column:
        return measures.select(F.percentile_approx(column, QUINTILES, SKETCH_ACCURACY)).scalar()

    scored = measures.withColumns(
        {
            "r": (6 - _score_above(F.col("recency_days"), cuts("recency_days"))).cast("int"),
            "f": _score_above(F.col("frequency"), cuts("frequency")),
            "m": _score_above(F.col("monetary"), cuts("monetary")),
        }
    )
    segment = F.lit(DEFAULT_SEGMENT)
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("r").alias("r_score"),
        F.col("f").alias("f_score"),
        F.col("m").alias("m_score"),
        segment.alias("segment"),
    )


def price_band(price: Column) -> Column:
    """Logarithmic price band: 0 for under 1, then one band per doubling."""
    return F.floor(F.log2(F.abs(price) + F.lit(1.0))).cast("int")


def _logit(p: Column) -> Column:
    """Log-odds of a probability, kept finite for rates of exactly 0 or 1."""
    clamped = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1.0 - 1e-6))
    return F.log(clamped / (F.lit(1.0) - clamped))


RETURN_FEATURES = ("product_id", "country", "price_band")


@dataclass(frozen=True)
class ReturnModel:
    """How many lines, and returns among them, were seen in all and per feature value."""

    lines: int
    returns: int
    counts: dict[str, DataFrame]
    smoothing: float


def fit_return_model(lines: DataFrame, smoothing: float = 20.0) -> ReturnModel:
    """Count returns per feature value; rates are shrunk towards the overall rate by ``smoothing`` pseudo-lines.

    The lines are read once, into one row per combination of feature values.
    """
    cells = materialize(
        lines.withColumn("price_band", price_band(F.col("unit_price")))
        .groupBy(*RETURN_FEATURES)
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("is_return").alias("returns")),
        "return-counts",
    )
    total = cells.agg(F.sum("lines"), F.sum("returns")).first()
    counts = {
        feature: broadcast_if_bounded(
            cells.groupBy(feature).agg(F.sum("lines").alias(f"lines_{feature}"), F.sum("returns").alias(f"returns_{feature}"))
        )
        for feature in RETURN_FEATURES
    }
    return ReturnModel(total[0] or 0, total[1] or 0, counts, smoothing)


def score_lines(model: ReturnModel, lines: DataFrame, fitted: bool = False) -> DataFrame:
    """Add ``return_score``: the likelihood, from 0 to 1, that a line is a return.

    Feature values never seen in training take the overall rate.  ``fitted`` says that
    the model was fitted on these very lines: each line is then left out of the
    counts that score it, so its own label has no effect.
    """
    own_line = F.lit(1 if fitted else 0)
    own_return = F.when(F.col("is_return"), own_line).otherwise(0) if fitted else F.lit(0)
    prior = F.coalesce(F.try_divide(F.lit(model.returns) - own_return, F.lit(model.lines) - own_line), F.lit(0.0))
    scored = lines.withColumn("price_band", price_band(F.col("unit_price")))
    logit = _logit(prior)
    for feature in RETURN_FEATURES:
        scored = scored.join(model.counts[feature], feature, "left")
        returns = F.coalesce(F.col(f"returns_{feature}") - own_return, F.lit(0))
        seen = F.coalesce(F.col(f"lines_{feature}") - own_line, F.lit(0))
        logit = logit + _logit((returns + model.smoothing * prior) / (seen + model.smoothing)) - _logit(prior)
    return scored.withColumn("return_score", F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).drop(
        "price_band", *[f"{count}_{f}" for f in RETURN_FEATURES for count in ("lines", "returns")]
    )


def return_likelihood_scoring(fact: DataFrame) -> DataFrame:
    """Every fact line with its return likelihood from the other lines of its product, country and price band."""
    return score_lines(fit_return_model(fact), fact, fitted=True).select(
        "invoiceno", "date_id", "product_id", "customer_id", "country", "quantity", "unit_price", "is_return", "return_score"
    )
