"""Mixing sources to target weights by repeating or thinning out their documents.

Word counts are summed per source, shares of a word budget are dealt by weight,
and each source gets a repetition rate: target over size.  A document is then
emitted floor(rate) times, plus one more time with a probability equal to the
rate's fraction.  That draw is a hash of the identifier and a seed, so reruns
agree and no row needs to know of another.  Where a few long documents hold most of a
source's words, a single draw may miss its target by far: one aggregation tries
``SEEDS`` seeds for every source, and the one that comes closest is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import unused_name
from ledgerline.operators.relational import broadcast_if_bounded
from ledgerline.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Seeds tried for each source.
SEEDS = 64

# Weights dealt to the sources in the order of their names, again and again.
DEFAULT_WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], budget: float, max_rate: float
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    The budget is a multiple of the sum of all sizes.  Each target is the smaller
    of ``max_rate`` times the source's size and its weight times one common level;
    the level is such that all targets add up to the budget, which is what dealing
    the excess of full sources again and again to the others leads to.  Sources
    are few next to documents, so ranking them all in one window is cheap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources fill up in the order of size over weight.
    fuller = Window.orderBy("fills_at", "weight", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_rate)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("words_left", F.sum("source_size").over(every) * budget - F.coalesce(F.sum("most").over(fuller), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0)))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
    )
    open_level = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level"))).over(every)["level"]
    return levels.withColumn("open_level", open_level).select(
        "source",
        "source_size",
        F.least(F.col("most"), F.coalesce(F.col("weight") * F.col("open_level"), F.col("most"))).alias("target"),
    )


def drawn_copies(rate: Column, seed: Column, identifier: Column) -> Column:
    """How often a document is taken at a repetition rate."""
    # The upper 53 bits of the hash, as a number from 0 up to 1.
    draw = F.shiftrightunsigned(F.xxhash64(seed, identifier), 11) / F.lit(float(2**53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def closest_seeds(measured: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with the ``rate`` of each source and the ``seed`` whose draws bring its words closest to the target."""
    rated = targets.withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    )
    of_source = rated.select(F.col("source").alias("rated_source"), "rate", "target")
    drawn = measured.join(broadcast_if_bounded(of_source), F.col("source").eqNullSafe(F.col("rated_source")))
    tried = [F.lit(seed + i) for i in range(SEEDS)]
    missed = [F.abs(F.sum(F.col("size") * drawn_copies(F.col("rate"), s, F.col("id"))) - F.max("target")) for s in tried]
    best = drawn.groupBy(F.col("source").alias("drawn_source")).agg(
        F.array_min(F.array(*[F.struct(m.alias("missed"), s.alias("seed")) for m, s in zip(missed, tried)]))["seed"].alias("seed")
    )
    return rated.join(broadcast_if_bounded(best, bound_by=targets), F.col("source").eqNullSafe(F.col("drawn_source"))).drop("drawn_source")


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    budget: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 0,
) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with four more columns, and the names these got: size, source_size, target and copies.

    ``copies`` is how often the mix takes the document.  Null text has size 0, null
    is a source of its own and sorts last, a null identifier draws like any other
    value, and rows that repeat an identifier draw alike.  Where an input column
    already has one of the four names, the new one gets underscores.
    """
    names = {n: unused_name(docs, n) for n in ("size", "source_size", "target", "copies")}
    measured = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    measured = materialize(measured, "document-sizes")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, budget, max_rate), "source-targets")
    targets = materialize(closest_seeds(measured, targets, seed), "source-seeds")
    key, rate, seeds = (unused_name(docs, name) for name in ("mix_source", "mix_rate", "mix_seed"))
    targets = targets.select(
        F.col("source").alias(key),
        F.col("source_size").alias(names["source_size"]),
        F.col("target").alias(names["target"]),
        F.col("rate").alias(rate),
        F.col("seed").alias(seeds),
    )
    planned = (
        docs.join(broadcast_if_bounded(targets), docs[source_col].eqNullSafe(targets[key]))
        .withColumn(names["size"], word_count(F.col(text_col)))
        .withColumn(names["copies"], drawn_copies(F.col(rate), F.col(seeds), F.col(id_col)))
        .drop(key, rate, seeds)
    )
    return planned, names


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mixing_plan` takes it, with the columns of ``docs``."""
    planned, names = mixing_plan(docs, **options)
    copy = unused_name(planned, "copy")
    return (
        planned.where(F.col(names["copies"]) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(names["copies"]))))
        .select(*docs.columns)
    )
