"""Relational building blocks shared by the table builds, reports and checks.

Each operator is a plain ``DataFrame -> DataFrame`` transform over built-in
Spark expressions.  Joins against lookup data are broadcast only after the
lookup side has been counted and found under an explicit row bound; above
the bound the planner's shuffle joins (with adaptive skew handling) take over.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Largest number of rows a broadcast side may have.  A key set of this size
# takes a few tens of megabytes on every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound_by: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The bound is proven by counting the rows of ``df``, or of ``bound_by`` when given: a table that ``df`` is derived from without
    adding rows (such as the source of a distinct key set), whose count is
    cheap because it needs no shuffle.  A larger side is returned unchanged
    and joins through a shuffle.
    """
    counted = df if bound_by is None else bound_by
    if counted.count() <= max_rows:
        return F.broadcast(df)
    return df


def key_set(parent: DataFrame, key: str, exclude: Sequence[object] = ()) -> DataFrame:
    """Distinct non-null values of ``parent[key]``, minus ``exclude``, as column ``key``."""
    keys = parent.select(F.col(key)).where(F.col(key).isNotNull())
    if exclude:
        keys = keys.where(~F.col(key).isin(list(exclude)))
    return keys.distinct()


# Number of buckets over which rows with a null key are spread in a shuffled join.
NULL_KEY_SPREAD = 1024


def flag_key_present(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` occurs in the one-column ``keys``.

    ``keys`` must be distinct, so the left join never multiplies a row; a null
    key is never present.  This is the equi-join form of ``key IN (subquery)``.
    The join also matches on a bucket that is 0 for every key of ``keys`` and
    for every row with a key, and between 1 and ``NULL_KEY_SPREAD`` for rows
    without one: those rows can never match, and when the join shuffles they
    spread over many partitions instead of all hashing to the partition of null.
    """
    bucket = F.when(
        F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD)) + 1
    ).otherwise(F.lit(0))
    probe = df.withColumn("__bucket", bucket.cast("int"))
    key_column = F.col(keys.columns[0])
    # The keys' bucket is 0, computed from the key rather than written as a
    # literal so that the planner keeps it as a join key of the shuffle.
    marker = keys.select(
        key_column.alias("__key"),
        F.pmod(F.xxhash64(key_column), F.lit(1)).cast("int").alias("__key_bucket"),
        F.lit(True).alias("__present"),
    )
    return (
        probe.join(
            marker,
            (probe[key] == marker["__key"]) & (probe["__bucket"] == marker["__key_bucket"]),
            "left",
        )
        .withColumn(flag, F.coalesce(F.col("__present"), F.lit(False)))
        .drop("__key", "__key_bucket", "__present", "__bucket")
    )


def resolve_foreign_key(df: DataFrame, key: str, keys: DataFrame, unknown: int = -1) -> DataFrame:
    """Replace ``df[key]`` by ``unknown`` where it is null or absent from ``keys``; keep every row."""
    flagged = flag_key_present(df, key, keys, "__matched")
    return flagged.withColumn(
        key, F.when(F.col("__matched"), F.col(key)).otherwise(F.lit(unknown).cast(df.schema[key].dataType))
    ).drop("__matched")


def literal_row(spark: SparkSession, schema: StructType, values: dict[str, object]) -> DataFrame:
    """One row with the given values typed as ``schema``; missing fields are null."""
    return spark.range(1).select(
        *[F.lit(values.get(field.name)).cast(field.dataType).alias(field.name) for field in schema.fields]
    )


def add_unknown_member(dim: DataFrame, values: dict[str, object]) -> DataFrame:
    """``UNION ALL`` of a dimension with one literal unknown-member row."""
    spark = dim.sparkSession
    return dim.unionByName(literal_row(spark, dim.schema, values))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; each partition keeps only its own ``k``."""
    return df.orderBy(*order).limit(k)


def rank_desc(df: DataFrame, measure: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: rank by ``measure`` descending, ties sharing a rank, then a gap."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w))


def labelled_rows(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack one-row or labelled aggregates that share a schema."""
    frames = list(frames)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def unpivot_metrics(row: DataFrame, metrics: Sequence[str], label: str = "metric", value: str = "value") -> DataFrame:
    """Turn one wide row of named figures into (label, value) rows."""
    return row.unpivot([], list(metrics), label, value)


def multiplicity(dim: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """How many rows ``dim`` holds per value of ``keys``.

    Joining pre-aggregated facts to this and weighting by ``copies`` gives the
    same sums as joining every fact line to the dimension, without moving the
    lines of a hot key through one join task.
    """
    return dim.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
