"""Lake versions: readers keep the last good lake while the next one is built, fails or proves faulty.

A lake under version control has three parts below its root:

* ``loads/<id>``: the order lines of one load, parsed and sifted once;
* ``versions/<id>``: a whole lake, all seven tables, built from the loads it names;
* ``published``: a small table with a row for each published version.  Readers use the
  version with the highest number.  A row is added by one atomic file rename when a
  version is whole, so all tables change together, and a build that stops midway
  changes nothing for them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import lake, silver

PUBLISHED_SCHEMA = "number long, version string, loads array<string>"


@dataclass(frozen=True)
class Version:
    """A published lake: its number, the folder of its tables and the loads it was built from."""

    number: int
    version: str
    loads: tuple[str, ...]


@dataclass(frozen=True)
class LoadOutcome:
    """What became of a load: its lines, those the silver rules reject, and whether readers got it."""

    lines: int
    rejected_lines: int
    published: bool


def published_version(spark: SparkSession, root: str) -> Version | None:
    """The version that readers use, or None before the first one is published."""
    try:
        row = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/published").orderBy(F.col("number").desc()).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return Version(row.number, row.version, tuple(row.loads)) if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the published lake."""
    current = published_version(spark, root)
    if current is None:
        raise LookupError(f"no lake has been published in {root}")
    return lake.read_table(spark, current.version, name)


def publish(spark: SparkSession, root: str, version: str, loads: tuple[str, ...]) -> None:
    """Make ``version``, a folder with all tables of a lake, the one that readers use."""
    current = published_version(spark, root)
    row = (current.number + 1 if current else 1, version, list(loads))
    spark.createDataFrame([row], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")


def try_load(
    root: str,
    lines: DataFrame,
    products_raw: DataFrame,
    users_raw: DataFrame,
    aliases: DataFrame,
    max_rejected_pct: float = 20.0,
) -> LoadOutcome:
    """Add a load of raw order lines to the published lake, unless too many of its lines are faulty.

    The load is sifted first.  If at most ``max_rejected_pct`` percent of its lines break a
    silver rule, or it has none, a new version is built from it and all loads published
    before, then published.  Otherwise readers keep what they have.  A load that stopped
    can be tried again.
    """
    spark = lines.sparkSession
    load = f"{root}/loads/{uuid.uuid4().hex}"
    silver.sifted_order_lines(lines, aliases).write.parquet(load)
    count, rejected = spark.read.parquet(load).agg(F.count(F.lit(1)), F.count("reason")).first()
    if rejected * 100 > max_rejected_pct * count:
        return LoadOutcome(count, rejected, False)
    current = published_version(spark, root)
    loads = (*(current.loads if current else ()), load)
    version = f"{root}/versions/{uuid.uuid4().hex}"
    lake.build_tables(spark, spark.read.parquet(*loads), products_raw, users_raw, version)
    publish(spark, root, version, loads)
    return LoadOutcome(count, rejected, True)
