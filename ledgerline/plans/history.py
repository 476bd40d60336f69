"""History of the product catalogue, so that past names, categories and prices can be looked up by date.

Each complete catalogue feed is compared with the state that the feeds before it left, and only
its changes are stored, in a folder of their own: a product state that appeared or one that is
gone.  Taking in a feed again replaces its folder with the same changes, so a run that
stopped can be repeated, and a feed that changes little costs little space.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.silver import silver_products
from ledgerline.schemas import DIM_PRODUCT_COLUMNS, UNKNOWN_KEY

CHANGES_SCHEMA = (
    "product_id int, title string, category string, brand string, catalog_price double, discounted_price double, "
    "present boolean, feed_date date"
)


def product_states(products_raw: DataFrame) -> DataFrame:
    """Distinct rows of the product dimension that a feed gives, without the unknown product."""
    states = silver_products(products_raw).select(*DIM_PRODUCT_COLUMNS).distinct()
    return states.where(~F.col("product_id").eqNullSafe(F.lit(UNKNOWN_KEY)))


def stored_changes(spark: SparkSession, changes: str) -> DataFrame:
    """All changes taken in so far.  A row whose ``present`` is null only tells that there was a feed on its date."""
    try:
        return spark.read.schema(CHANGES_SCHEMA).parquet(changes)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CHANGES_SCHEMA)


def take_in_feed(products_raw: DataFrame, changes: str, feed_date: str) -> None:
    """Add a complete catalogue feed of the given date (``yyyy-MM-dd``) to the stored changes.

    Feeds come in date order: one older than the latest is refused, as later changes build on it.
    """
    spark = products_raw.sparkSession
    date = F.lit(feed_date).cast("date")
    known = stored_changes(spark, changes)
    if not known.where(F.col("feed_date") > date).isEmpty():
        raise ValueError(f"a feed later than {feed_date} has been taken in already")
    earlier = known.where((F.col("feed_date") < date) & F.col("present").isNotNull())
    states = product_states(products_raw).select(*DIM_PRODUCT_COLUMNS, F.lit(True).alias("present"), F.lit(None).cast("date").alias("feed_date"))
    in_feed = F.col("feed_date").isNull()
    compared = (
        earlier.unionByName(states)
        .groupBy(*DIM_PRODUCT_COLUMNS)
        .agg(
            F.coalesce(F.max_by("present", "feed_date"), F.lit(False)).alias("before"),
            F.coalesce(F.bool_or(in_feed), F.lit(False)).alias("present"),
        )
    )
    changed = compared.where("before != present").drop("before")
    mark = spark.range(1).select(F.lit(None).cast("boolean").alias("present"))
    rows = changed.unionByName(mark, allowMissingColumns=True).withColumn("feed_date", date)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed_date").parquet(changes)


def product_history(changes: DataFrame) -> DataFrame:
    """One row for each product state and unbroken run of feeds that hold it.

    ``valid_from`` is the date of the run's first feed, ``valid_to`` that of the first feed after
    it, null while the state lasts.
    """
    states = Window.partitionBy(*DIM_PRODUCT_COLUMNS).orderBy("feed_date")
    return (
        changes.where("present is not null")
        .withColumn("valid_to", F.lead("feed_date").over(states))
        .where("present")
        .select(*DIM_PRODUCT_COLUMNS, F.col("feed_date").alias("valid_from"), "valid_to")
    )
