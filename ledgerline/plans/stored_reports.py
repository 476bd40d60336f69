"""Figures kept beside the lake, from which reports are answered without reading the sales fact.

Each function writes what later batches can add to: sums per day, invoices per month,
bitmaps of customers, sketches of values.  A refresh then computes the figures of what
changed and leaves the rest as it is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import as_double, money_sum
from ledgerline.plans import lake
from ledgerline.plans.profiling import COLUMN_PARSERS
from ledgerline.schemas import BATCH_COLUMN, ORDER_TEXT_COLUMNS, UNKNOWN_KEY

# Sketches of 2^13 registers: a standard error of about 1 %, and small counts are exact.
SKETCH_BITS = 13


def monthly_orders(fact: DataFrame) -> DataFrame:
    """Distinct invoices of each ``month`` (``yyyymm``)."""
    return fact.groupBy(F.expr("CAST(date_id div 100 AS INT)").alias("month")).agg(F.count_distinct("invoiceno").alias("order_count"))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Exact revenue of each day and delivery country."""
    return fact.groupBy("date_id", "country").agg(money_sum("line_amount").alias("revenue"))


STORED_FIGURES = {"daily_revenue": daily_revenue, "monthly_orders": monthly_orders}


def store_figures(spark: SparkSession, lake_root: str, months: Iterable[int] | None = None) -> None:
    """Compute the stored figures of a lake, or anew those of the given months; no fact rows of other months are read."""
    fact = lake.read_table(spark, lake_root, "fact_sales", months)
    for name, figures in STORED_FIGURES.items():
        if months is None:
            lake.write_table(figures(fact), lake_root, name)
        elif months:
            lake.replace_months(figures(fact), lake_root, name, months)


def stored_monthly_revenue(spark: SparkSession, lake_root: str) -> DataFrame:
    """``year``, ``month``, ``revenue`` (exact) and ``order_count`` from the stored figures."""
    revenue = lake.read_table(spark, lake_root, "daily_revenue").groupBy(
        F.expr("CAST(date_id div 100 AS INT)").alias("yyyymm")
    ).agg(F.sum("revenue").alias("revenue"))
    orders = lake.read_table(spark, lake_root, "monthly_orders").withColumnRenamed("month", "yyyymm")
    return revenue.join(orders, "yyyymm").select(
        F.expr("CAST(yyyymm div 100 AS INT)").alias("year"), (F.col("yyyymm") % 100).alias("month"), "revenue", "order_count"
    )


def stored_revenue_by_country(spark: SparkSession, lake_root: str, as_of: str, months: int = 3) -> DataFrame:
    """Revenue per country over the ``months`` before ``as_of`` from the stored figures; the row without a country is the total."""
    end = F.lit(as_of).cast("date")
    key = lambda day: F.date_format(day, "yyyyMMdd").cast("int")
    days = lake.read_table(spark, lake_root, "daily_revenue")
    within = days.where((F.col("date_id") >= key(F.add_months(end, -months))) & (F.col("date_id") < key(end)))
    return within.rollup("country").agg(F.sum("revenue").alias("revenue")).select("country", as_double("revenue").alias("revenue"))


def customer_bitmaps(fact: DataFrame) -> DataFrame:
    """The known customers of each month as bitmaps: ``month`` (its first day), ``kind``, ``bucket`` and ``customers``.

    ``kind`` is ``active`` for all customers of the month and ``new`` for those in their first one.
    Bitmaps of several months can be united, so longer periods need no second look at the fact.
    """
    month = F.to_date(F.expr("CAST(date_id div 100 AS STRING)"), "yyyyMM").alias("month")
    active = fact.where(F.col("customer_id") != UNKNOWN_KEY).select("customer_id", month).distinct()
    new = active.groupBy("customer_id").agg(F.min("month").alias("month"))
    both = active.withColumn("kind", F.lit("active")).unionByName(new.withColumn("kind", F.lit("new")))
    return both.groupBy("month", "kind", F.bitmap_bucket_number("customer_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers")
    )


def active_customers_by_period(bitmaps: DataFrame) -> DataFrame:
    """Exact distinct known customers of each month, quarter and year, and how many of them were new, from :func:`customer_bitmaps`."""
    periods = F.explode(
        F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in ("month", "quarter", "year")])
    )
    united = bitmaps.select(periods.alias("p"), "kind", "bucket", "customers").groupBy("p", "kind", "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("customers")).alias("customers")
    )
    count = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("customers"))), F.lit(0)).cast("bigint")
    return united.groupBy("p").agg(count("active").alias("customers"), count("new").alias("new_customers")).select(
        "p.*", "customers", "new_customers"
    )


def _missing(value: Column) -> Column:
    return value.isNull() | (F.btrim(value, F.lit(" ")) == "")


# Parts into which the lines of a batch are dealt, so that no task holds a whole large batch.
BATCH_PARTS = 8


def batch_profiles(orders_raw: DataFrame) -> DataFrame:
    """One row per batch and raw column: lines, missing and unparseable values, and a sketch of the distinct ones.

    Lines are gathered by batch first: a task then keeps the sketches of a few batches and no values.
    """
    part = F.pmod(F.xxhash64(*ORDER_TEXT_COLUMNS), F.lit(BATCH_PARTS))
    lines = orders_raw.where(F.col(BATCH_COLUMN).isNotNull()).select(*ORDER_TEXT_COLUMNS, BATCH_COLUMN, part.alias("part"))
    profile = lambda name, parser: F.struct(
        F.lit(name).alias("column_name"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_missing(F.col(name))).alias("missing"),
        F.count_if(F.lit(False) if parser is None else ~_missing(F.col(name)) & parser(name).isNull()).alias("unparseable"),
        # A sketch ignores empty text, which is a value here.
        F.hll_sketch_agg(F.concat(F.lit("="), F.col(name)), F.lit(SKETCH_BITS)).alias("values"),
    )
    profiles = F.array(*[profile(name, COLUMN_PARSERS.get(name)) for name in ORDER_TEXT_COLUMNS])
    return lines.repartition(BATCH_COLUMN, "part").groupBy(BATCH_COLUMN).agg(profiles.alias("profiles")).select(BATCH_COLUMN, F.inline("profiles"))


def add_batch_profiles(new_lines: DataFrame, profiles: str) -> None:
    """Store the profiles of newly landed batches; those of a batch that landed before are replaced, no earlier line is read."""
    folder = F.expr(lake.FOLDER_OF_BATCH)
    rows = batch_profiles(new_lines).withColumn(lake.BATCH_FOLDER, folder).hint("rebalance", lake.BATCH_FOLDER)
    rows.write.partitionBy(lake.BATCH_FOLDER).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(profiles)


def batch_profile_history(profiles: DataFrame) -> DataFrame:
    """Every batch's profile beside the distinct values of all batches up to it, estimated from the united sketches."""
    so_far = Window.partitionBy("column_name").orderBy(BATCH_COLUMN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
    return profiles.select(
        BATCH_COLUMN, "column_name", "lines", "missing", "unparseable",
        estimate("values").alias("distinct_values"),
        estimate(F.hll_union_agg("values").over(so_far)).alias("distinct_so_far"),
    )


ACTIVE_CUSTOMERS_BY_PERIOD_SQL = """
WITH sales AS (
  SELECT customer_id, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         MIN(date_id) OVER (PARTITION BY customer_id) AS first_id
  FROM fact_sales WHERE customer_id <> -1),
dated AS (
  SELECT customer_id, period, CAST(date_trunc(period, day) AS DATE) AS period_start, first_id
  FROM sales, (VALUES ('month'), ('quarter'), ('year')) p(period))
SELECT period, period_start, COUNT(DISTINCT customer_id) AS customers,
       COUNT(DISTINCT customer_id) FILTER (first_id >= CAST(strftime(period_start, '%Y%m%d') AS INTEGER)) AS new_customers
FROM dated GROUP BY period, period_start
"""
