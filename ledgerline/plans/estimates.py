"""Estimates and forecasts over the sales fact.

Distinct counts use Spark's HyperLogLog++ sketch and quantiles its
Greenwald-Khanna sketch; both merge partial sketches across partitions, so no
group is ever gathered in one task.  Heavy hitters are found by an exact
grouped sum (itself a bounded-memory partial aggregation), which meets any
error bound.  The forecast fits a straight line to monthly revenue with
Spark's regression aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import as_double
from ledgerline.plans.reports import basket_totals, monthly_revenue, with_year_month
from ledgerline.schemas import UNKNOWN_KEY

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct known customers per (year, month)."""
    return (
        with_year_month(fact.where(F.col("customer_id") != UNKNOWN_KEY))
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))
    )


def approx_basket_quantiles_by_country(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact basket count and estimated median and 90th percentile of basket value per country."""
    baskets = basket_totals(fact).withColumn("basket", as_double("basket"))
    return baskets.groupBy("country").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.percentile_approx("basket", [0.5, 0.9], accuracy).alias("q"),
    ).select("country", "baskets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_products_by_units(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Known products holding at least ``share`` of the units sold, with their units.

    Units are summed per product with map-side partial aggregation, then
    compared with the grand total taken as a scalar subquery.
    """
    sold = fact.where((F.col("product_id") != UNKNOWN_KEY) & (F.col("quantity") > 0))
    per_product = sold.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = sold.agg(F.sum("quantity")).scalar()
    return per_product.where(F.col("units") >= F.lit(share) * total).select(
        "product_id", F.col("units").cast("double").alias("units")
    )


def monthly_revenue_forecast(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue for the ``horizon`` months after the last, from a least-squares line over monthly revenue.

    Months are numbered from the first month with lines; months in between
    without lines count as zero revenue.  Fewer than two months give no rows.
    """
    monthly = monthly_revenue(fact).select(
        (F.col("year") * 12 + F.col("month") - 1).alias("m"), as_double("revenue").alias("revenue")
    )
    span = monthly.agg(F.min("m").alias("first"), F.max("m").alias("last"))
    months = span.select("first", "last", F.explode(F.sequence("first", "last")).alias("m"))
    series = months.join(monthly, "m", "left").select(
        "first", "last", (F.col("m") - F.col("first")).alias("t"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    fit = series.groupBy("first", "last").agg(
        F.regr_intercept("revenue", "t").alias("a"),
        F.regr_slope("revenue", "t").alias("b"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= 2)
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    m = F.col("last") + F.col("step")
    return ahead.select(
        F.floor(m / 12).cast("int").alias("year"),
        (m % 12 + 1).cast("int").alias("month"),
        (F.col("a") + F.col("b") * (m - F.col("first"))).alias("forecast_revenue"),
    )


# DuckDB restatements over the lake tables of ``lake_sql``.

MONTHLY_REVENUE_FORECAST_SQL = """
WITH m AS (
  SELECT CAST(date_id // 10000 AS INTEGER) * 12 + CAST((date_id // 100) % 100 AS INTEGER) - 1 AS m,
         CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM fact_sales GROUP BY 1),
b AS (SELECT MIN(m) AS first, MAX(m) AS last FROM m),
s AS (SELECT g.m - b.first AS t, COALESCE(m.revenue, 0) AS revenue
      FROM b, range(b.first, b.last + 1) g(m) LEFT JOIN m ON m.m = g.m),
f AS (SELECT regr_intercept(revenue, t) AS a, regr_slope(revenue, t) AS b, COUNT(*) AS n FROM s)
SELECT CAST((b.last + k) // 12 AS INTEGER) AS year, CAST((b.last + k) % 12 + 1 AS INTEGER) AS month,
       f.a + f.b * (b.last + k - b.first) AS forecast_revenue
FROM f, b, range(1, 4) r(k) WHERE f.n >= 2
"""
