"""The six business reports over the sales fact.

Reports that join a dimension first aggregate the fact by the join key and
then weight each aggregate by how many dimension rows share that key.  The
result equals joining every fact line to the dimension (a repeated id repeats
its lines), but the join only ever sees one row per key, so a customer or
product holding a large share of the lines cannot overload one task.

Money is summed as exact decimals and presented as doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import as_double, date_key, money_sum, month_from_key, percent, year_from_key
from ledgerline.operators import multiplicity, rank_desc, top_k
from ledgerline.schemas import UNKNOWN_KEY

DEFAULT_AS_OF = "2026-07-01"

# Labels of the four key statuses of a fact line.
KEY_STATUS_BOTH_MISSING = "Client et produit absents"
KEY_STATUS_CUSTOMER_MISSING = "Client absent"
KEY_STATUS_PRODUCT_MISSING = "Produit absent"
KEY_STATUS_VALID = "Ligne valide"


def with_year_month(fact: DataFrame) -> DataFrame:
    """Add integer ``year`` and ``month`` read from the fact's ``date_id``."""
    return fact.withColumns({"year": year_from_key("date_id"), "month": month_from_key("date_id")})


def trailing_start_key(as_of: str | dt.date, months: int):
    """``date_id`` of ``as_of`` minus ``months`` calendar months, as a constant column."""
    return date_key(F.add_months(F.lit(str(as_of)).cast("date"), -months))


def revenue_by_country_trailing(fact: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Revenue per delivery country since ``as_of`` minus ``months`` months, plus a total.

    The window is inclusive with no upper bound.  The total row has a null
    country and is present even when no line qualifies (then with a null
    revenue), so the country rows always sum to it.
    """
    lines = fact.where(F.col("date_id") >= trailing_start_key(as_of, months))
    per_country = lines.groupBy("country").agg(money_sum("line_amount").alias("revenue"))
    total = per_country.agg(F.sum("revenue").alias("revenue")).select(
        F.lit(None).cast("string").alias("country"), "revenue"
    )
    return (
        per_country.unionByName(total)
        .select("country", as_double("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def top_products_revenue_vs_units(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue beside top ``k`` by units, unknown product excluded.

    Groups are ``(product_id, title)`` as the join to the product dimension
    yields them.  Ties at a cut go to the smaller id, then title.  The lists are
    joined on the id alone, so an id with two titles in both gives four rows.
    Where a product made only one list, the other side's rank and measure are null.
    """
    per_product = (
        fact.where(F.col("product_id") != UNKNOWN_KEY)
        .groupBy("product_id")
        .agg(money_sum("line_amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    titles = multiplicity(dim_product, ["product_id", "title"])
    groups = per_product.join(titles, "product_id").select(
        "product_id",
        "title",
        (F.col("revenue") * F.col("copies")).alias("revenue"),
        (F.col("units") * F.col("copies")).alias("units"),
    )
    tie_break = [F.col("product_id").asc(), F.col("title").asc_nulls_first()]
    by_revenue = rank_desc(
        top_k(groups.select("product_id", "title", "revenue"), [F.col("revenue").desc(), *tie_break], k),
        "revenue",
        "revenue_rank",
    ).alias("r")
    by_units = rank_desc(
        top_k(groups.select("product_id", "title", "units"), [F.col("units").desc(), *tie_break], k),
        "units",
        "quantity_rank",
    ).alias("u")
    joined = by_revenue.join(by_units, F.col("r.product_id") == F.col("u.product_id"), "full_outer")
    return joined.select(
        F.coalesce("r.product_id", "u.product_id").alias("product_id"),
        F.when(F.col("r.product_id").isNotNull(), F.col("r.title")).otherwise(F.col("u.title")).alias("title"),
        F.col("revenue_rank"),
        as_double("r.revenue").alias("revenue"),
        F.col("quantity_rank"),
        F.col("u.units").cast("bigint").alias("units"),
    ).orderBy(F.col("revenue_rank").asc_nulls_last(), F.col("quantity_rank").asc_nulls_last())


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Exact revenue and distinct invoices per (year, month) that has lines."""
    return (
        with_year_month(fact)
        .groupBy("year", "month")
        .agg(money_sum("line_amount").alias("revenue"), F.count_distinct("invoiceno").alias("order_count"))
    )


def monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Monthly revenue and invoices, with the change against the previous month that has data.

    The window runs over one row per month, so a single partition is fine.
    """
    monthly = monthly_revenue(fact)
    previous = F.lag("revenue").over(Window.orderBy("year", "month"))
    change = F.col("revenue") - previous
    return (
        monthly.select(
            "year",
            "month",
            as_double("revenue").alias("revenue"),
            "order_count",
            as_double(change).alias("revenue_change"),
            percent(change, previous, 1).alias("revenue_change_pct"),
        )
        .orderBy("year", "month")
    )


def basket_totals(fact: DataFrame) -> DataFrame:
    """Exact net total per (country, invoiceno): one basket per invoice and country."""
    return fact.groupBy("country", "invoiceno").agg(money_sum("line_amount").alias("basket"))


def average_basket_by_country(fact: DataFrame) -> DataFrame:
    """Mean basket value per delivery country; cancelled invoices count as baskets."""
    return (
        basket_totals(fact)
        .groupBy("country")
        .agg(as_double(F.avg("basket")).alias("avg_basket"))
        .orderBy(F.col("avg_basket").desc())
    )


def top_customers_by_revenue(fact: DataFrame, dim_customer: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest net revenue, unknown customer excluded.

    Lines with an unknown product still count.  Ties at the cut go to the
    smaller customer id.
    """
    per_customer = (
        fact.where(F.col("customer_id") != UNKNOWN_KEY)
        .groupBy("customer_id")
        .agg(money_sum("line_amount").alias("revenue"))
    )
    names = multiplicity(dim_customer, ["customer_id", "firstname", "lastname"])
    groups = per_customer.join(names, "customer_id").select(
        "customer_id", "firstname", "lastname", (F.col("revenue") * F.col("copies")).alias("revenue")
    )
    order = [
        F.col("revenue").desc(),
        F.col("customer_id").asc(),
        F.col("firstname").asc_nulls_first(),
        F.col("lastname").asc_nulls_first(),
    ]
    return top_k(groups, order, k).select(
        "customer_id", "firstname", "lastname", as_double("revenue").alias("revenue")
    ).orderBy(F.col("revenue").desc(), "customer_id")


def key_status(customer_id: str = "customer_id", product_id: str = "product_id"):
    """Label of a line by which of its two keys point at an unknown member."""
    customer_missing = F.col(customer_id) == UNKNOWN_KEY
    product_missing = F.col(product_id) == UNKNOWN_KEY
    return (
        F.when(customer_missing & product_missing, F.lit(KEY_STATUS_BOTH_MISSING))
        .when(customer_missing, F.lit(KEY_STATUS_CUSTOMER_MISSING))
        .when(product_missing, F.lit(KEY_STATUS_PRODUCT_MISSING))
        .otherwise(F.lit(KEY_STATUS_VALID))
    )


def orphan_key_impact(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines, units, revenue and revenue share per key status.

    Counts follow the joins of the fact to both dimensions, so a repeated
    dimension id repeats its lines.  Statuses without lines are omitted.
    """
    pairs = fact.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), money_sum("line_amount").alias("revenue")
    )
    weighted = (
        pairs.join(multiplicity(dim_customer, ["customer_id"], "customer_copies"), "customer_id")
        .join(multiplicity(dim_product, ["product_id"], "product_copies"), "product_id")
        .withColumn("copies", F.col("customer_copies") * F.col("product_copies"))
    )
    by_status = weighted.groupBy(key_status().alias("key_status")).agg(
        F.sum(F.col("lines") * F.col("copies")).alias("line_count"),
        F.sum(F.col("units") * F.col("copies")).alias("units"),
        F.sum(F.col("revenue") * F.col("copies")).alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return by_status.select(
        "key_status",
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("units").cast("bigint").alias("units"),
        as_double("revenue").alias("revenue"),
        percent("revenue", total, 1).alias("revenue_pct"),
    ).orderBy(F.col("revenue").desc())


__all__ = [
    "DEFAULT_AS_OF",
    "average_basket_by_country",
    "basket_totals",
    "key_status",
    "monthly_revenue",
    "monthly_revenue_trend",
    "orphan_key_impact",
    "revenue_by_country_trailing",
    "top_customers_by_revenue",
    "top_products_revenue_vs_units",
    "with_year_month",
]


# The same reports restated in DuckDB SQL over the lake tables, each line
# joined to its dimension rows directly; see ``lake_sql.with_lake_views``.

MONEY_SQL = "CAST({} AS DECIMAL(18,2))"


def _pct_sql(numerator: str, denominator: str, digits: int = 1) -> str:
    return (
        f"CASE WHEN ({denominator}) IS NULL OR ({denominator}) = 0 THEN NULL ELSE "
        f"CAST(round(CAST(CAST({numerator} AS DOUBLE) * 100 / CAST({denominator} AS DOUBLE) AS DECIMAL(38,12)), {digits}) AS DOUBLE) END"
    )


REVENUE_BY_COUNTRY_TRAILING_SQL = """
WITH per AS (
  SELECT country, SUM(CAST(line_amount AS DECIMAL(18,2))) AS revenue FROM fact_sales
  WHERE date_id >= CAST(strftime(DATE '2026-07-01' - INTERVAL 3 MONTH, '%Y%m%d') AS INTEGER)
  GROUP BY country)
SELECT country, CAST(revenue AS DOUBLE) AS revenue FROM per
UNION ALL
SELECT CAST(NULL AS VARCHAR), CAST(SUM(revenue) AS DOUBLE) FROM per
"""

TOP_PRODUCTS_REVENUE_VS_UNITS_SQL = """
WITH per AS (
  SELECT f.product_id, d.title, SUM(CAST(f.line_amount AS DECIMAL(18,2))) AS revenue, SUM(f.quantity) AS units
  FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
  WHERE f.product_id <> -1 GROUP BY f.product_id, d.title),
r AS (
  SELECT product_id, title, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
  FROM (SELECT * FROM per ORDER BY revenue DESC, product_id, title NULLS FIRST LIMIT 10)),
u AS (
  SELECT product_id, title, units, CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS quantity_rank
  FROM (SELECT * FROM per ORDER BY units DESC, product_id, title NULLS FIRST LIMIT 10))
SELECT COALESCE(r.product_id, u.product_id) AS product_id,
       CASE WHEN r.product_id IS NOT NULL THEN r.title ELSE u.title END AS title,
       r.revenue_rank, CAST(r.revenue AS DOUBLE) AS revenue, u.quantity_rank, CAST(u.units AS BIGINT) AS units
FROM r FULL OUTER JOIN u ON r.product_id = u.product_id
"""

MONTHLY_REVENUE_TREND_SQL = f"""
WITH m AS (
  SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST((date_id // 100) % 100 AS INTEGER) AS month,
         SUM(CAST(line_amount AS DECIMAL(18,2))) AS revenue, COUNT(DISTINCT invoiceno) AS order_count
  FROM fact_sales GROUP BY 1, 2),
l AS (SELECT *, LAG(revenue) OVER (ORDER BY year, month) AS prev FROM m)
SELECT year, month, CAST(revenue AS DOUBLE) AS revenue, order_count,
       CAST(revenue - prev AS DOUBLE) AS revenue_change,
       {_pct_sql("revenue - prev", "prev")} AS revenue_change_pct
FROM l
"""

AVERAGE_BASKET_BY_COUNTRY_SQL = """
SELECT country, CAST(AVG(basket) AS DOUBLE) AS avg_basket
FROM (SELECT country, invoiceno, SUM(CAST(line_amount AS DECIMAL(18,2))) AS basket FROM fact_sales GROUP BY 1, 2)
GROUP BY country
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT f.customer_id, d.firstname, d.lastname, CAST(SUM(CAST(f.line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_customer d ON f.customer_id = d.customer_id
WHERE f.customer_id <> -1
GROUP BY 1, 2, 3
ORDER BY SUM(CAST(f.line_amount AS DECIMAL(18,2))) DESC, 1, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 5
"""

ORPHAN_KEY_IMPACT_SQL = f"""
WITH j AS (
  SELECT f.*, CASE WHEN f.customer_id = -1 AND f.product_id = -1 THEN 'Client et produit absents'
                   WHEN f.customer_id = -1 THEN 'Client absent'
                   WHEN f.product_id = -1 THEN 'Produit absent' ELSE 'Ligne valide' END AS key_status
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
  JOIN dim_product p ON f.product_id = p.product_id),
g AS (
  SELECT key_status, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS units,
         SUM(CAST(line_amount AS DECIMAL(18,2))) AS revenue
  FROM j GROUP BY key_status)
SELECT key_status, line_count, units, CAST(revenue AS DOUBLE) AS revenue,
       {_pct_sql("revenue", "SUM(revenue) OVER ()")} AS revenue_pct
FROM g
"""
