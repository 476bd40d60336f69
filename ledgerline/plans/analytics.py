"""Sales analytics over the fact table beyond the six headline reports.

As in :mod:`ledgerline.plans.reports`, a dimension is joined only after the
fact has been aggregated to the join key, and the aggregate is weighted by the
number of dimension rows sharing that key.  Grouped results that feed a
further grouping (subtotals, distributions) are re-aggregated from the small
first-level result instead of rescanning the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import as_double, date_from_key, money_sum, percent
from ledgerline.operators import multiplicity
from ledgerline.plans.gold import resolve_fact_lines
from ledgerline.plans.reports import monthly_revenue, with_year_month
from ledgerline.schemas import BATCH_COLUMN, FACT_COLUMNS, UNKNOWN_KEY

CONCENTRATION_LEVELS = (1, 10, 100, 1000)


def revenue_by_month_country(fact: DataFrame) -> DataFrame:
    """Net revenue, units, invoices and lines per (year, month, country)."""
    return (
        with_year_month(fact)
        .groupBy("year", "month", "country")
        .agg(
            money_sum("line_amount").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count_distinct("invoiceno").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
        )
        .withColumn("revenue", as_double("revenue"))
    )


def revenue_by_category_brand(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Net revenue, units and lines per product (category, brand), unknown products included.

    A product id with several (category, brand) pairs counts under each.
    """
    per_product = fact.groupBy("product_id").agg(
        money_sum("line_amount").alias("revenue"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    pairs = dim_product.select("product_id", "category", "brand").distinct()
    return (
        per_product.join(pairs, "product_id")
        .groupBy("category", "brand")
        .agg(
            as_double(F.sum("revenue")).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
    )


def returns_by_country(fact: DataFrame) -> DataFrame:
    """Return lines, returned amount and gross sales per delivery country."""
    returned = F.col("is_return")
    return (
        fact.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(returned).cast("bigint").alias("return_lines"),
            as_double(money_sum(F.when(returned, F.col("line_amount")))).alias("returned_amount"),
            as_double(money_sum(F.when(~returned, F.col("line_amount")))).alias("gross_sales"),
        )
        .withColumn("return_line_pct", percent("return_lines", "lines", 1))
    )


def invoice_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """One row per invoice (within ``keys``): its lines and exact net total."""
    return fact.groupBy(*keys, "invoiceno").agg(
        F.count(F.lit(1)).alias("n"), money_sum("line_amount").alias("total")
    )


def cancellations_by_month(fact: DataFrame) -> DataFrame:
    """Cancelled (``C``) invoices and their amount per month against all invoices.

    Invoices are formed first, so both distinct counts come from one grouping.
    """
    invoices = invoice_totals(with_year_month(fact), "year", "month").withColumn(
        "cancelled", F.col("invoiceno").startswith("C")
    )
    return (
        invoices.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_if("cancelled").cast("bigint").alias("cancelled_invoices"),
            F.sum(F.when(F.col("cancelled"), F.col("total"))).alias("cancelled_amount"),
        )
        .select(
            "year",
            "month",
            "invoices",
            "cancelled_invoices",
            as_double("cancelled_amount").alias("cancelled_amount"),
            percent("cancelled_invoices", "invoices", 1).alias("cancelled_pct"),
        )
    )


def customer_summary(fact: DataFrame) -> DataFrame:
    """Per known customer: first and last purchase, invoices, lines, units and net revenue."""
    return (
        fact.where(F.col("customer_id") != UNKNOWN_KEY)
        .groupBy("customer_id")
        .agg(
            date_from_key(F.min("date_id")).alias("first_date"),
            date_from_key(F.max("date_id")).alias("last_date"),
            F.count_distinct("invoiceno").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            as_double(money_sum("line_amount")).alias("revenue"),
        )
    )


def product_sales_summary(fact: DataFrame) -> DataFrame:
    """Per product key, unknown included: lines, units, revenue, known buyers and mean price."""
    known_customer = F.when(F.col("customer_id") != UNKNOWN_KEY, F.col("customer_id"))
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        as_double(money_sum("line_amount")).alias("revenue"),
        F.count_distinct(known_customer).alias("customers"),
        F.avg("unit_price").alias("avg_unit_price"),
    )


def daily_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net revenue, invoices and lines per invoice day present in the calendar."""
    per_day = fact.groupBy("date_id").agg(
        money_sum("line_amount").alias("revenue"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )
    days = multiplicity(dim_date, ["date_id", "full_date"])
    return per_day.join(days, "date_id").select(
        "full_date",
        as_double(F.col("revenue") * F.col("copies")).alias("revenue"),
        (F.col("invoices") * F.col("copies")).alias("invoices"),
        (F.col("lines") * F.col("copies")).alias("lines"),
    )


def top_products_per_country(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` known products with the highest revenue in each delivery country.

    Ties at the cut go to the smaller product id; ``rank`` shares a rank
    between ties and then leaves a gap.  The window sorts one row per
    (country, product), never the lines.
    """
    per_pair = (
        fact.where(F.col("product_id") != UNKNOWN_KEY)
        .groupBy("country", "product_id")
        .agg(money_sum("line_amount").alias("revenue"))
    )
    by_country = Window.partitionBy("country")
    ranked = per_pair.withColumns(
        {
            "position": F.row_number().over(by_country.orderBy(F.col("revenue").desc(), F.col("product_id").asc())),
            "rank": F.rank().over(by_country.orderBy(F.col("revenue").desc())),
        }
    )
    return ranked.where(F.col("position") <= k).select(
        "country", "product_id", as_double("revenue").alias("revenue"), "rank"
    )


def revenue_by_customer_city(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net revenue per customer home city; unknown customers fall under ``UNKNOWN``.

    A line counts once per distinct city its customer id has.
    """
    per_customer = fact.groupBy("customer_id").agg(
        money_sum("line_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    cities = dim_customer.select("customer_id", "city").distinct()
    return (
        per_customer.join(cities, "customer_id")
        .groupBy("city")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            as_double(F.sum("revenue")).alias("revenue"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Invoices by number of fact lines, with their average net total."""
    return (
        invoice_totals(fact)
        .groupBy(F.col("n").alias("line_count"))
        .agg(F.count(F.lit(1)).alias("invoices"), as_double(F.avg("total")).alias("avg_total"))
    )


def year_over_year_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly net revenue against the same month one year earlier."""
    monthly = monthly_revenue(fact).select("year", "month", "revenue")
    prior = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior"))
    change = F.col("revenue") - F.col("prior")
    return monthly.join(prior, ["year", "month"], "left").select(
        "year",
        "month",
        as_double("revenue").alias("revenue"),
        as_double("prior").alias("prior_year_revenue"),
        percent(change, "prior", 1).alias("yoy_pct"),
    )


def order_price_vs_catalog(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Prices charged on sold (non-return) lines against each product version's prices.

    Lines are first counted per (product, charged price), so the join to the
    product versions sees one row per distinct price rather than every line.
    """
    per_price = (
        fact.where((F.col("product_id") != UNKNOWN_KEY) & ~F.col("is_return"))
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    versions = multiplicity(dim_product, ["product_id", "catalog_price", "discounted_price"])
    weighted = per_price.join(versions, "product_id").withColumn("w", F.col("n") * F.col("copies"))
    return weighted.groupBy("product_id", "catalog_price", "discounted_price").agg(
        F.sum("w").cast("bigint").alias("lines"),
        (F.sum(F.col("unit_price") * F.col("w")) / F.sum("w")).alias("avg_unit_price"),
        F.sum(F.when(F.col("unit_price") < F.col("discounted_price"), F.col("w")).otherwise(0)).cast("bigint").alias("below_discounted"),
        F.sum(F.when(F.col("unit_price") > F.col("catalog_price"), F.col("w")).otherwise(0)).cast("bigint").alias("above_catalog"),
    )


def customer_revenue_concentration(fact: DataFrame, levels: tuple[int, ...] = CONCENTRATION_LEVELS) -> DataFrame:
    """Share of known-customer revenue held by the top 1, 10, 100 and 1000 customers.

    Only the largest level's top customers are ever brought together (a
    distributed top-k); the grand total is a separate global aggregate used as
    a scalar subquery.
    """
    per_customer = (
        fact.where(F.col("customer_id") != UNKNOWN_KEY)
        .groupBy("customer_id")
        .agg(money_sum("line_amount").alias("revenue"))
    )
    total = per_customer.agg(F.sum("revenue").alias("total")).scalar()
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(max(levels))
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())))
    row = ranked.agg(
        *[F.count_if(F.col("position") <= n).alias(f"c{n}") for n in levels],
        *[F.sum(F.when(F.col("position") <= n, F.col("revenue"))).alias(f"r{n}") for n in levels],
    )
    rows = row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("n"),
                        F.col(f"c{n}").cast("bigint").alias("customers"),
                        F.coalesce(F.col(f"r{n}"), F.lit(0)).alias("top_revenue"),
                    )
                    for n in levels
                ]
            )
        )
    )
    return rows.select(
        "n",
        "customers",
        as_double("top_revenue").alias("top_revenue"),
        F.try_divide(as_double("top_revenue") * 100.0, as_double(total)).alias("share_pct"),
    ).orderBy("n")


def country_revenue_grouping_sets(fact: DataFrame) -> DataFrame:
    """Revenue and lines per (country, year, month), per country, and in total, in one result.

    The fact is aggregated once to the finest level; the subtotals and the
    grand total re-aggregate that small result, so they agree with it exactly.
    """
    finest = with_year_month(fact).groupBy("country", "year", "month").agg(
        money_sum("line_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    per_country = finest.groupBy("country").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    total = finest.agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    null_int = F.lit(None).cast("int")
    return (
        finest.select("country", "year", "month", "revenue", "lines")
        .unionByName(per_country.select("country", null_int.alias("year"), null_int.alias("month"), "revenue", "lines"))
        .unionByName(
            total.select(F.lit(None).cast("string").alias("country"), null_int.alias("year"), null_int.alias("month"), "revenue", "lines")
        )
        .select(
            "country",
            "year",
            "month",
            as_double("revenue").alias("revenue"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )


def late_line_impact_by_month(valid_lines: DataFrame, product_keys: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """How far each month's revenue moved after its first close, through lines landed later than that.

    A month closes at the end of the following month.  A sale is late when all of
    its copies landed after the close; a batch label that is no date counts as late.
    """
    close_date = F.last_day(F.add_months("invoice_date", 1))
    landed = F.try_to_date(F.col(BATCH_COLUMN), "yyyy-MM-dd")
    lines = valid_lines.withColumn("late", F.coalesce(landed > close_date, F.lit(True)))
    sales = resolve_fact_lines(lines, product_keys, customer_keys, "late").groupBy(*FACT_COLUMNS).agg(F.min("late").alias("late"))
    zero = F.lit(0)
    months = (
        with_year_month(sales)
        .groupBy("year", "month")
        .agg(
            F.count_if("late").cast("bigint").alias("late_lines"),
            F.coalesce(money_sum(F.when(~F.col("late"), F.col("line_amount"))), zero).alias("closed_revenue"),
            F.coalesce(money_sum(F.when(F.col("late"), F.col("line_amount"))), zero).alias("revenue_change"),
            money_sum("line_amount").alias("revenue"),
        )
    )
    return months.select(
        "year",
        "month",
        F.last_day(F.add_months(F.make_date("year", "month", F.lit(1)), 1)).alias("close_date"),
        "late_lines",
        as_double("closed_revenue").alias("closed_revenue"),
        as_double("revenue_change").alias("revenue_change"),
        as_double("revenue").alias("revenue"),
        percent("revenue_change", "closed_revenue").alias("revenue_change_pct"),
    )


def match_returns_to_sales(fact: DataFrame) -> DataFrame:
    """Each return of a known product and customer with the latest earlier sale it may reverse.

    Lines are first reduced to one row per customer, product and day, so the window
    over a customer's purchases of a product never holds more rows than there are days.
    """
    known = fact.where((F.col("product_id") != UNKNOWN_KEY) & (F.col("customer_id") != UNKNOWN_KEY))
    is_sale = ~F.col("is_return") & (F.col("quantity") > 0)
    keys = ["customer_id", "product_id", "date_id"]
    days = known.groupBy(*keys).agg(
        F.max(F.when(is_sale, F.col("date_id"))).alias("sale_day"), F.min(F.when(is_sale, F.col("invoiceno"))).alias("first_sale")
    )
    so_far = Window.partitionBy("customer_id", "product_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    sale = F.when(F.col("sale_day").isNotNull(), F.struct("sale_day", "first_sale"))
    latest = days.select(*keys, F.last(sale, ignorenulls=True).over(so_far).alias("sale"))
    return_date, sale_date = date_from_key("date_id"), date_from_key("sale.sale_day")
    return (
        known.where("is_return")
        .join(latest, keys)
        .select(
            "invoiceno",
            return_date.alias("return_date"),
            "customer_id",
            "product_id",
            "quantity",
            "line_amount",
            F.col("sale.first_sale").alias("sale_invoiceno"),
            sale_date.alias("sale_date"),
            F.datediff(return_date, sale_date).alias("days_to_return"),
        )
    )


# Most products of an invoice that one task pairs with as many others.
BLOCK_PRODUCTS = 500


def product_pairs(fact: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """``product_id``, ``related_id``, ``together``, ``similarity`` for each two known products sold in one invoice.

    Similarity is the share of invoices holding both among those holding either.  Each
    pair appears once from either side.  An invoice adds one row per pair of its
    distinct products, however often it repeats them.  Rows are shuffled once, by invoice, and
    paired there.  Only the products of a bulk invoice are dealt into blocks of about
    ``block_products``, and each two blocks meet on their own, so that its pairs spread over many tasks.
    """
    held = fact.where((F.col("product_id") != UNKNOWN_KEY) & ~F.col("is_return")).select("invoiceno", "product_id")
    held = held.repartition("invoiceno").distinct()
    invoices = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("invoices"))
    basket = Window.partitionBy("invoiceno").orderBy("product_id")
    products = F.count(F.lit(1)).over(basket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # Rows without an invoice have no blocks and make no pairs.
    dealt = held.withColumn("blocks", F.when(F.col("invoiceno").isNotNull(), F.ceil(products / block_products)))
    later = F.collect_list("product_id").over(basket.rowsBetween(1, Window.unboundedFollowing))
    usual = dealt.where("blocks = 1").withColumn("later", later).select("product_id", F.explode("later").alias("related_id"))

    # A struct is never null, so the join adds no filter of its own and reads the same shuffle as the rest.
    bulk = dealt.where("blocks > 1").withColumns({"invoice": F.struct("invoiceno"), "block": F.pmod(F.xxhash64("product_id"), "blocks")})
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    one = bulk.select("invoice", "product_id", F.col("block").alias("own"), every_block.alias("met"))
    other = bulk.select("invoice", F.col("product_id").alias("related_id"), every_block.alias("own"), F.col("block").alias("met"))
    met = one.join(other, ["invoice", "own", "met"]).where("product_id < related_id").select("product_id", "related_id")
    together = usual.unionByName(met).groupBy("product_id", "related_id").agg(F.count(F.lit(1)).alias("together"))
    either = F.col("invoices") + F.col("related_invoices") - F.col("together")
    pairs = (
        together.join(invoices, "product_id")
        .join(invoices.select(F.col("product_id").alias("related_id"), F.col("invoices").alias("related_invoices")), "related_id")
        .withColumn("similarity", F.col("together") / either)
    )
    sides = F.array(
        F.struct(F.col("product_id").alias("product_id"), F.col("related_id").alias("related_id")),
        F.struct(F.col("related_id").alias("product_id"), F.col("product_id").alias("related_id")),
    )
    return pairs.select(F.explode(sides).alias("side"), "together", "similarity").select("side.*", "together", "similarity")


def stock_cover(fact: DataFrame, silver_products: DataFrame, as_of: str = "2026-07-01", months: int = 3) -> DataFrame:
    """Days that each product's stock lasts at its rate of sale over the ``months`` before ``as_of``.

    One row per product and stock figure.  Returns reduce the units sold; where nothing
    is left of them, or the stock is missing, ``days_left`` is null.
    """
    end = F.lit(as_of).cast("date")
    start = F.add_months(end, -months)
    key = lambda day: F.date_format(day, "yyyyMMdd").cast("int")
    within = fact.where((F.col("date_id") >= key(start)) & (F.col("date_id") < key(end)) & (F.col("product_id") != UNKNOWN_KEY))
    sold = within.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    stocks = silver_products.select("product_id", "stock").distinct()
    units = F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint"))
    return stocks.join(sold, "product_id", "left").select(
        "product_id", "stock", units.alias("units_sold"),
        F.when(units > 0, F.col("stock") * F.datediff(end, start) / units).alias("days_left"),
    )


def related_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most strongly bought together with each product."""
    order = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "related_id")
    ranked = product_pairs(fact).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "related_id", "together", "similarity")


# DuckDB restatements over the lake tables of ``lake_sql``; they join every
# fact line to its dimension rows directly.

_YM = "CAST(date_id // 10000 AS INTEGER) AS year, CAST((date_id // 100) % 100 AS INTEGER) AS month"
_REV = "CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE)"


def _pct(num: str, den: str) -> str:
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
        f"CAST(round(CAST(CAST({num} AS DOUBLE) * 100 / CAST({den} AS DOUBLE) AS DECIMAL(38,12)), 1) AS DOUBLE) END"
    )


REVENUE_BY_MONTH_COUNTRY_SQL = f"""
SELECT {_YM}, country, {_REV} AS revenue, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(DISTINCT invoiceno) AS invoices, COUNT(*) AS lines
FROM fact_sales GROUP BY 1, 2, 3
"""

REVENUE_BY_CATEGORY_BRAND_SQL = f"""
SELECT p.category, p.brand, CAST(SUM(CAST(f.line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM fact_sales f JOIN (SELECT DISTINCT product_id, category, brand FROM dim_product) p ON f.product_id = p.product_id
GROUP BY 1, 2
"""

RETURNS_BY_COUNTRY_SQL = f"""
SELECT country, COUNT(*) AS lines, COUNT(*) FILTER (WHERE is_return) AS return_lines,
       CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) FILTER (WHERE is_return) AS DOUBLE) AS returned_amount,
       CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) FILTER (WHERE NOT is_return) AS DOUBLE) AS gross_sales,
       {_pct("COUNT(*) FILTER (WHERE is_return)", "COUNT(*)")} AS return_line_pct
FROM fact_sales GROUP BY country
"""

CANCELLATIONS_BY_MONTH_SQL = f"""
SELECT {_YM}, COUNT(DISTINCT invoiceno) AS invoices,
       COUNT(DISTINCT invoiceno) FILTER (WHERE invoiceno LIKE 'C%') AS cancelled_invoices,
       CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) FILTER (WHERE invoiceno LIKE 'C%') AS DOUBLE) AS cancelled_amount,
       {_pct("COUNT(DISTINCT invoiceno) FILTER (WHERE invoiceno LIKE 'C%')", "COUNT(DISTINCT invoiceno)")} AS cancelled_pct
FROM fact_sales GROUP BY 1, 2
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, CAST(strptime(CAST(MIN(date_id) AS VARCHAR), '%Y%m%d') AS DATE) AS first_date,
       CAST(strptime(CAST(MAX(date_id) AS VARCHAR), '%Y%m%d') AS DATE) AS last_date,
       COUNT(DISTINCT invoiceno) AS invoices, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       {_REV} AS revenue
FROM fact_sales WHERE customer_id <> -1 GROUP BY customer_id
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
SELECT product_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, {_REV} AS revenue,
       COUNT(DISTINCT customer_id) FILTER (WHERE customer_id <> -1) AS customers, AVG(unit_price) AS avg_unit_price
FROM fact_sales GROUP BY product_id
"""

DAILY_REVENUE_SQL = """
SELECT d.full_date, CAST(SUM(CAST(f.line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       COUNT(DISTINCT f.invoiceno) AS invoices, COUNT(*) AS lines
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.full_date
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = """
WITH p AS (
  SELECT country, product_id, SUM(CAST(line_amount AS DECIMAL(18,2))) AS revenue
  FROM fact_sales WHERE product_id <> -1 GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product_id) AS pos,
         CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM p)
SELECT country, product_id, CAST(revenue AS DOUBLE) AS revenue, rank FROM r WHERE pos <= 3
"""

REVENUE_BY_CUSTOMER_CITY_SQL = """
SELECT c.city, COUNT(DISTINCT f.customer_id) AS customers,
       CAST(SUM(CAST(f.line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM fact_sales f JOIN (SELECT DISTINCT customer_id, city FROM dim_customer) c ON f.customer_id = c.customer_id
GROUP BY c.city
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT n AS line_count, COUNT(*) AS invoices, CAST(AVG(total) AS DOUBLE) AS avg_total
FROM (SELECT invoiceno, COUNT(*) AS n, SUM(CAST(line_amount AS DECIMAL(18,2))) AS total FROM fact_sales GROUP BY 1)
GROUP BY n
"""

YEAR_OVER_YEAR_MONTHLY_REVENUE_SQL = f"""
WITH m AS (SELECT {_YM}, SUM(CAST(line_amount AS DECIMAL(18,2))) AS revenue FROM fact_sales GROUP BY 1, 2)
SELECT a.year, a.month, CAST(a.revenue AS DOUBLE) AS revenue, CAST(b.revenue AS DOUBLE) AS prior_year_revenue,
       {_pct("a.revenue - b.revenue", "b.revenue")} AS yoy_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

ORDER_PRICE_VS_CATALOG_SQL = """
SELECT f.product_id, p.catalog_price, p.discounted_price, COUNT(*) AS lines, AVG(f.unit_price) AS avg_unit_price,
       COUNT(*) FILTER (WHERE f.unit_price < p.discounted_price) AS below_discounted,
       COUNT(*) FILTER (WHERE f.unit_price > p.catalog_price) AS above_catalog
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE f.product_id <> -1 AND NOT f.is_return
GROUP BY 1, 2, 3
"""

CUSTOMER_REVENUE_CONCENTRATION_SQL = """
WITH c AS (SELECT customer_id, SUM(CAST(line_amount AS DECIMAL(18,2))) AS revenue
           FROM fact_sales WHERE customer_id <> -1 GROUP BY 1),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, customer_id) AS pos FROM c),
t AS (SELECT SUM(revenue) AS total FROM c),
n AS (SELECT unnest([1, 10, 100, 1000]) AS n)
SELECT CAST(n.n AS INTEGER) AS n, (SELECT COUNT(*) FROM r WHERE pos <= n.n) AS customers,
       CAST(COALESCE((SELECT SUM(revenue) FROM r WHERE pos <= n.n), 0) AS DOUBLE) AS top_revenue,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL
            ELSE CAST(COALESCE((SELECT SUM(revenue) FROM r WHERE pos <= n.n), 0) AS DOUBLE) * 100 / CAST(t.total AS DOUBLE) END AS share_pct
FROM n, t
"""

COUNTRY_REVENUE_GROUPING_SETS_SQL = f"""
SELECT country, year, month, {_REV} AS revenue, COUNT(*) AS lines
FROM (SELECT country, {_YM}, line_amount FROM fact_sales)
GROUP BY GROUPING SETS ((country, year, month), (country), ())
"""


def invoice_country_conflicts(fact: DataFrame) -> DataFrame:
    """Invoices whose lines carry more than one delivery country, with lines and amount per country.

    An invoice normally ships to one country; a second country usually means
    a keying error.  The window runs over one row per (invoice, country).
    """
    per_country = fact.groupBy("invoiceno", "country").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("line_amount").alias("amount")
    )
    counted = per_country.withColumn("countries", F.count(F.lit(1)).over(Window.partitionBy("invoiceno")))
    return counted.where(F.col("countries") > 1).select(
        "invoiceno", "country", "lines", as_double("amount").alias("amount"), F.col("countries").cast("bigint")
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase month's known customers buying again in each later month.

    One row per (cohort year, cohort month, months since first purchase) with
    buyers: ``customers`` active that month, ``cohort_size`` and ``retention_pct``.
    """
    month_index = (F.floor(F.col("date_id") / 10000) * 12 + F.floor(F.col("date_id") / 100) % 100 - 1).cast("int")
    active = (
        fact.where(F.col("customer_id") != UNKNOWN_KEY)
        .select("customer_id", month_index.alias("m"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    by_offset = (
        active.join(first, "customer_id")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return by_offset.join(sizes, "cohort").select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since_first").cast("int"),
        "customers",
        "cohort_size",
        percent("customers", "cohort_size", 1).alias("retention_pct"),
    )


INVOICE_COUNTRY_CONFLICTS_SQL = """
WITH p AS (
  SELECT invoiceno, country, COUNT(*) AS lines, SUM(CAST(line_amount AS DECIMAL(18,2))) AS amount
  FROM fact_sales GROUP BY 1, 2),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY invoiceno) AS countries FROM p)
SELECT invoiceno, country, lines, CAST(amount AS DOUBLE) AS amount, countries FROM c WHERE countries > 1
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_id // 10000 AS INTEGER) * 12 + CAST((date_id // 100) % 100 AS INTEGER) - 1 AS m
  FROM fact_sales WHERE customer_id <> -1),
f AS (SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1),
o AS (SELECT f.cohort, a.m - f.cohort AS k, COUNT(*) AS customers FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT CAST(o.cohort // 12 AS INTEGER) AS cohort_year, CAST(o.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(o.k AS INTEGER) AS months_since_first, o.customers, s.cohort_size,
       {_pct("o.customers", "s.cohort_size")} AS retention_pct
FROM o JOIN s USING (cohort)
"""


def price_change_history(fact: DataFrame) -> DataFrame:
    """Each price charged for each known product on sold lines, with the first and last day it was seen."""
    return (
        fact.where((F.col("product_id") != UNKNOWN_KEY) & ~F.col("is_return"))
        .groupBy("product_id", "unit_price")
        .agg(
            date_from_key(F.min("date_id")).alias("first_date"),
            date_from_key(F.max("date_id")).alias("last_date"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


PRICE_CHANGE_HISTORY_SQL = """
SELECT product_id, unit_price, CAST(strptime(CAST(MIN(date_id) AS VARCHAR), '%Y%m%d') AS DATE) AS first_date,
       CAST(strptime(CAST(MAX(date_id) AS VARCHAR), '%Y%m%d') AS DATE) AS last_date, COUNT(*) AS lines
FROM fact_sales WHERE product_id <> -1 AND NOT is_return GROUP BY product_id, unit_price
"""

LATE_LINE_IMPACT_BY_MONTH_SQL = """
WITH sales AS (
  SELECT invoiceno, invoice_date, quantity, unit_price, line_amount, country, is_return,
    CASE WHEN product_id IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL) THEN product_id ELSE -1 END AS pid,
    CASE WHEN customer_id IN (SELECT customer_id FROM silver_users WHERE customer_id IS NOT NULL) THEN customer_id ELSE -1 END AS cid,
    last_day(CAST(date_trunc('month', invoice_date) + INTERVAL 1 MONTH AS DATE)) AS close_date,
    bool_and(COALESCE(try_strptime(ingestion_date, '%Y-%m-%d')
                      > last_day(CAST(date_trunc('month', invoice_date) + INTERVAL 1 MONTH AS DATE)), TRUE)) AS late
  FROM valid_order_lines GROUP BY ALL),
months AS (
  SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month, close_date,
    COUNT(*) FILTER (WHERE late) AS late_lines,
    COALESCE(SUM(CAST(line_amount AS DECIMAL(18,2))) FILTER (WHERE NOT late), 0) AS closed_revenue,
    COALESCE(SUM(CAST(line_amount AS DECIMAL(18,2))) FILTER (WHERE late), 0) AS revenue_change,
    SUM(CAST(line_amount AS DECIMAL(18,2))) AS revenue
  FROM sales GROUP BY ALL)
SELECT year, month, close_date, late_lines, CAST(closed_revenue AS DOUBLE) AS closed_revenue,
  CAST(revenue_change AS DOUBLE) AS revenue_change, CAST(revenue AS DOUBLE) AS revenue,
  CASE WHEN closed_revenue <> 0 THEN round(100 * CAST(revenue_change AS DOUBLE) / CAST(closed_revenue AS DOUBLE), 1) END
    AS revenue_change_pct
FROM months
"""

MATCH_RETURNS_TO_SALES_SQL = """
WITH known AS (
  SELECT *, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM fact_sales WHERE product_id <> -1 AND customer_id <> -1),
sales AS (
  SELECT customer_id, product_id, day AS sale_date, MIN(invoiceno) AS sale_invoiceno
  FROM known WHERE NOT is_return AND quantity > 0 GROUP BY ALL)
SELECT r.invoiceno, r.day AS return_date, r.customer_id, r.product_id, r.quantity, r.line_amount,
  s.sale_invoiceno, s.sale_date, CAST(r.day - s.sale_date AS INTEGER) AS days_to_return
FROM (SELECT * FROM known WHERE is_return) r
ASOF LEFT JOIN sales s ON r.customer_id = s.customer_id AND r.product_id = s.product_id AND r.day >= s.sale_date
"""

RELATED_PRODUCTS_SQL = """
WITH held AS (SELECT DISTINCT invoiceno, product_id FROM fact_sales WHERE product_id <> -1 AND NOT is_return),
sizes AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS related_id, COUNT(*) AS together
  FROM held a JOIN held b ON a.invoiceno = b.invoiceno AND a.product_id <> b.product_id GROUP BY ALL),
scored AS (
  SELECT p.*, p.together / (s.n + t.n - p.together) AS similarity
  FROM pairs p JOIN sizes s ON s.product_id = p.product_id JOIN sizes t ON t.product_id = p.related_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank,
  related_id, together, similarity
FROM scored QUALIFY rank <= 5
"""

STOCK_COVER_SQL = """
WITH sold AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM fact_sales
  WHERE product_id <> -1 AND date_id >= 20260401 AND date_id < 20260701 GROUP BY product_id)
SELECT s.product_id, s.stock, COALESCE(units, 0) AS units_sold,
       CASE WHEN units > 0 THEN CAST(s.stock AS DOUBLE) * (DATE '2026-07-01' - DATE '2026-04-01') / units END AS days_left
FROM (SELECT DISTINCT product_id, stock FROM silver_products) s LEFT JOIN sold USING (product_id)
"""
