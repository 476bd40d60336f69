"""Data-quality checks over the silver and gold tables.

Checks return figures as DataFrames and never raise: the caller decides what
is fatal.  Each check is one aggregation pass; several figures of one table
are computed together and unpivoted into labelled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import as_double, money_sum, round_half_up
from ledgerline.operators import flag_key_present, labelled_rows, unpivot_metrics
from ledgerline.schemas import BATCH_COLUMN, UNKNOWN_KEY


def silver_figures() -> dict[str, Column]:
    """Check figures of the silver orders, as aggregates over its rows."""
    return {
        "clean_lines": F.count(F.lit(1)),
        "zero_price": F.count_if(F.col("unit_price") == 0),
        "negative_price": F.count_if((F.col("unit_price") < 0) & (F.col("quantity") > 0)),
        "null_invoice_date": F.count_if(F.col("invoice_date").isNull()),
        "null_quantity": F.count_if(F.col("quantity").isNull()),
        "unflagged_returns": F.count_if(F.col("invoiceno").startswith("C") & ~F.col("is_return")),
    }


def fact_figures() -> dict[str, Column]:
    """Check figures of the sales fact, as aggregates over its rows."""
    return {
        "product_id": F.count_if(F.col("product_id") == UNKNOWN_KEY),
        "customer_id": F.count_if(F.col("customer_id") == UNKNOWN_KEY),
        "total_revenue": round_half_up(money_sum("line_amount"), 2),
    }


# Figures gathered while a table is written, without another pass over it.
WRITTEN_FIGURES = {"silver_orders": silver_figures, "fact_sales": fact_figures}


def named(figures: dict[str, Column]) -> list[Column]:
    return [figure.alias(name) for name, figure in figures.items()]


def check_row_counts(orders_raw: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Landed raw lines (repeats counted) against silver lines."""
    raw = orders_raw.agg(F.count_if(F.col(BATCH_COLUMN).isNotNull()).cast("bigint").alias("value")).select(
        F.lit("raw_lines").alias("metric"), "value"
    )
    clean = silver_orders.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
        F.lit("clean_lines").alias("metric"), "value"
    )
    return raw.unionByName(clean)


def check_zero_price(silver_orders: DataFrame) -> DataFrame:
    """Silver lines whose unit price is still zero; correct cleaning gives 0."""
    return silver_orders.agg(F.count_if(F.col("unit_price") == 0).cast("bigint").alias("value"))


def check_negative_price(silver_orders: DataFrame) -> DataFrame:
    """Silver lines pairing a negative price with a positive quantity; correct cleaning gives 0."""
    return silver_orders.agg(
        F.count_if((F.col("unit_price") < 0) & (F.col("quantity") > 0)).cast("bigint").alias("value")
    )


def check_missing_date_quantity(silver_orders: DataFrame) -> DataFrame:
    """Silver lines still missing an invoice date or a quantity; correct cleaning gives 0 and 0."""
    row = silver_orders.agg(
        F.count_if(F.col("invoice_date").isNull()).cast("bigint").alias("null_invoice_date"),
        F.count_if(F.col("quantity").isNull()).cast("bigint").alias("null_quantity"),
    )
    return unpivot_metrics(row, ["null_invoice_date", "null_quantity"])


def check_return_flag(silver_orders: DataFrame) -> DataFrame:
    """Cancelled (``C``) invoice lines not flagged as returns; correct cleaning gives 0."""
    return silver_orders.agg(
        F.count_if(F.col("invoiceno").startswith("C") & ~F.col("is_return")).cast("bigint").alias("value")
    )


def check_country_domain(silver_orders: DataFrame) -> DataFrame:
    """Distinct delivery countries, ascending; expected ISO codes and ``UNKNOWN`` only."""
    return silver_orders.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


def referential_flags(silver_orders: DataFrame, product_keys: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Silver lines flagged with whether their product and customer exist in the catalogues."""
    flagged = flag_key_present(silver_orders, "product_id", product_keys, "product_known")
    return flag_key_present(flagged, "customer_id", customer_keys, "customer_known")


def check_referential_integrity(silver_orders: DataFrame, product_keys: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Silver lines whose product, or customer, is null or absent from the silver catalogues.

    ``product_keys`` and ``customer_keys`` are the distinct catalogue ids, so a
    repeated catalogue id never multiplies a line.
    """
    row = referential_flags(silver_orders, product_keys, customer_keys).agg(
        F.count_if(~F.col("product_known")).cast("bigint").alias("orphan_product_lines"),
        F.count_if(~F.col("customer_known")).cast("bigint").alias("orphan_customer_lines"),
    )
    return unpivot_metrics(row, ["orphan_product_lines", "orphan_customer_lines"])


def check_sentinel_exposure(fact: DataFrame) -> DataFrame:
    """Lines, revenue and units attached to the unknown product and to the unknown customer.

    A line missing both counts under each.  Revenue and units are null when no
    line is attached.
    """
    product = F.col("product_id") == UNKNOWN_KEY
    customer = F.col("customer_id") == UNKNOWN_KEY
    row = fact.agg(
        F.count_if(product).cast("bigint").alias("p_lines"),
        money_sum(F.when(product, F.col("line_amount"))).alias("p_revenue"),
        F.sum(F.when(product, F.col("quantity"))).cast("bigint").alias("p_units"),
        F.count_if(customer).cast("bigint").alias("c_lines"),
        money_sum(F.when(customer, F.col("line_amount"))).alias("c_revenue"),
        F.sum(F.when(customer, F.col("quantity"))).cast("bigint").alias("c_units"),
    )
    return row.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("product_id").alias("orphan_type"),
                    F.col("p_lines").alias("line_count"),
                    round_half_up("p_revenue", 2).alias("revenue"),
                    F.col("p_units").alias("units"),
                ),
                F.struct(
                    F.lit("customer_id").alias("orphan_type"),
                    F.col("c_lines").alias("line_count"),
                    round_half_up("c_revenue", 2).alias("revenue"),
                    F.col("c_units").alias("units"),
                ),
            )
        )
    )


def duplicate_keys(dim: DataFrame, key: str, label: str) -> DataFrame:
    """Key values occurring in more than one row of one dimension."""
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(label).alias("dimension"), F.col(key).cast("bigint").alias("key_value"), "occurrences")
    )


def repeated_key_count(dim: DataFrame, key: str) -> DataFrame:
    """One row: how many key values occur more than once in ``dim``."""
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .agg(F.count(F.lit(1)).alias("value"))
    )


def check_duplicate_dimension_keys(dim_date: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Repeated keys in each of the three dimensions; expected none."""
    return labelled_rows(
        [
            duplicate_keys(dim_date, "date_id", "dim_date"),
            duplicate_keys(dim_product, "product_id", "dim_product"),
            duplicate_keys(dim_customer, "customer_id", "dim_customer"),
        ]
    )


def check_revenue_control_total(fact: DataFrame) -> DataFrame:
    """Total net revenue of the fact to two decimals; null when the fact is empty."""
    return fact.agg(round_half_up(money_sum("line_amount"), 2).alias("total_revenue"))


def reconcile_silver_gold(
    silver_orders: DataFrame, fact: DataFrame, product_keys: DataFrame, customer_keys: DataFrame
) -> DataFrame:
    """Silver against gold: rows, revenue and orphan lines, with their differences.

    A positive row or revenue difference exposes silver lines merged by the
    fact's second deduplication.
    """
    silver_row = referential_flags(silver_orders, product_keys, customer_keys).agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        as_double(money_sum("line_amount")).alias("revenue"),
        F.count_if(~F.col("product_known")).cast("double").alias("orphan_product_lines"),
        F.count_if(~F.col("customer_known")).cast("double").alias("orphan_customer_lines"),
    )
    gold_row = fact.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        as_double(money_sum("line_amount")).alias("revenue"),
        F.count_if(F.col("product_id") == UNKNOWN_KEY).cast("double").alias("orphan_product_lines"),
        F.count_if(F.col("customer_id") == UNKNOWN_KEY).cast("double").alias("orphan_customer_lines"),
    )
    metrics = ["rows", "revenue", "orphan_product_lines", "orphan_customer_lines"]
    silver_long = unpivot_metrics(silver_row, metrics, value="silver")
    gold_long = unpivot_metrics(gold_row, metrics, value="gold")
    return silver_long.join(gold_long, "metric").select(
        "metric", "silver", "gold", (F.col("silver") - F.col("gold")).alias("difference")
    )


def quality_check_suite(
    orders_raw: DataFrame,
    silver_orders: DataFrame,
    fact: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    product_keys: DataFrame,
    customer_keys: DataFrame,
) -> DataFrame:
    """Every check figure as a labelled ``(check, metric, value)`` row, in one job.

    The figures of each table come from a single aggregation pass over it
    (raw lines, silver lines, fact rows, and one small pass per dimension),
    and computing a figure never raises, so a failing check cannot stop a build.
    """
    raw = orders_raw.agg(F.count_if(F.col(BATCH_COLUMN).isNotNull()).alias("raw_lines"))
    s = referential_flags(silver_orders, product_keys, customer_keys).agg(
        *named(silver_figures()),
        F.count_if(~F.col("product_known")).alias("orphan_product_lines"),
        F.count_if(~F.col("customer_known")).alias("orphan_customer_lines"),
    )
    f = fact.agg(*named(fact_figures()))

    def rows(df: DataFrame, figures: list[tuple[str, str, str]]) -> DataFrame:
        return df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(check).alias("check"), F.lit(metric).alias("metric"), F.col(column).cast("double").alias("value")
                        )
                        for check, metric, column in figures
                    ]
                )
            )
        )

    repeated = [
        rows(repeated_key_count(dim, key), [("check_duplicate_dimension_keys", label, "value")])
        for dim, key, label in (
            (dim_date, "date_id", "dim_date"),
            (dim_product, "product_id", "dim_product"),
            (dim_customer, "customer_id", "dim_customer"),
        )
    ]
    return labelled_rows(
        [
            rows(raw, [("check_row_counts", "raw_lines", "raw_lines")]),
            rows(
                s,
                [
                    ("check_row_counts", "clean_lines", "clean_lines"),
                    ("check_zero_price", "value", "zero_price"),
                    ("check_negative_price", "value", "negative_price"),
                    ("check_missing_date_quantity", "null_invoice_date", "null_invoice_date"),
                    ("check_missing_date_quantity", "null_quantity", "null_quantity"),
                    ("check_return_flag", "value", "unflagged_returns"),
                    ("check_referential_integrity", "orphan_product_lines", "orphan_product_lines"),
                    ("check_referential_integrity", "orphan_customer_lines", "orphan_customer_lines"),
                ],
            ),
            rows(
                f,
                [
                    ("check_sentinel_exposure", "product_id", "product_id"),
                    ("check_sentinel_exposure", "customer_id", "customer_id"),
                    ("check_revenue_control_total", "total_revenue", "total_revenue"),
                ],
            ),
            *repeated,
        ]
    )


# DuckDB restatements of the checks, over the lake tables of ``lake_sql``.

CHECK_ROW_COUNTS_SQL = """
SELECT 'raw_lines' AS metric, COUNT(*) FILTER (WHERE ingestion_date IS NOT NULL) AS value FROM orders_raw
UNION ALL SELECT 'clean_lines', COUNT(*) FROM silver_orders
"""

CHECK_ZERO_PRICE_SQL = "SELECT COUNT(*) FILTER (WHERE unit_price = 0) AS value FROM silver_orders"

CHECK_NEGATIVE_PRICE_SQL = (
    "SELECT COUNT(*) FILTER (WHERE unit_price < 0 AND quantity > 0) AS value FROM silver_orders"
)

CHECK_MISSING_DATE_QUANTITY_SQL = """
SELECT 'null_invoice_date' AS metric, COUNT(*) FILTER (WHERE invoice_date IS NULL) AS value FROM silver_orders
UNION ALL SELECT 'null_quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM silver_orders
"""

CHECK_RETURN_FLAG_SQL = (
    "SELECT COUNT(*) FILTER (WHERE invoiceno LIKE 'C%' AND NOT is_return) AS value FROM silver_orders"
)

CHECK_COUNTRY_DOMAIN_SQL = "SELECT DISTINCT country FROM silver_orders"

CHECK_REFERENTIAL_INTEGRITY_SQL = """
SELECT 'orphan_product_lines' AS metric, COUNT(*) AS value FROM silver_orders s
WHERE s.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = s.product_id)
UNION ALL
SELECT 'orphan_customer_lines', COUNT(*) FROM silver_orders s
WHERE s.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.customer_id = s.customer_id)
"""

CHECK_SENTINEL_EXPOSURE_SQL = """
SELECT 'product_id' AS orphan_type, COUNT(*) AS line_count,
       CAST(round(SUM(CAST(line_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM fact_sales WHERE product_id = -1
UNION ALL
SELECT 'customer_id', COUNT(*), CAST(round(SUM(CAST(line_amount AS DECIMAL(18,2))), 2) AS DOUBLE),
       CAST(SUM(quantity) AS BIGINT)
FROM fact_sales WHERE customer_id = -1
"""

CHECK_DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'dim_date' AS dimension, CAST(date_id AS BIGINT) AS key_value, COUNT(*) AS occurrences
FROM dim_date GROUP BY date_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_product', CAST(product_id AS BIGINT), COUNT(*) FROM dim_product GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_customer', CAST(customer_id AS BIGINT), COUNT(*) FROM dim_customer GROUP BY customer_id HAVING COUNT(*) > 1
"""

CHECK_REVENUE_CONTROL_TOTAL_SQL = (
    "SELECT CAST(round(SUM(CAST(line_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue FROM fact_sales"
)

RECONCILE_SILVER_GOLD_SQL = """
WITH s AS (
  SELECT CAST(COUNT(*) AS DOUBLE) AS rows, CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(COUNT(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL)) AS DOUBLE) AS op,
    CAST(COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM silver_users WHERE customer_id IS NOT NULL)) AS DOUBLE) AS oc
  FROM silver_orders),
g AS (
  SELECT CAST(COUNT(*) AS DOUBLE) AS rows, CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(COUNT(*) FILTER (WHERE product_id = -1) AS DOUBLE) AS op,
    CAST(COUNT(*) FILTER (WHERE customer_id = -1) AS DOUBLE) AS oc
  FROM fact_sales)
SELECT 'rows' AS metric, s.rows AS silver, g.rows AS gold, s.rows - g.rows AS difference FROM s, g
UNION ALL SELECT 'revenue', s.revenue, g.revenue, s.revenue - g.revenue FROM s, g
UNION ALL SELECT 'orphan_product_lines', s.op, g.op, s.op - g.op FROM s, g
UNION ALL SELECT 'orphan_customer_lines', s.oc, g.oc, s.oc - g.oc FROM s, g
"""

QUALITY_CHECK_SUITE_SQL = """
SELECT 'check_row_counts' AS "check", 'raw_lines' AS metric,
       CAST(COUNT(*) FILTER (WHERE ingestion_date IS NOT NULL) AS DOUBLE) AS value FROM orders_raw
UNION ALL SELECT 'check_row_counts', 'clean_lines', CAST(COUNT(*) AS DOUBLE) FROM silver_orders
UNION ALL SELECT 'check_zero_price', 'value', CAST(COUNT(*) FILTER (WHERE unit_price = 0) AS DOUBLE) FROM silver_orders
UNION ALL SELECT 'check_negative_price', 'value',
       CAST(COUNT(*) FILTER (WHERE unit_price < 0 AND quantity > 0) AS DOUBLE) FROM silver_orders
UNION ALL SELECT 'check_missing_date_quantity', 'null_invoice_date',
       CAST(COUNT(*) FILTER (WHERE invoice_date IS NULL) AS DOUBLE) FROM silver_orders
UNION ALL SELECT 'check_missing_date_quantity', 'null_quantity',
       CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS DOUBLE) FROM silver_orders
UNION ALL SELECT 'check_return_flag', 'value',
       CAST(COUNT(*) FILTER (WHERE invoiceno LIKE 'C%' AND NOT is_return) AS DOUBLE) FROM silver_orders
UNION ALL SELECT 'check_referential_integrity', 'orphan_product_lines', CAST(COUNT(*) AS DOUBLE) FROM silver_orders s
       WHERE s.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = s.product_id)
UNION ALL SELECT 'check_referential_integrity', 'orphan_customer_lines', CAST(COUNT(*) AS DOUBLE) FROM silver_orders s
       WHERE s.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.customer_id = s.customer_id)
UNION ALL SELECT 'check_sentinel_exposure', 'product_id', CAST(COUNT(*) AS DOUBLE) FROM fact_sales WHERE product_id = -1
UNION ALL SELECT 'check_sentinel_exposure', 'customer_id', CAST(COUNT(*) AS DOUBLE) FROM fact_sales WHERE customer_id = -1
UNION ALL SELECT 'check_revenue_control_total', 'total_revenue',
       CAST(round(SUM(CAST(line_amount AS DECIMAL(18,2))), 2) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'check_duplicate_dimension_keys', 'dim_date', CAST(COUNT(*) AS DOUBLE)
       FROM (SELECT date_id FROM dim_date GROUP BY date_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'check_duplicate_dimension_keys', 'dim_product', CAST(COUNT(*) AS DOUBLE)
       FROM (SELECT product_id FROM dim_product GROUP BY product_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'check_duplicate_dimension_keys', 'dim_customer', CAST(COUNT(*) AS DOUBLE)
       FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING COUNT(*) > 1)
"""
