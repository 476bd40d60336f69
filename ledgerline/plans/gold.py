"""Gold layer: the star schema of one sales fact and three dimensions.

Missing or unmatched product and customer keys become ``-1`` and point at an
unknown member in their dimension, so no sale is lost from any report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import date_key
from ledgerline.operators import add_unknown_member, broadcast_if_bounded, key_set, resolve_foreign_key
from ledgerline.schemas import DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS, UNKNOWN_KEY

# Unknown members of the product and customer dimensions.
UNKNOWN_PRODUCT = {
    "product_id": UNKNOWN_KEY,
    "title": "Produit inconnu",
    "category": "UNKNOWN",
    "brand": "UNKNOWN",
    "catalog_price": None,
    "discounted_price": None,
}
UNKNOWN_CUSTOMER = {
    "customer_id": UNKNOWN_KEY,
    "firstname": "Client",
    "lastname": "Inconnu",
    "email": "UNKNOWN",
    "city": "UNKNOWN",
    "country": "UNKNOWN",
    "company_name": "UNKNOWN",
}


def dim_date(silver_orders: DataFrame) -> DataFrame:
    """One row per observed invoice date; no gap filling and no unknown member."""
    dates = silver_orders.select(F.col("invoice_date").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    return dates.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.dayofmonth("full_date").alias("day"),
        F.quarter("full_date").alias("quarter"),
    )


def dim_product(silver_products: DataFrame) -> DataFrame:
    """Distinct product rows plus the unknown product ``-1``.

    Versions of one id that differ in these columns each keep a row, so
    ``product_id`` may repeat.
    """
    return add_unknown_member(silver_products.select(*DIM_PRODUCT_COLUMNS).distinct(), UNKNOWN_PRODUCT)


def dim_customer(silver_users: DataFrame) -> DataFrame:
    """Distinct customer rows plus the unknown customer ``-1``."""
    return add_unknown_member(silver_users.select(*DIM_CUSTOMER_COLUMNS).distinct(), UNKNOWN_CUSTOMER)


def dimension_keys(dim: DataFrame, key: str, source: DataFrame | None = None) -> DataFrame:
    """The real member keys of a dimension (its unknown member excluded), broadcast when bounded.

    ``source``, the raw feed the dimension is built from, bounds the number of
    keys and is cheaper to count than the distinct keys themselves.
    """
    return broadcast_if_bounded(key_set(dim, key, exclude=[UNKNOWN_KEY]), bound_by=source)


def resolve_fact_lines(lines: DataFrame, product_keys: DataFrame, customer_keys: DataFrame, *extra: str) -> DataFrame:
    """Silver lines with a date key and both foreign keys resolved, repeats kept, then the ``extra`` columns.

    A repeated dimension id never multiplies a line, because lines are matched
    against distinct key sets.
    """
    with_date = lines.withColumn("date_id", date_key("invoice_date"))
    resolved = resolve_foreign_key(with_date, "product_id", product_keys, UNKNOWN_KEY)
    resolved = resolve_foreign_key(resolved, "customer_id", customer_keys, UNKNOWN_KEY)
    return resolved.select(*FACT_COLUMNS, *extra)


def fact_sales(
    silver_lines: DataFrame, dim_product_df: DataFrame, dim_customer_df: DataFrame, dedupe: bool = True
) -> DataFrame:
    """The sales fact: silver lines with resolved keys.

    With ``dedupe`` (the default) rows equal in all nine columns appear once,
    so lines that differ only in two unmatched keys merge; this second
    deduplication is why the fact can hold fewer rows than silver.  Resolving
    keys commutes with deduplication, so ``silver_lines`` may still hold
    repeats when ``dedupe`` is on, which saves a shuffle.
    """
    resolved = resolve_fact_lines(
        silver_lines, dimension_keys(dim_product_df, "product_id"), dimension_keys(dim_customer_df, "customer_id")
    )
    return resolved.distinct() if dedupe else resolved


__all__ = [
    "UNKNOWN_CUSTOMER",
    "UNKNOWN_PRODUCT",
    "dim_customer",
    "dim_date",
    "dim_product",
    "dimension_keys",
    "fact_sales",
    "resolve_fact_lines",
]
