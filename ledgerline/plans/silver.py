"""Silver layer: typed, normalised, validated and deduplicated source tables.

The order export is parsed once into typed columns (:func:`typed_order_lines`);
validation, quarantine, profiling and the silver table all read that one
projection, so every rule is defined in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    country_lookup_key,
    is_return,
    parse_decimal,
    parse_integer,
    parse_mixed_date,
    round_half_up,
)
from ledgerline.operators import broadcast_if_bounded
from ledgerline.schemas import BATCH_COLUMN, ORDER_TEXT_COLUMNS, SILVER_ORDER_COLUMNS, SILVER_PRODUCT_COLUMNS, SILVER_USER_COLUMNS

UNKNOWN_COUNTRY = "UNKNOWN"
UNKNOWN_BRAND = "UNKNOWN"

# Quarantine reasons, in the order the rules are checked.
REJECT_REASONS = ("no_batch", "bad_quantity", "bad_price", "bad_date", "negative_price")


def normalize_country(df: DataFrame, aliases: DataFrame, source: str = "country", target: str = "country_code") -> DataFrame:
    """Add ``target``: the ISO code of ``df[source]`` through the alias table.

    The text is trimmed of spaces, tabs, CR and LF and upper-cased, then looked
    up exactly; anything unmatched, blank or null is ``UNKNOWN``.  The alias
    table is lookup data, broadcast once its size is checked.
    """
    lookup = broadcast_if_bounded(
        aliases.select(F.col("alias").alias("__alias"), F.col("country_code").alias("__code")), bound_by=aliases
    )
    keyed = df.withColumn("__country_key", country_lookup_key(source))
    return (
        keyed.join(lookup, keyed["__country_key"] == lookup["__alias"], "left")
        .withColumn(target, F.coalesce(F.col("__code"), F.lit(UNKNOWN_COUNTRY)))
        .drop("__country_key", "__alias", "__code")
    )


def typed_order_lines(orders_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw order lines with their typed silver columns added.

    Keeps the eight raw text columns and adds ``product_id``, ``quantity_value``,
    ``unit_price``, ``line_amount``, ``customer_id``, ``country_code``,
    ``is_return`` and ``invoice_date``.  Nothing is filtered.
    """
    typed = orders_raw.withColumns(
        {
            "product_id": parse_integer("productid"),
            "quantity_value": parse_integer("quantity"),
            "unit_price": parse_decimal("unitprice"),
            "customer_id": parse_integer("customerid"),
            "invoice_date": parse_mixed_date("invoicedate"),
        }
    ).withColumns(
        {
            "line_amount": F.col("quantity_value") * F.col("unit_price"),
            "is_return": is_return("quantity_value", "invoiceno"),
        }
    )
    return normalize_country(typed, aliases)


def validity_condition() -> Column:
    """True when a typed line passes every silver rule.

    The line must belong to a batch, have an integer quantity, a non-zero
    price and a valid date, and must not pair a negative price with a positive
    quantity.  A null price fails through three-valued logic.
    """
    return (
        F.col(BATCH_COLUMN).isNotNull()
        & F.col("quantity_value").isNotNull()
        & F.col("unit_price").isNotNull()
        & (F.col("unit_price") != 0)
        & F.col("invoice_date").isNotNull()
        & ~((F.col("unit_price") < 0) & (F.col("quantity_value") > 0))
    )


def reject_reason() -> Column:
    """The first silver rule a typed line breaks, or null when it passes all of them."""
    return (
        F.when(F.col(BATCH_COLUMN).isNull(), F.lit("no_batch"))
        .when(F.col("quantity_value").isNull(), F.lit("bad_quantity"))
        .when(F.col("unit_price").isNull() | (F.col("unit_price") == 0), F.lit("bad_price"))
        .when(F.col("invoice_date").isNull(), F.lit("bad_date"))
        .when((F.col("unit_price") < 0) & (F.col("quantity_value") > 0), F.lit("negative_price"))
    )


def silver_columns(typed: DataFrame, *extra: str) -> DataFrame:
    """Project typed lines onto the nine silver order columns, then ``extra`` ones."""
    return typed.select(
        "invoiceno",
        "product_id",
        F.col("quantity_value").alias("quantity"),
        "unit_price",
        "line_amount",
        "customer_id",
        F.col("country_code").alias("country"),
        "is_return",
        "invoice_date",
        *extra,
    )


# Silver order columns that do not follow from others.
GIVEN_ORDER_COLUMNS = [c for c in SILVER_ORDER_COLUMNS if c not in ("line_amount", "is_return")]


def with_derived_columns(given: DataFrame, *extra: str) -> DataFrame:
    """The nine silver order columns, then ``extra`` ones, from rows that have :data:`GIVEN_ORDER_COLUMNS`."""
    # Adding zero turns the -0.0 of no units at a negative price into 0.0.
    amount = F.col("quantity") * F.col("unit_price") + F.lit(0.0)
    derived = given.withColumns({"line_amount": amount, "is_return": is_return("quantity", "invoiceno")})
    return derived.select(*SILVER_ORDER_COLUMNS, *extra)


def valid_order_lines(orders_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Silver-typed lines that pass validation, repeats kept, with their batch."""
    typed = typed_order_lines(orders_raw, aliases).where(validity_condition())
    return silver_columns(typed, BATCH_COLUMN)


def silver_orders(orders_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """The silver order table: every distinct cleaned line of every batch.

    Deduplication runs after normalisation, so lines that differ only in the
    spelling of the country or the time of day merge.  Returns, unknown
    countries and missing product or customer keys are all kept.
    """
    typed = typed_order_lines(orders_raw, aliases).where(validity_condition())
    return silver_columns(typed).distinct()


def sifted_order_lines(orders_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every raw line parsed once: given silver columns and batch, and for a rejected line its ``reason`` and ``raw`` text.

    Written once, it feeds both the silver table (:func:`accepted_lines`) and the quarantine
    (:func:`rejected`); the raw text of accepted lines is not kept.
    """
    typed = typed_order_lines(orders_raw, aliases).withColumn("reason", reject_reason())
    raw = F.when(F.col("reason").isNotNull(), F.struct(*ORDER_TEXT_COLUMNS))
    extra = (BATCH_COLUMN, "reason", "raw")
    return silver_columns(typed.withColumn("raw", raw), *extra).select(*GIVEN_ORDER_COLUMNS, *extra)


def accepted_lines(sifted: DataFrame) -> DataFrame:
    """The lines of the silver order table from sifted lines, repeats kept."""
    return with_derived_columns(sifted.where("reason is null"))


def rejected(sifted: DataFrame) -> DataFrame:
    """The quarantine from sifted lines."""
    return sifted.where("reason is not null").select("raw.*", BATCH_COLUMN, "reason")


def rejected_order_lines(orders_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw lines the silver rules drop, each with the first rule it breaks.

    Repeats are kept: every rejected occurrence appears once, unchanged.
    """
    typed = typed_order_lines(orders_raw, aliases).withColumn("reason", reject_reason())
    return typed.where(F.col("reason").isNotNull()).select(*ORDER_TEXT_COLUMNS, BATCH_COLUMN, "reason")


def silver_products(products_raw: DataFrame) -> DataFrame:
    """The silver product table: one row per distinct cleaned catalogue record.

    A null brand becomes ``UNKNOWN`` (an empty one stays empty), the discounted
    price is ``price * (1 - discount / 100)`` to two decimals, and dimensions
    are flattened.  No row is filtered; versions of one id stay apart.
    """
    discounted = F.col("price") * (F.lit(1.0) - F.col("discountPercentage") / F.lit(100.0))
    return products_raw.select(
        F.col("id").try_cast("int").alias("product_id"),
        "title",
        "category",
        F.coalesce(F.col("brand"), F.lit(UNKNOWN_BRAND)).alias("brand"),
        F.col("price").alias("catalog_price"),
        round_half_up(discounted, 2).alias("discounted_price"),
        "stock",
        F.col("dimensions.width").alias("width"),
        F.col("dimensions.height").alias("height"),
        F.col("dimensions.depth").alias("depth"),
    ).distinct()


def silver_users(users_raw: DataFrame) -> DataFrame:
    """The silver customer table: identity fields plus home city, country and employer.

    Text passes through unchanged (the home country is not mapped to a code);
    a null address or company gives nulls.  Versions of one id stay apart.
    """
    return users_raw.select(
        F.col("id").try_cast("int").alias("customer_id"),
        "firstname",
        "lastname",
        "email",
        F.col("address.city").alias("city"),
        F.col("address.country").alias("country"),
        F.col("company.name").alias("company_name"),
    ).distinct()


__all__ = [
    "GIVEN_ORDER_COLUMNS",
    "REJECT_REASONS",
    "SILVER_ORDER_COLUMNS",
    "SILVER_PRODUCT_COLUMNS",
    "SILVER_USER_COLUMNS",
    "accepted_lines",
    "normalize_country",
    "reject_reason",
    "rejected",
    "rejected_order_lines",
    "silver_columns",
    "silver_orders",
    "silver_products",
    "silver_users",
    "sifted_order_lines",
    "typed_order_lines",
    "valid_order_lines",
    "validity_condition",
    "with_derived_columns",
]
