"""Declared schemas of the raw inputs and column lists of the built tables.

Raw schemas are declared, never inferred: the order export is all text so
that one bad value cannot fail a scan, while the product and customer feeds
are typed nested JSON.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Columns of one exported order line, in file order.
ORDER_TEXT_COLUMNS = ["invoiceno", "productid", "quantity", "invoicedate", "unitprice", "customerid", "country"]
BATCH_COLUMN = "ingestion_date"

ORDER_LINE_SCHEMA = StructType([StructField(c, StringType()) for c in ORDER_TEXT_COLUMNS])
LANDED_ORDER_SCHEMA = StructType(ORDER_LINE_SCHEMA.fields + [StructField(BATCH_COLUMN, StringType())])

DIMENSIONS_SCHEMA = StructType(
    [StructField("width", DoubleType()), StructField("height", DoubleType()), StructField("depth", DoubleType())]
)

PRODUCT_FEED_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("category", StringType()),
        StructField("price", DoubleType()),
        StructField("discountPercentage", DoubleType()),
        StructField("rating", DoubleType()),
        StructField("stock", IntegerType()),
        StructField("tags", ArrayType(StringType())),
        StructField("brand", StringType()),
        StructField("sku", StringType()),
        StructField("weight", DoubleType()),
        StructField("dimensions", DIMENSIONS_SCHEMA),
        StructField("warrantyInformation", StringType()),
        StructField("shippingInformation", StringType()),
        StructField("availabilityStatus", StringType()),
        StructField("minimumOrderQuantity", IntegerType()),
    ]
)

COORDINATES_SCHEMA = StructType([StructField("lat", DoubleType()), StructField("lng", DoubleType())])

ADDRESS_SCHEMA = StructType(
    [
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("stateCode", StringType()),
        StructField("postalCode", StringType()),
        StructField("coordinates", COORDINATES_SCHEMA),
        StructField("country", StringType()),
    ]
)

COMPANY_SCHEMA = StructType(
    [
        StructField("department", StringType()),
        StructField("name", StringType()),
        StructField("title", StringType()),
        StructField("address", ADDRESS_SCHEMA),
    ]
)

USER_FEED_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("firstname", StringType()),
        StructField("lastname", StringType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("username", StringType()),
        StructField("address", ADDRESS_SCHEMA),
        StructField("university", StringType()),
        StructField("company", COMPANY_SCHEMA),
        StructField("role", StringType()),
    ]
)

COUNTRY_ALIAS_SCHEMA = StructType([StructField("alias", StringType()), StructField("country_code", StringType())])

# Output columns of the silver and gold tables.
SILVER_ORDER_COLUMNS = [
    "invoiceno",
    "product_id",
    "quantity",
    "unit_price",
    "line_amount",
    "customer_id",
    "country",
    "is_return",
    "invoice_date",
]
SILVER_PRODUCT_COLUMNS = [
    "product_id",
    "title",
    "category",
    "brand",
    "catalog_price",
    "discounted_price",
    "stock",
    "width",
    "height",
    "depth",
]
SILVER_USER_COLUMNS = ["customer_id", "firstname", "lastname", "email", "city", "country", "company_name"]
DIM_DATE_COLUMNS = ["date_id", "full_date", "year", "month", "month_name", "day", "quarter"]
DIM_PRODUCT_COLUMNS = SILVER_PRODUCT_COLUMNS[:6]
DIM_CUSTOMER_COLUMNS = SILVER_USER_COLUMNS
FACT_COLUMNS = [
    "invoiceno",
    "date_id",
    "product_id",
    "customer_id",
    "country",
    "quantity",
    "unit_price",
    "line_amount",
    "is_return",
]

# Key given to a missing or unmatched product or customer.
UNKNOWN_KEY = -1
