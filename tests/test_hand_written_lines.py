"""Eighteen hand-written order lines whose every outcome is known.

The lines, products and customers are made up for this test.  Together they
cover exact copies, copies that only match after normalisation, returns by
sign and by invoice prefix, a negative price on a return, missing and
unmatched keys, every rejection rule, a day-first date and an impossible one.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import gold, reports, silver
from ledgerline.schemas import LANDED_ORDER_SCHEMA, PRODUCT_FEED_SCHEMA, USER_FEED_SCHEMA

LINES = [
    "1001,1,2,2026-04-10 09:00:00,10.00,1,France",
    "1001,1,2,2026-04-10 09:00:00,10.00,1,France",
    "1001,1,2,2026-04-10 17:45:00,10.0,1, frnace",
    "1001,1,-1,2026-04-10 09:00:00,10.00,1,France",
    "1002,2,3,03/05/2026,5.00,2,U.K.",
    "C1003,2,-1,2026-05-20 08:00:00,5.00,2,Allemagne",
    "C1004,1,1,2026-05-21 08:00:00,10.00,1,Suisse",
    "1005,1,-2,2026-05-22 08:00:00,-10.00,1,FR",
    "1006,1,4,2026-07-01 08:00:00,10.00,,Espagne",
    "1007,901,1,2026-07-02 08:00:00,7.00,2,Italie",
    "1007,902,1,2026-07-02 08:00:00,7.00,2,Italie",
    "1008,903,2,2026-07-03 08:00:00,4.00,904,Pays-Bas",
    "1009,1,,2026-07-04 08:00:00,10.00,1,France",
    "1010,1,1,2026-07-04 08:00:00,0,1,France",
    "1011,1,1,2026-07-04 08:00:00,,1,France",
    "1012,1,1,2026-07-04 08:00:00,-10.00,1,France",
    "1013,1,1,,10.00,1,France",
    "1014,1,1,31/02/2026,10.00,1,France",
]


@pytest.fixture(scope="module")
def lake(spark, sf_small):
    rows = [tuple(line.split(",")) + ("2026-08-20",) for line in LINES]
    orders_raw = spark.createDataFrame(rows, LANDED_ORDER_SCHEMA)
    aliases = spark.read.parquet(os.path.join(sf_small, "country_aliases.parquet"))
    products = spark.createDataFrame(
        [
            (1, "Mug", None, "kitchen", 10.0, 12.5, None, 5, None, None, None, None, None, None, None, None, None),
            (2, "Pen", None, "office", 5.0, None, None, 9, None, "Acme", None, None, None, None, None, None, None),
        ],
        PRODUCT_FEED_SCHEMA,
    )
    users = spark.createDataFrame(
        [
            (1, "Ada", "Lune", None, None, "ada@example.com", None, None, None, None, None, None),
            (2, "Bo", "Sol", None, None, "bo@example.com", None, None, None, None, None, None),
        ],
        USER_FEED_SCHEMA,
    )
    silver_orders = silver.silver_orders(orders_raw, aliases)
    dim_product = gold.dim_product(silver.silver_products(products))
    dim_customer = gold.dim_customer(silver.silver_users(users))
    fact = gold.fact_sales(silver_orders, dim_product, dim_customer)
    return {
        "orders_raw": orders_raw,
        "aliases": aliases,
        "products": products,
        "silver_orders": silver_orders,
        "dim_product": dim_product,
        "dim_customer": dim_customer,
        "fact": fact,
        "fact_all": gold.fact_sales(silver_orders, dim_product, dim_customer, dedupe=False),
    }


def _total(df, col="line_amount"):
    return round(df.agg(F.sum(col)).first()[0], 2)


def test_silver_keeps_ten_lines(lake):
    s = lake["silver_orders"]
    assert s.count() == 10
    assert _total(s) == 112.0
    day_first = s.where(F.col("invoiceno") == "1002").first()
    assert str(day_first.invoice_date) == "2026-05-03" and day_first.country == "GB"


def test_returns_keep_their_sign(lake):
    s = {r.invoiceno: r for r in lake["silver_orders"].where(F.col("invoiceno").isin("C1004", "1005")).collect()}
    assert s["C1004"].is_return and s["C1004"].line_amount == 10.0
    assert s["1005"].is_return and s["1005"].line_amount == 20.0 and s["1005"].country == "UNKNOWN"


def test_rejected_lines_carry_their_first_rule(lake):
    rejected = silver.rejected_order_lines(lake["orders_raw"], lake["aliases"])
    reasons = {r.invoiceno: r.reason for r in rejected.collect()}
    assert reasons == {
        "1009": "bad_quantity",
        "1010": "bad_price",
        "1011": "bad_price",
        "1012": "negative_price",
        "1013": "bad_date",
        "1014": "bad_date",
    }


def test_fact_merges_lines_differing_only_in_unmatched_keys(lake):
    assert lake["fact"].count() == 9
    assert _total(lake["fact"]) == 105.0
    assert lake["fact_all"].count() == 10
    assert _total(lake["fact_all"]) == 112.0


def test_dimensions(lake):
    assert gold.dim_date(lake["silver_orders"]).count() == 8
    assert lake["dim_product"].count() == 3
    assert lake["dim_customer"].count() == 3
    unknown = lake["dim_product"].where(F.col("product_id") == -1).first()
    assert unknown.title == "Produit inconnu" and unknown.catalog_price is None
    mug = lake["dim_product"].where(F.col("product_id") == 1).first()
    assert mug.brand == "UNKNOWN" and mug.discounted_price == 8.75


def test_trailing_revenue_by_country(lake):
    rows = reports.revenue_by_country_trailing(lake["fact"], as_of="2026-08-21", months=3).collect()
    got = {r.country: r.revenue for r in rows}
    assert got == {None: 85.0, "ES": 40.0, "UNKNOWN": 20.0, "CH": 10.0, "NL": 8.0, "IT": 7.0}
    assert rows[0].country is None


def test_trailing_revenue_on_an_empty_window_is_one_total_row(lake):
    rows = reports.revenue_by_country_trailing(lake["fact"], as_of="2030-01-01", months=3).collect()
    assert [(r.country, r.revenue) for r in rows] == [(None, None)]


def test_top_products(lake):
    rows = reports.top_products_revenue_vs_units(lake["fact"], lake["dim_product"]).collect()
    got = [(r.product_id, r.revenue_rank, r.revenue, r.quantity_rank, r.units) for r in rows]
    assert got == [(1, 1, 80.0, 1, 4), (2, 2, 10.0, 2, 2)]


def test_monthly_trend(lake):
    rows = reports.monthly_revenue_trend(lake["fact"]).collect()
    got = [(r.month, r.revenue, r.order_count, r.revenue_change, r.revenue_change_pct) for r in rows]
    assert got == [(4, 10.0, 1, None, None), (5, 40.0, 4, 30.0, 300.0), (7, 55.0, 3, 15.0, 37.5)]


def test_average_basket(lake):
    rows = reports.average_basket_by_country(lake["fact"]).collect()
    got = {r.country: r.avg_basket for r in rows}
    assert got == {"ES": 40.0, "UNKNOWN": 20.0, "GB": 15.0, "CH": 10.0, "FR": 10.0, "NL": 8.0, "IT": 7.0, "DE": -5.0}


def test_top_customers(lake):
    rows = reports.top_customers_by_revenue(lake["fact"], lake["dim_customer"]).collect()
    assert [(r.customer_id, r.revenue) for r in rows] == [(1, 40.0), (2, 17.0)]


def test_orphan_key_impact(lake):
    rows = reports.orphan_key_impact(lake["fact"], lake["dim_customer"], lake["dim_product"]).collect()
    got = [(r.key_status, r.line_count, r.units, r.revenue, r.revenue_pct) for r in rows]
    assert got == [
        (reports.KEY_STATUS_VALID, 6, 2, 50.0, 47.6),
        (reports.KEY_STATUS_CUSTOMER_MISSING, 1, 4, 40.0, 38.1),
        (reports.KEY_STATUS_BOTH_MISSING, 1, 2, 8.0, 7.6),
        (reports.KEY_STATUS_PRODUCT_MISSING, 1, 1, 7.0, 6.7),
    ]


def test_repeated_dimension_id_multiplies_report_lines_but_not_the_fact(lake, spark):
    """A product id with two titles appears twice in the dimension; the fact keeps one line each."""
    second_title = lake["products"].where(F.col("id") == 2).withColumn("title", F.lit("Pen v2"))
    products = lake["products"].unionByName(second_title)
    dim_product = gold.dim_product(silver.silver_products(products))
    fact = gold.fact_sales(lake["silver_orders"], dim_product, lake["dim_customer"])
    assert fact.count() == 9
    impact = {r.key_status: r.line_count for r in reports.orphan_key_impact(fact, lake["dim_customer"], dim_product).collect()}
    assert impact[reports.KEY_STATUS_VALID] == 8
    top = reports.top_products_revenue_vs_units(fact, dim_product).collect()
    assert {(r.product_id, r.title) for r in top} == {(1, "Mug"), (2, "Pen"), (2, "Pen v2")}
