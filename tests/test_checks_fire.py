"""Each quality check reports a problem when the table it watches is deliberately broken."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans import quality
from ledgerline.schemas import FACT_COLUMNS, SILVER_ORDER_COLUMNS

SILVER_DDL = (
    "invoiceno string, product_id int, quantity int, unit_price double, line_amount double, customer_id int, "
    "country string, is_return boolean, invoice_date date"
)
DAY = dt.date(2026, 5, 1)


def _silver(spark):
    # Made-up silver lines, each breaking one rule the cleaning should have enforced.
    rows = [
        ("1", 1, 1, 0.0, 0.0, 1, "FR", False, DAY),
        ("2", 1, 2, -3.0, -6.0, 1, "FR", False, DAY),
        ("3", 1, None, 2.0, None, 1, "FR", False, None),
        ("C4", 1, 1, 2.0, 2.0, 1, "FR", False, DAY),
        ("5", 99, 1, 2.0, 2.0, None, "France", False, DAY),
    ]
    return spark.createDataFrame(rows, SILVER_DDL).select(*SILVER_ORDER_COLUMNS)


def _value(df):
    return df.first()["value"]


def test_checks_fire_on_broken_silver(spark):
    silver = _silver(spark)
    assert _value(quality.check_zero_price(silver)) == 1
    assert _value(quality.check_negative_price(silver)) == 1
    assert {r.metric: r.value for r in quality.check_missing_date_quantity(silver).collect()} == {
        "null_invoice_date": 1,
        "null_quantity": 1,
    }
    assert _value(quality.check_return_flag(silver)) == 1
    assert "France" in [r.country for r in quality.check_country_domain(silver).collect()]
    keys = spark.createDataFrame([(1,)], "product_id int")
    customers = spark.createDataFrame([(1,)], "customer_id int")
    integrity = {r.metric: r.value for r in quality.check_referential_integrity(silver, keys, customers).collect()}
    assert integrity == {"orphan_product_lines": 1, "orphan_customer_lines": 1}


def test_duplicate_keys_and_sentinels_are_reported(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "product_id int, title string")
    dates = spark.createDataFrame([(20260501,)], "date_id int")
    customers = spark.createDataFrame([(-1,), (-1,)], "customer_id int")
    rows = {(r.dimension, r.key_value): r.occurrences for r in quality.check_duplicate_dimension_keys(dates, dim, customers).collect()}
    assert rows == {("dim_product", 1): 2, ("dim_customer", -1): 2}
    fact = spark.createDataFrame(
        [("1", 20260501, -1, -1, "FR", 2, 1.005, 2.01, False), ("2", 20260501, 5, 7, "FR", 1, 3.0, 3.0, False)],
        "invoiceno string, date_id int, product_id int, customer_id int, country string, quantity int, "
        "unit_price double, line_amount double, is_return boolean",
    ).select(*FACT_COLUMNS)
    exposure = {r.orphan_type: (r.line_count, r.revenue, r.units) for r in quality.check_sentinel_exposure(fact).collect()}
    assert exposure == {"product_id": (1, 2.01, 2), "customer_id": (1, 2.01, 2)}
    assert quality.check_revenue_control_total(fact).first().total_revenue == 5.01
    empty = fact.where(F.lit(False))
    assert quality.check_revenue_control_total(empty).first().total_revenue is None
    assert {r.orphan_type: r.revenue for r in quality.check_sentinel_exposure(empty).collect()} == {
        "product_id": None,
        "customer_id": None,
    }
