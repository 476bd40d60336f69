"""Catalogue history, differences between facts and changed country rules on small made-up rows."""

import datetime as dt

import pytest

from ledgerline.plans import history
from ledgerline.schemas import PRODUCT_FEED_SCHEMA


def feed(spark, *products):
    """A product feed whose records are (id, title, price)."""
    rows = [{"id": id, "title": title, "price": price, "category": "c", "brand": "b", "discountPercentage": 0.0} for id, title, price in products]
    return spark.createDataFrame(rows, PRODUCT_FEED_SCHEMA)


def day(text):
    return dt.date.fromisoformat(text) if text else None


def test_product_history(spark, scratch):
    changes = f"{scratch}/changes"
    feeds = {
        "2025-01-01": feed(spark, (1, "pen", 2.0), (2, "ink", None), (3, "cap", 1.0), (3, "cap", 1.0)),
        "2025-02-01": feed(spark, (1, "pen", 3.0), (2, "ink", None), (4, None, 5.0), (-1, "no product", 1.0)),
        "2025-03-01": feed(spark, (1, "pen", 2.0), (2, "ink", None), (3, "cap", 1.0), (3, "hat", 1.0)),
    }
    want = {
        (1, "pen", 2.0, day("2025-01-01"), day("2025-02-01")),
        (1, "pen", 3.0, day("2025-02-01"), day("2025-03-01")),
        (1, "pen", 2.0, day("2025-03-01"), None),
        (2, "ink", None, day("2025-01-01"), None),
        (3, "cap", 1.0, day("2025-01-01"), day("2025-02-01")),
        (3, "cap", 1.0, day("2025-03-01"), None),
        (3, "hat", 1.0, day("2025-03-01"), None),
        (4, None, 5.0, day("2025-02-01"), day("2025-03-01")),
    }
    for date, products in feeds.items():
        history.take_in_feed(products, changes, date)
    for _ in range(2):
        rows = history.product_history(history.stored_changes(spark, changes)).collect()
        assert len(rows) == len(want)
        assert {(r.product_id, r.title, r.catalog_price, r.valid_from, r.valid_to) for r in rows} == want
        history.take_in_feed(feeds["2025-03-01"], changes, "2025-03-01")
    with pytest.raises(ValueError, match="later than 2025-02-15"):
        history.take_in_feed(feeds["2025-02-01"], changes, "2025-02-15")


FACT_ROW = "invoiceno string, date_id int, product_id int, customer_id int, country string, quantity int, unit_price double, line_amount double, is_return boolean, invoice_month int"
