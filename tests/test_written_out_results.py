"""Analyses on small made-up inputs with written-out or plainly recomputed results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import analytics, profiling
from ledgerline.schemas import LANDED_ORDER_SCHEMA

FACT = "invoiceno string, date_id int, product_id int, customer_id int, quantity int, line_amount double, is_return boolean"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_country_suggestions_are_the_nearest_aliases(spark):
    # Made-up spellings: typos, accents, a tie, a long text and blanks.
    spellings = ["Frnace", " FRANCE\t", "Fränce", "Germny", "GERMANXYZ", "Ab", "x" * 300, "", None, "\u00a0france"]
    lines = [(str(i), "1", "2", "2026-01-01", "1.5", "3", c, "2026-01-02") for i, c in enumerate(spellings)]
    pairs = [("FRANCE", "FR"), ("GERMANY", "DE"), ("AC", "XC"), ("AA", "XA")]
    got = profiling.country_alias_suggestions(
        spark.createDataFrame(lines, LANDED_ORDER_SCHEMA), spark.createDataFrame(pairs, "alias string, country_code string")
    )
    expected = {}
    for spelling in {s.strip(" \t").upper() for s in spellings if s} - {a for a, _ in pairs}:
        distance, alias, code = min((edits(spelling, a), a, c) for a, c in pairs)
        expected[spelling] = (1, 3.0) + ((alias, distance, code) if distance <= 2 else (None, None, None))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected
    assert expected["AB"][2] == "AA" and expected["X" * 300][2] is None


def test_returns_point_at_the_latest_earlier_sale(spark):
    rows = [
        ("2", 20260105, 7, 9, 3, 30.0, False),
        ("1", 20260105, 7, 9, 1, 10.0, False),
        ("3", 20260120, 7, 9, 1, 10.0, False),
        ("C4", 20260110, 7, 9, -1, -10.0, True),
        ("C5", 20260101, 7, 9, -1, -10.0, True),
        ("C6", 20260120, 7, 9, -1, -10.0, True),
        ("C7", 20260120, 7, -1, -1, -10.0, True),
    ]
    got = {r.invoiceno: (r.sale_invoiceno, r.days_to_return) for r in analytics.match_returns_to_sales(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {"C4": ("1", 5), "C5": (None, None), "C6": ("3", 0)}


def test_a_sale_is_late_only_when_every_copy_is(spark):
    lines = spark.createDataFrame(
        [
            ("1", 1, 1, 80.0, 80.0, 1, "FR", False, dt.date(2026, 1, 31), "2026-02-28"),
            ("1", 1, 1, 80.0, 80.0, 1, "FR", False, dt.date(2026, 1, 31), "2026-05-01"),
            ("2", 1, 1, 20.0, 20.0, 1, "FR", False, dt.date(2026, 1, 2), "2026-03-01"),
            ("3", 1, 1, 5.0, 5.0, 1, "FR", False, dt.date(2026, 2, 2), "soon"),
        ],
        "invoiceno string, product_id int, quantity int, unit_price double, line_amount double, customer_id int, "
        "country string, is_return boolean, invoice_date date, ingestion_date string",
    )
    products, customers = spark.range(3).select(F.col("id").cast("int").alias("product_id")), spark.range(3).select(F.col("id").cast("int").alias("customer_id"))
    got = sorted(tuple(r) for r in analytics.late_line_impact_by_month(lines, products, customers).collect())
    assert got == [
        (2026, 1, dt.date(2026, 2, 28), 1, 80.0, 20.0, 100.0, 25.0),
        (2026, 2, dt.date(2026, 3, 31), 1, 0.0, 5.0, 5.0, None),
    ]


def test_related_products_share_invoices(spark):
    held = {"a": (1, 2), "b": (1, 2), "c": (1, 3), "d": (4,)}
    rows = [(i, 20260101, p, 1, 1, 1.0, False) for i, ps in held.items() for p in ps for _ in range(2)]
    got = sorted(tuple(r) for r in analytics.related_products(spark.createDataFrame(rows, FACT), 1).collect())
    assert got == [(1, 1, 2, 2, pytest.approx(2 / 3)), (2, 1, 1, 2, pytest.approx(2 / 3)), (3, 1, 1, 1, pytest.approx(1 / 3))]


def test_monthly_folders_hold_each_row_once(spark, sf_small):
    months = jobs.lake_monthly_layout(spark, sf_small)
    fact = {(r.year, r.month): r.revenue for r in months.where("table_name = 'fact_sales'").collect()}
    trend = {(r.year, r.month): r.revenue for r in jobs.monthly_revenue_trend(spark, sf_small).collect()}
    assert fact.keys() == trend.keys()
    assert all(abs(fact[m] - trend[m]) < 1e-6 for m in fact)
    assert months.where("table_name = 'silver_orders'").agg(F.sum("row_count")).first()[0] == jobs.silver_orders(spark, sf_small).count()
