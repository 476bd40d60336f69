"""What becomes of raw order lines, and how they are moved to find out."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans.profiling import order_line_fates
from ledgerline.schemas import COUNTRY_ALIAS_SCHEMA, LANDED_ORDER_SCHEMA


def fates(spark, lines):
    keys = {name: F.broadcast(spark.createDataFrame([(1,)], f"{name} int")) for name in ("product_id", "customer_id")}
    aliases = spark.createDataFrame([("FRANCE", "FR")], COUNTRY_ALIAS_SCHEMA)
    return order_line_fates(spark.createDataFrame(lines, LANDED_ORDER_SCHEMA), aliases, keys["product_id"], keys["customer_id"])


def test_lines_are_shuffled_once_for_all_steps(spark):
    plan = fates(spark, [])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(invoiceno") == 1


def test_repeats_without_an_invoice_number_are_merged_in_each_step(spark):
    line = lambda product="1", quantity="2", country="France", batch="2026-01-02": (None, product, quantity, "2026-01-01", "1.5", "1", country, batch)
    lines = [line(), line(), line(batch="2026-01-03"), line(quantity=" 2"), line(country="FRANCE"), line("8"), line("9")]
    lines += [line(batch=None), line(batch=None), line(quantity="x"), line(quantity="x", batch="2026-01-03")]
    found = {r.fate: (r.lines, r.amount, r.unknown_product_lines) for r in fates(spark, lines).collect() if r.lines}
    assert found == {
        "copy_in_batch": (1, 3.0, 0), "resent": (1, 3.0, 0), "same_when_cleaned": (2, 6.0, 0), "same_when_matched": (1, 3.0, 1),
        "in_fact": (2, 6.0, 1), "no_batch": (2, 6.0, 0), "bad_quantity": (2, 0.0, 0),
    }
