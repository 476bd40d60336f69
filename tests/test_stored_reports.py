"""Lake versions, checks gathered while writing, and figures that a refresh adds to."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import lake, reports, stored_reports, versions
from ledgerline.plans.model import SalesModel
from ledgerline.schemas import LANDED_ORDER_SCHEMA
from ledgerline.sources.tables import load_inputs
from support import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark, sf_small):
    return load_inputs(spark, sf_small)


def test_readers_keep_the_published_lake_while_the_next_one_stops_or_is_faulty(spark, inputs, scratch, monkeypatch):
    feeds = (inputs.products_raw, inputs.users_raw, inputs.country_aliases)
    batch = F.substring("ingestion_date", 1, 7)
    early, late = inputs.orders_raw.where(batch == "2025-02"), inputs.orders_raw.where(batch == "2025-03")
    assert versions.published_version(spark, scratch) is None
    assert versions.try_load(scratch, early, *feeds).published
    before = versions.read_published(spark, scratch, "fact_sales").count()

    def stop(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(lake, "build_fact", stop)
        with pytest.raises(InterruptedError):
            versions.try_load(scratch, late, *feeds)
    assert versions.read_published(spark, scratch, "fact_sales").count() == before
    # A faulty export, made up for the test: no line has a quantity.
    faulty = versions.try_load(scratch, late.withColumn("quantity", F.lit("")), *feeds)
    assert not faulty.published and faulty.rejected_lines == faulty.lines > 0
    assert versions.published_version(spark, scratch).number == 1

    assert versions.try_load(scratch, late, *feeds).published
    figures = lake.build_lake(early.unionByName(late), *feeds, f"{scratch}/full")
    for name in ("silver_orders", "fact_sales", "rejected_order_lines"):
        published, full = versions.read_published(spark, scratch, name), lake.read_table(spark, f"{scratch}/full", name)
        assert published.exceptAll(full).isEmpty() and full.exceptAll(published).isEmpty(), name

    suite = {(r.check, r.metric): r.value for r in _suite(spark, inputs, early.unionByName(late)).collect()}
    assert figures["silver_orders"]["clean_lines"] == suite["check_row_counts", "clean_lines"]
    assert figures["silver_orders"]["zero_price"] == suite["check_zero_price", "value"]
    assert figures["fact_sales"]["product_id"] == suite["check_sentinel_exposure", "product_id"] > 0
    assert figures["fact_sales"]["total_revenue"] == suite["check_revenue_control_total", "total_revenue"]


def _suite(spark, inputs, orders):
    m = SalesModel(type(inputs)(orders, inputs.products_raw, inputs.users_raw, inputs.country_aliases))
    from ledgerline.plans.quality import quality_check_suite

    return quality_check_suite(
        orders, m.silver_orders, m.fact_sales_from_silver, m.dim_date, m.dim_product, m.dim_customer,
        m.catalogue_product_keys, m.catalogue_customer_keys,
    )


def test_raw_orders_are_scanned_once_for_silver_and_quarantine(spark, inputs):
    from ledgerline.plans import silver

    plan = silver.sifted_order_lines(inputs.orders_raw, inputs.country_aliases)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("orders_raw.parquet") == 1


# Made-up fact rows: customer, day and amount.
SALES = [(1, 20250115, 10.0, "a"), (1, 20250210, 5.5, "b"), (2, 20250210, 1.0, "b"), (40_000, 20250401, 2.0, "c"), (1, 20250401, 3.0, "c"), (-1, 20250401, 4.0, "d")]


def test_stored_figures_answer_reports_and_refresh_by_month(spark, scratch):
    fact = lambda rows: spark.createDataFrame(rows, "customer_id int, date_id int, line_amount double, invoiceno string").select(
        "invoiceno", "date_id", F.lit(1).alias("product_id"), "customer_id", F.lit("FR").alias("country"),
        F.lit(1).alias("quantity"), F.col("line_amount").alias("unit_price"), "line_amount", F.lit(False).alias("is_return"),
    )
    lake.write_table(fact(SALES), scratch, "fact_sales")
    stored_reports.store_figures(spark, scratch)
    lake.replace_months(fact([*SALES[1:3], (7, 20250211, 100.0, "e")]), scratch, "fact_sales", [202502])
    stored_reports.store_figures(spark, scratch, [202502])
    stored_reports.store_figures(spark, scratch, [])
    monthly = {(r.year, r.month): (float(r.revenue), r.order_count) for r in stored_reports.stored_monthly_revenue(spark, scratch).collect()}
    assert monthly == {(2025, 1): (10.0, 1), (2025, 2): (106.5, 2), (2025, 4): (9.0, 2)}
    written = lake.read_table(spark, scratch, "fact_sales")
    trailing = lambda df: {r.country: r.revenue for r in df.select("country", "revenue").collect() if r.country == "FR"}
    stored = stored_reports.stored_revenue_by_country(spark, scratch, "2025-05-01")
    assert trailing(stored) == trailing(reports.revenue_by_country_trailing(written, "2025-05-01")) == {"FR": 115.5}

    periods = stored_reports.active_customers_by_period(stored_reports.customer_bitmaps(fact(SALES))).collect()
    assert {(r.period, str(r.period_start)): (r.customers, r.new_customers) for r in periods} == {
        ("month", "2025-01-01"): (1, 1), ("month", "2025-02-01"): (2, 1), ("month", "2025-04-01"): (2, 1),
        ("quarter", "2025-01-01"): (2, 2), ("quarter", "2025-04-01"): (2, 1), ("year", "2025-01-01"): (3, 3),
    }


def test_profiles_of_new_batches_join_earlier_ones(spark, scratch):
    columns = "invoiceno string, productid string, quantity string, invoicedate string, unitprice string, customerid string, country string, ingestion_date string"
    line = lambda i, quantity, batch: (str(i), "1", quantity, "2025-01-01", "1.0", "", None, batch)
    first = [line(i, "x" if i % 5 == 0 else "2", "2025-01-01") for i in range(20_000)]
    later = [line(i, "3", "2025-01-02") for i in range(10_000, 40_000)] + [line(1, "4", None)]
    for rows in (first, later, later):
        stored_reports.add_batch_profiles(spark.createDataFrame(rows, columns), f"{scratch}/profiles")
    history = stored_reports.batch_profile_history(spark.read.parquet(f"{scratch}/profiles")).collect()
    found = {(r.ingestion_date, r.column_name): r for r in history}
    assert len(history) == len(found) == 14
    assert found["2025-01-01", "quantity"][2:] == (20_000, 0, 4_000, 2.0, 2.0)
    assert found["2025-01-02", "quantity"][2:] == (30_000, 0, 0, 1.0, 3.0)
    assert found["2025-01-02", "customerid"][2:] == (30_000, 30_000, 0, 1.0, 1.0)
    assert found["2025-01-02", "country"][2:] == (30_000, 30_000, 0, 0.0, 0.0)
    assert found["2025-01-02", "invoiceno"].distinct_so_far == pytest.approx(40_000, rel=0.05)


def test_profiles_keep_sketches_of_batches_but_no_values_in_memory(spark):
    lines = spark.createDataFrame([], LANDED_ORDER_SCHEMA)
    plan = stored_reports.batch_profiles(lines)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)
    assert keys and all(re.fullmatch(r"ingestion_date#\d+", key) for key in keys)


def test_an_id_with_two_titles_in_both_lists_gives_four_rows(spark):
    fact = spark.createDataFrame([(1, 5.0, 2), (2, 1.0, 9)], "product_id int, line_amount double, quantity int")
    titles = spark.createDataFrame([(1, "old"), (1, "new"), (2, None)], "product_id int, title string")
    rows = reports.top_products_revenue_vs_units(fact, titles).collect()
    assert sorted((r.product_id, r.title) for r in rows if r.title) == [(1, "new"), (1, "new"), (1, "old"), (1, "old")]
    assert len(rows) == 5


def test_refreshed_figures_equal_the_trend_over_all_batches(spark, sf_small):
    refreshed = jobs.refresh_monthly_reports(spark, sf_small)
    from ledgerline.plans import lake_sql

    sql = lake_sql.with_lake_views(reports.MONTHLY_REVENUE_TREND_SQL)
    assert_same_rows(refreshed.select("year", "month", "revenue", "order_count"), f"SELECT year, month, revenue, order_count FROM ({sql})", sf_small)
