"""How lake builds, refreshes and corrections move rows: once at most where they are written by month."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import lake

SILVER = "invoiceno string, product_id int, quantity int, unit_price double, line_amount double, customer_id int, country string, is_return boolean, invoice_date date"


def exchanges(df) -> int:
    """Shuffles in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange RoundRobin") + plan.count("Exchange rangepartitioning")


@pytest.fixture()
def silver_lines(spark):
    lines = [("0", None, "2026-01-05"), ("0", 1, "2026-01-05"), ("1", 1, "2026-01-06"), ("1", 1, "2026-02-07")]
    rows = [(invoice, product, 2, 3.0, 6.0, 7, "FR", False, dt.date.fromisoformat(day)) for invoice, product, day in lines]
    return spark.createDataFrame(rows, SILVER)


def test_repeats_are_dropped_in_the_shuffle_that_gathers_months(silver_lines):
    rows = lake.distinct_by_folder(silver_lines.unionByName(silver_lines), "silver_orders")
    assert exchanges(lake.by_folder(rows, "silver_orders")) == 1
    assert sorted((r.invoiceno, r.invoice_month) for r in rows.collect()) == [("0", 202601), ("0", 202601), ("1", 202601), ("1", 202602)]


def test_lines_of_an_invoice_lie_together_and_derived_columns_are_not_shuffled(spark, silver_lines):
    lines = silver_lines.crossJoin(spark.range(40).select(F.col("id").cast("int").alias("n"))).withColumn("product_id", F.col("n")).drop("n")
    blank = lines.withColumn("invoiceno", F.lit(" "))
    rows = lake.distinct_silver_lines(lines.unionByName(blank))
    plan = lake.distinct_silver_lines(silver_lines)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan.split("Exchange hashpartitioning")[1].splitlines()[1]
    assert "Project" in shuffled and "line_amount" not in shuffled and "is_return" not in shuffled
    spread = rows.withColumn("task", F.spark_partition_id()).groupBy("invoiceno", "invoice_month").agg(F.count_distinct("task").alias("tasks"))
    # Partitions this small would be read by one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        several = {(r.invoiceno, r.invoice_month): r.tasks > 1 for r in spread.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert several == {("0", 202601): False, ("1", 202601): False, ("1", 202602): False, (" ", 202601): True, (" ", 202602): True}
    assert sorted(rows.drop("invoice_month").where("invoiceno = '0'").collect()) == sorted(lines.where("invoiceno = '0'").distinct().collect())


def test_months_without_new_rows_are_emptied(spark, silver_lines, scratch):
    lake.write_table(silver_lines, scratch, "silver_orders")
    lake.replace_months(silver_lines.where("invoiceno = '0'"), scratch, "silver_orders", [202602])
    assert lake.read_table(spark, scratch, "silver_orders", [202602]).isEmpty()
    lake.replace_months(silver_lines.where("false"), scratch, "silver_orders", [202601])
    assert lake.read_table(spark, scratch, "silver_orders").isEmpty()


def test_rows_that_a_table_lacks(spark):
    columns = ["a", "b"]
    new = spark.createDataFrame([(1, None), (1, 2.0), (2, 2.0), (None, None)], "a int, b double")
    known = spark.createDataFrame([(1, None), (2, 3.0), (None, None), (None, None)], "a int, b double")
    lacking = lake.rows_lacking(new, known, columns)
    assert sorted(map(tuple, lacking.collect())) == [(1, 2.0), (2, 2.0)]
    assert lake.rows_lacking(new, known.where("a = 9"), columns).count() == 4


def test_lines_of_a_month_are_stored_by_day_and_invoice(spark, silver_lines, scratch):
    days = spark.range(9, -1, -1).select(F.date_add(F.lit("2026-03-01").cast("date"), F.col("id").cast("int")).alias("day"))
    rows = silver_lines.limit(1).crossJoin(days).withColumn("invoice_date", F.col("day")).drop("day").coalesce(1)
    lake.write_table(rows.withColumn(lake.MONTH_COLUMN, F.lit(202603)), scratch, "silver_orders")
    assert [row.invoice_date.day for row in lake.read_table(spark, scratch, "silver_orders").collect()] == list(range(1, 11))


def test_stored_lines_lose_their_customer_and_merge_with_equal_ones(spark, silver_lines, scratch):
    nobody = silver_lines.limit(1).withColumn("customer_id", F.lit(None).cast("int"))
    other = silver_lines.limit(1).withColumn("customer_id", F.lit(8))
    lake.write_table(silver_lines.unionByName(nobody).unionByName(other), scratch, "silver_orders")
    left = lake.silver_lines_without_customers(spark, scratch, spark.createDataFrame([(7,)], "id long"), [202601])
    assert left.columns == [*silver_lines.columns, lake.MONTH_COLUMN]
    found = sorted((row.invoiceno, row.product_id or 0, row.customer_id or 0) for row in left.collect())
    assert found == [("0", 0, 0), ("0", 0, 8), ("0", 1, 0), ("1", 1, 0)]


def test_product_groups_read_a_written_fact(spark, sf_small, monkeypatch):
    monkeypatch.setattr(jobs.graphs, "product_co_purchase_groups", lambda fact: fact)
    assert all("fact_sales" in file for file in jobs.product_co_purchase_groups(spark, sf_small).inputFiles())
