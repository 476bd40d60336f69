"""Totals that different jobs must agree on, over the small test tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline import jobs


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=0.005)


def test_trailing_country_rows_sum_to_their_total(spark, sf_small):
    rows = jobs.revenue_by_country_trailing(spark, sf_small).collect()
    total = [r.revenue for r in rows if r.country is None]
    assert len(total) == 1
    assert _close(sum(r.revenue for r in rows if r.country is not None), total[0])


def test_monthly_revenue_sums_to_the_control_total(spark, sf_small):
    months = jobs.monthly_revenue_trend(spark, sf_small).agg(F.sum("revenue")).first()[0]
    control = jobs.check_revenue_control_total(spark, sf_small).first().total_revenue
    assert _close(months, control)


def test_month_country_rows_sum_to_their_month(spark, sf_small):
    trend = {(r.year, r.month): r.revenue for r in jobs.monthly_revenue_trend(spark, sf_small).collect()}
    split = jobs.revenue_by_month_country(spark, sf_small).groupBy("year", "month").agg(F.sum("revenue").alias("r"))
    for r in split.collect():
        assert _close(r.r, trend[(r.year, r.month)])


def test_grouping_set_levels_agree(spark, sf_small):
    rows = jobs.country_revenue_grouping_sets(spark, sf_small).collect()
    total = [r for r in rows if r.country is None and r.year is None]
    countries = [r for r in rows if r.country is not None and r.year is None]
    months = [r for r in rows if r.year is not None]
    assert len(total) == 1
    assert _close(sum(r.revenue for r in countries), total[0].revenue)
    assert sum(r.lines for r in countries) == total[0].lines == sum(r.lines for r in months)


def test_stream_metrics_new_lines_sum_to_silver(spark, sf_small):
    new_lines = jobs.stream_batch_quality_metrics(spark, sf_small).agg(F.sum("new_lines")).first()[0]
    assert new_lines == jobs.silver_orders(spark, sf_small).count()


def test_rejected_and_valid_lines_cover_every_raw_line(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/orders_raw.parquet").count()
    rejected = jobs.rejected_order_lines(spark, sf_small).count()
    volumes = jobs.batch_volume_profile(spark, sf_small).agg(F.sum("valid_lines")).first()[0]
    assert rejected + volumes == raw
