"""Every batch job against its DuckDB restatement over the same small tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import analytics, lake, lake_sql, profiling, quality, reports, stored_reports
from support import assert_same_rows

TABLES = [
    "silver_orders",
    "silver_products",
    "silver_users",
    "dim_date",
    "dim_product",
    "dim_customer",
    "fact_sales",
    "fact_sales_all_lines",
    "rejected_order_lines",
]

MODULE_QUERIES = {
    reports: [
        "revenue_by_country_trailing",
        "top_products_revenue_vs_units",
        "monthly_revenue_trend",
        "average_basket_by_country",
        "top_customers_by_revenue",
        "orphan_key_impact",
    ],
    quality: [
        "check_row_counts",
        "check_zero_price",
        "check_negative_price",
        "check_missing_date_quantity",
        "check_return_flag",
        "check_country_domain",
        "check_referential_integrity",
        "check_sentinel_exposure",
        "check_duplicate_dimension_keys",
        "check_revenue_control_total",
        "reconcile_silver_gold",
        "quality_check_suite",
    ],
    profiling: [
        "invoice_date_parse_audit",
        "profile_columns",
        "profile_rule_violations",
        "profile_date_formats",
        "profile_duplicates",
        "profile_country_spellings",
        "profile_missing_brand_by_category",
        "profile_catalog_sanity",
        "profile_raw_orphans",
        "profile_rule_orphan_overlap",
        "orphan_products_list",
        "orphan_customers_list",
        "resent_lines_across_batches",
        "late_arrival_profile",
        "batch_volume_profile",
        "order_line_fates",
    ],
    stored_reports: ["active_customers_by_period"],
    analytics: [
        "revenue_by_month_country",
        "revenue_by_category_brand",
        "returns_by_country",
        "cancellations_by_month",
        "customer_summary",
        "product_sales_summary",
        "daily_revenue",
        "top_products_per_country",
        "revenue_by_customer_city",
        "basket_size_distribution",
        "year_over_year_monthly_revenue",
        "order_price_vs_catalog",
        "customer_revenue_concentration",
        "country_revenue_grouping_sets",
        "invoice_country_conflicts",
        "customer_cohort_retention",
        "price_change_history",
        "late_line_impact_by_month",
        "match_returns_to_sales",
        "related_products",
        "stock_cover",
    ],
}

CASES = [(name, lake_sql.view_query(name)) for name in TABLES] + [
    (name, lake_sql.with_lake_views(getattr(module, name.upper() + "_SQL")))
    for module, names in MODULE_QUERIES.items()
    for name in names
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name", ["silver_orders", "fact_sales", "orphan_key_impact", "profile_columns", "quality_check_suite", "late_line_impact_by_month", "match_returns_to_sales", "related_products", "order_line_fates", "top_products_revenue_vs_units"])
def test_odd_tables_match_sql(spark, odd_dir, name):
    """Nulls, repeated rows and repeated keys give the same answers in both engines."""
    module = next((m for m, names in MODULE_QUERIES.items() if name in names), None)
    sql = lake_sql.view_query(name) if module is None else lake_sql.with_lake_views(getattr(module, name.upper() + "_SQL"))
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


FILE_CASES = {
    "land_order_batches": lake.LANDED_ORDER_LINES_SQL,
    "read_order_lines": lake.EXPORTED_ORDER_LINES_SQL,
    "read_product_feed": lake.PRODUCT_FEED_SQL,
    "read_user_feed": lake.USER_FEED_SQL,
    "export_reports_csv": lake_sql.with_lake_views(lake.EXPORTED_REPORT_COUNTS_SQL),
    "lake_build": lake_sql.with_lake_views(lake.LAKE_TABLE_COUNTS_SQL),
    "lake_rebuild_after_stop": lake_sql.with_lake_views(lake.LAKE_TABLE_COUNTS_SQL),
    "lake_refresh_new_batches": lake_sql.with_lake_views(lake.LAKE_TABLE_COUNTS_SQL),
    "lake_refresh_after_stop": lake_sql.view_query("fact_sales"),
    "replace_corrected_batch": lake_sql.with_lake_views(
        lake.LAKE_TABLE_COUNTS_SQL, orders_source="orders_corrected", prelude=lake.CORRECTED_ORDERS_PRELUDE
    ),
    "erase_customers": lake_sql.with_lake_views(lake.CUSTOMERS_LEFT_SQL, prelude=lake.ERASED_CUSTOMERS_PRELUDE),
    "register_lake_catalog": lake_sql.with_lake_views(lake.CATALOG_TABLE_COUNTS_SQL),
}


@pytest.mark.parametrize("name", list(FILE_CASES))
def test_file_job_matches_sql(spark, sf_small, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), FILE_CASES[name], sf_small)


STREAM_CASES = {
    "stream_silver_orders": lake_sql.view_query("silver_orders"),
    "stream_restart_exactly_once": lake_sql.view_query("silver_orders"),
    "stream_fact_upsert": lake_sql.view_query("fact_sales"),
}


@pytest.mark.parametrize("name", list(STREAM_CASES))
def test_stream_ends_equal_to_batch(spark, sf_small, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), STREAM_CASES[name], sf_small)
