"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as Parquet files
(``orders_raw``, ``products_raw``, ``users_raw`` and ``country_aliases``).
Reports derive the lake's tables from them within their own plan; the only
actions before the result is used count small tables to see whether they can be
broadcast.  Jobs that build a table, land, export or stream write under the
session's shared checkpoint folder and return what they read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import as_double, parse_integer
from ledgerline.operators import labelled_rows
from ledgerline.plans import analytics, estimates, graphs, lake, profiling, quality, reports, scoring, stored_reports
from ledgerline.plans.model import SalesModel
from ledgerline.plans.silver import rejected_order_lines as _rejected_order_lines
from ledgerline.schemas import BATCH_COLUMN, PRODUCT_FEED_SCHEMA, USER_FEED_SCHEMA
from ledgerline.sources import files
from ledgerline.sources.tables import LakeInputs, load_inputs
from ledgerline.sources.workspace import materialize, run_folder
from ledgerline.streaming import orders as streams


def _model(spark: SparkSession, data_dir: str) -> SalesModel:
    return SalesModel.from_dir(spark, data_dir)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write one lake table under a fresh lake root and read it back; silver orders and sales lose their repeats."""
    root = run_folder(df.sparkSession, "lake")
    if name == "silver_orders":
        df = lake.distinct_silver_lines(df)
    elif name == "fact_sales":
        df = lake.distinct_by_folder(df, name)
    lake.write_table(df, root, name)
    return lake.read_table(df.sparkSession, root, name)


# Silver and gold tables.


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, normalised, validated and deduplicated order lines."""
    return _written(_model(spark, data_dir).valid_lines.drop(BATCH_COLUMN), "silver_orders")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, flattened product catalogue."""
    return _written(_model(spark, data_dir).silver_products, "silver_products")


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened customer records."""
    return _written(_model(spark, data_dir).silver_users, "silver_users")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of observed invoice dates."""
    return _written(_model(spark, data_dir).dim_date, "dim_date")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with its unknown member."""
    return _written(_model(spark, data_dir).dim_product, "dim_product")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with its unknown member."""
    return _written(_model(spark, data_dir).dim_customer, "dim_customer")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact with resolved keys, deduplicated after resolution; written after its dimensions."""
    i = load_inputs(spark, data_dir)
    root = run_folder(spark, "lake")
    lake.build_lake(i.orders_raw, i.products_raw, i.users_raw, i.country_aliases, root)
    return lake.read_table(spark, root, "fact_sales")


def fact_sales_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact keeping every silver line."""
    return _model(spark, data_dir).fact_sales_all_lines


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines dropped by validation, with the first rule each breaks."""
    m = _model(spark, data_dir)
    return _written(_rejected_order_lines(m.inputs.orders_raw, m.inputs.country_aliases), "rejected_order_lines")


# Business reports.


def revenue_by_country_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country over the three months before the default date, with a total."""
    return reports.revenue_by_country_trailing(_model(spark, data_dir).fact_sales)


def top_products_revenue_vs_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by revenue beside top ten by units."""
    m = _model(spark, data_dir)
    return reports.top_products_revenue_vs_units(m.fact_sales, m.dim_product)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and invoices with month-on-month change."""
    return reports.monthly_revenue_trend(_model(spark, data_dir).fact_sales)


def average_basket_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average invoice value per delivery country."""
    return reports.average_basket_by_country(_model(spark, data_dir).fact_sales)


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the highest net revenue."""
    m = _model(spark, data_dir)
    return reports.top_customers_by_revenue(m.fact_sales, m.dim_customer)


def orphan_key_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue by key status: valid, customer, product or both missing."""
    m = _model(spark, data_dir)
    return reports.orphan_key_impact(m.fact_sales, m.dim_customer, m.dim_product)


# Quality checks.


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw lines against silver lines."""
    m = _model(spark, data_dir)
    return quality.check_row_counts(m.inputs.orders_raw, m.silver_orders)


def check_zero_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines with a zero price; expected 0."""
    return quality.check_zero_price(_model(spark, data_dir).silver_orders)


def check_negative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines with a negative price and positive quantity; expected 0."""
    return quality.check_negative_price(_model(spark, data_dir).silver_orders)


def check_missing_date_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines missing a date or a quantity; expected 0 and 0."""
    return quality.check_missing_date_quantity(_model(spark, data_dir).silver_orders)


def check_return_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled invoice lines not flagged as returns; expected 0."""
    return quality.check_return_flag(_model(spark, data_dir).silver_orders)


def check_country_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivery countries of silver lines."""
    return quality.check_country_domain(_model(spark, data_dir).silver_orders)


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines with a product or customer missing from the catalogues."""
    m = _model(spark, data_dir)
    return quality.check_referential_integrity(m.silver_orders, m.catalogue_product_keys, m.catalogue_customer_keys)


def check_sentinel_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and units on the unknown product and the unknown customer."""
    return quality.check_sentinel_exposure(_model(spark, data_dir).fact_sales)


def check_duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in the three dimensions."""
    m = _model(spark, data_dir)
    return quality.check_duplicate_dimension_keys(m.dim_date, m.dim_product, m.dim_customer)


def check_revenue_control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fact revenue to two decimals."""
    return quality.check_revenue_control_total(_model(spark, data_dir).fact_sales)


def reconcile_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver against gold: rows, revenue and orphan counts."""
    m = _model(spark, data_dir)
    return quality.reconcile_silver_gold(
        m.silver_orders, m.fact_sales_from_silver, m.catalogue_product_keys, m.catalogue_customer_keys
    )


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check figure as a labelled row."""
    m = _model(spark, data_dir)
    return quality.quality_check_suite(
        m.inputs.orders_raw,
        m.silver_orders,
        m.fact_sales_from_silver,
        m.dim_date,
        m.dim_product,
        m.dim_customer,
        m.catalogue_product_keys,
        m.catalogue_customer_keys,
    )


# Profiling of the raw inputs.


def invoice_date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct raw invoice-date text parses."""
    return profiling.invoice_date_parse_audit(_model(spark, data_dir).inputs.orders_raw)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unparseable and distinct values per raw order column."""
    return profiling.profile_columns(_model(spark, data_dir).inputs.orders_raw)


def profile_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, invoices and quantity range per validation rule."""
    m = _model(spark, data_dir)
    return profiling.profile_rule_violations(m.inputs.orders_raw, m.inputs.country_aliases)


def profile_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice dates by format."""
    return profiling.profile_date_formats(_model(spark, data_dir).inputs.orders_raw)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies against lines sharing invoice and product."""
    return profiling.profile_duplicates(_model(spark, data_dir).inputs.orders_raw)


def profile_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw country spellings with counts and mapped codes."""
    m = _model(spark, data_dir)
    return profiling.profile_country_spellings(m.inputs.orders_raw, m.inputs.country_aliases)


def profile_missing_brand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing brands per product category."""
    return profiling.profile_missing_brand_by_category(_model(spark, data_dir).inputs.products_raw)


def profile_catalog_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue price, discount and id sanity figures."""
    return profiling.profile_catalog_sanity(_model(spark, data_dir).inputs.products_raw)


def profile_raw_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orphan lines and their amount before cleaning."""
    i = _model(spark, data_dir).inputs
    return profiling.profile_raw_orphans(i.orders_raw, i.country_aliases, i.products_raw, i.users_raw)


def profile_rule_orphan_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orphan lines also removed by each exclusion rule."""
    i = _model(spark, data_dir).inputs
    return profiling.profile_rule_orphan_overlap(i.orders_raw, i.country_aliases, i.products_raw, i.users_raw)


def orphan_products_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched product ids of silver lines."""
    m = _model(spark, data_dir)
    return profiling.orphan_products_list(m.silver_orders, m.catalogue_product_keys)


def orphan_customers_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched customer ids of silver lines."""
    m = _model(spark, data_dir)
    return profiling.orphan_customers_list(m.silver_orders, m.catalogue_customer_keys)


def resent_lines_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines landed in more than one batch."""
    return profiling.resent_lines_across_batches(_model(spark, data_dir).inputs.orders_raw)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines by landing delay in days."""
    return profiling.late_arrival_profile(_model(spark, data_dir).valid_lines)


def batch_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid and rejected lines per batch."""
    m = _model(spark, data_dir)
    return profiling.batch_volume_profile(m.inputs.orders_raw, m.inputs.country_aliases)


# Sales analytics.


def revenue_by_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, invoices and lines per month and country."""
    return analytics.revenue_by_month_country(_model(spark, data_dir).fact_sales)


def revenue_by_category_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and lines per product category and brand."""
    m = _model(spark, data_dir)
    return analytics.revenue_by_category_brand(m.fact_sales, m.dim_product)


def returns_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines, returned amount and gross sales per country."""
    return analytics.returns_by_country(_model(spark, data_dir).fact_sales)


def cancellations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled invoices and their amount per month."""
    return analytics.cancellations_by_month(_model(spark, data_dir).fact_sales)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history figures per known customer."""
    return analytics.customer_summary(_model(spark, data_dir).fact_sales)


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales figures per product key."""
    return analytics.product_sales_summary(_model(spark, data_dir).fact_sales)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, invoices and lines per invoice day."""
    m = _model(spark, data_dir)
    return analytics.daily_revenue(m.fact_sales, m.dim_date)


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling known products of each country."""
    return analytics.top_products_per_country(_model(spark, data_dir).fact_sales)


def revenue_by_customer_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer home city."""
    m = _model(spark, data_dir)
    return analytics.revenue_by_customer_city(m.fact_sales, m.dim_customer)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices by number of lines, with their average value."""
    return analytics.basket_size_distribution(_model(spark, data_dir).fact_sales)


def year_over_year_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return analytics.year_over_year_monthly_revenue(_model(spark, data_dir).fact_sales)


def order_price_vs_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged prices against catalogue and discounted prices."""
    m = _model(spark, data_dir)
    return analytics.order_price_vs_catalog(m.fact_sales, m.dim_product)


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of revenue held by the top customers."""
    return analytics.customer_revenue_concentration(_model(spark, data_dir).fact_sales)


def country_revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country and month with subtotals and a grand total."""
    return analytics.country_revenue_grouping_sets(_model(spark, data_dir).fact_sales)


# Files: landing, reading, exporting and registering.


def land_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every batch as raw text, re-land the latest one, and read all batches back."""
    orders_raw = load_inputs(spark, data_dir).orders_raw
    raw_zone = run_folder(spark, "raw-orders")
    lake.land_batches(orders_raw, raw_zone)
    latest = orders_raw.agg(F.max(BATCH_COLUMN)).first()[0]
    if latest is not None:
        lake.land_batches(orders_raw, raw_zone, [latest])
    return files.scan_order_batches(spark, raw_zone)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order lines as comma-delimited exports, one folder per batch, and scan them back."""
    orders_raw = load_inputs(spark, data_dir).orders_raw
    exports = run_folder(spark, "order-exports")
    files.write_order_exports(orders_raw, exports)
    return files.scan_order_exports(spark, exports)


def read_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product feed as JSON Lines and read it back with its declared schema."""
    folder = run_folder(spark, "product-feed")
    files.write_json_lines(load_inputs(spark, data_dir).products_raw, folder)
    return files.scan_json_lines(spark, folder, PRODUCT_FEED_SCHEMA)


def read_user_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer feed as JSON Lines and read it back with its declared schema."""
    folder = run_folder(spark, "user-feed")
    files.write_json_lines(load_inputs(spark, data_dir).users_raw, folder)
    return files.scan_json_lines(spark, folder, USER_FEED_SCHEMA)


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six business reports as quoted CSV and count the data lines written."""
    m = _model(spark, data_dir)
    fact = _written(m.fact_lines, "fact_sales")
    folders = lake.export_reports(fact, m.dim_product, m.dim_customer, run_folder(spark, "reports"))
    counts = [
        spark.read.option("header", "true").csv(folder).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )
        for name, folder in folders.items()
    ]
    return labelled_rows(counts)


def lake_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven lake tables under a fresh lake root and count them back."""
    i = load_inputs(spark, data_dir)
    root = run_folder(spark, "lake")
    lake.build_lake(i.orders_raw, i.products_raw, i.users_raw, i.country_aliases, root)
    return lake.table_counts(spark, root)


def lake_rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build while the fact is being written, then run the build again to completion."""
    i = load_inputs(spark, data_dir)
    root = run_folder(spark, "lake")
    lake.build_lake(i.orders_raw, i.products_raw, i.users_raw, i.country_aliases, root, tables=lake.LAKE_TABLES[:-1])
    # A stopped write leaves the files of the tasks that had ended.
    fact = lake.build_fact(spark, root, lake.read_table(spark, root, "silver_orders"))
    lake.write_table(fact.where(F.xxhash64("invoiceno") % 2 == 0), root, "fact_sales")
    lake.build_lake(i.orders_raw, i.products_raw, i.users_raw, i.country_aliases, root)
    return lake.table_counts(spark, root)


DEFAULT_REFRESH_CUTOFF = "2026-03-31"


def _built_and_landed(spark: SparkSession, data_dir: str, cutoff: str) -> tuple[str, str, DataFrame]:
    """A lake built from the batches up to ``cutoff``, with the later ones landed: raw zone, lake root and aliases."""
    i = load_inputs(spark, data_dir)
    root = run_folder(spark, "lake")
    raw_zone, lake_root = f"{root}/raw/orders_raw", f"{root}/tables"
    batch = F.col(BATCH_COLUMN)
    files.write_order_batches(i.orders_raw.where(batch <= cutoff), raw_zone)
    lake.build_lake(files.scan_order_batches(spark, raw_zone), i.products_raw, i.users_raw, i.country_aliases, lake_root)
    files.write_order_batches(i.orders_raw.where(batch > cutoff), raw_zone)
    return raw_zone, lake_root, i.country_aliases


def lake_refresh_new_batches(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_REFRESH_CUTOFF) -> DataFrame:
    """Build the lake from the batches up to ``cutoff``, then land and merge the later ones."""
    raw_zone, lake_root, aliases = _built_and_landed(spark, data_dir, cutoff)
    lake.refresh_lake(spark, raw_zone, lake_root, aliases, F.col(BATCH_COLUMN) > cutoff)
    return lake.table_counts(spark, lake_root)


def lake_refresh_after_stop(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_REFRESH_CUTOFF) -> DataFrame:
    """Refresh a lake again after a refresh that ended with the silver orders; returns the sales fact."""
    raw_zone, lake_root, aliases = _built_and_landed(spark, data_dir, cutoff)
    later = F.col(BATCH_COLUMN) > cutoff
    lake.refresh_lake(spark, raw_zone, lake_root, aliases, later, tables=["silver_orders"])
    lake.refresh_lake(spark, raw_zone, lake_root, aliases, later)
    return lake.read_table(spark, lake_root, "fact_sales")


def lake_monthly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue in each monthly folder of the silver orders and the sales fact."""
    i = load_inputs(spark, data_dir)
    root = run_folder(spark, "lake")
    lake.build_lake(i.orders_raw, i.products_raw, i.users_raw, i.country_aliases, root)
    return lake.monthly_figures(spark, root)


def replace_corrected_batch(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Re-land one batch without its blank-customer lines and refresh the tables it feeds.

    ``batch`` defaults to the ingestion date holding the most lines.
    """
    i = load_inputs(spark, data_dir)
    root = run_folder(spark, "lake")
    raw_zone = f"{root}/raw/orders_raw"
    lake_root = f"{root}/tables"
    files.write_order_batches(i.orders_raw, raw_zone)
    lake.build_lake(files.scan_order_batches(spark, raw_zone), i.products_raw, i.users_raw, i.country_aliases, lake_root)
    if batch is None:
        largest = (
            i.orders_raw.where(F.col(BATCH_COLUMN).isNotNull())
            .groupBy(BATCH_COLUMN)
            .count()
            .orderBy(F.col("count").desc(), F.col(BATCH_COLUMN))
            .first()
        )
        batch = largest[BATCH_COLUMN]
    blank_customer = F.col("customerid").isNull() | (F.btrim(F.col("customerid"), F.lit(" ")) == "")
    lake.replace_batch(spark, i.orders_raw.where(~blank_customer), raw_zone, lake_root, i.country_aliases, batch)
    return lake.table_counts(spark, lake_root)


def _built_from_raw_zone(spark: SparkSession, inputs: LakeInputs) -> tuple[dict[str, str], str]:
    """A lake built from its own landed feeds: the folder of each raw table, and the lake root."""
    root = run_folder(spark, "lake")
    raw = {name: f"{root}/raw/{name}" for name in ("orders_raw", "products_raw", "users_raw")}
    files.write_order_batches(inputs.orders_raw, raw["orders_raw"])
    files.write_json_lines(inputs.products_raw, raw["products_raw"])
    files.write_json_lines(inputs.users_raw, raw["users_raw"])
    lake_root = f"{root}/tables"
    lake.build_lake(
        files.scan_order_batches(spark, raw["orders_raw"]),
        files.scan_json_lines(spark, raw["products_raw"], PRODUCT_FEED_SCHEMA),
        files.scan_json_lines(spark, raw["users_raw"], USER_FEED_SCHEMA),
        inputs.country_aliases,
        lake_root,
    )
    return raw, lake_root


def erase_customers(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Erase customers from every zone of a lake; returns the rows and the distinct customers left in each table.

    ``ids`` has one column of customer ids; by default the customers with the role ``moderator``.
    """
    i = load_inputs(spark, data_dir)
    raw, lake_root = _built_from_raw_zone(spark, i)
    if ids is None:
        ids = i.users_raw.where("role = 'moderator'").select("id")
    lake.erase_customers(spark, raw["orders_raw"], raw["users_raw"], lake_root, i.country_aliases, ids)
    tables = {
        "orders_raw": files.scan_order_batches(spark, raw["orders_raw"]).select(parse_integer("customerid").alias("customer_id")),
        "products_raw": files.scan_json_lines(spark, raw["products_raw"], PRODUCT_FEED_SCHEMA),
        "users_raw": files.scan_json_lines(spark, raw["users_raw"], USER_FEED_SCHEMA).select(F.col("id").alias("customer_id")),
        **{name: lake.read_table(spark, lake_root, name) for name in lake.LAKE_TABLES},
    }
    return labelled_rows(
        [
            table.agg(
                F.count(F.lit(1)).alias("row_count"),
                (
                    F.count_distinct(F.when(F.col("customer_id") != -1, F.col("customer_id")))
                    if "customer_id" in table.columns
                    else F.lit(None).cast("long")
                ).alias("customers"),
            ).select(F.lit(name).alias("table_name"), "row_count", "customers")
            for name, table in tables.items()
        ]
    )


LAKE_DATABASE = "ledgerline_lake"


def register_lake_catalog(spark: SparkSession, data_dir: str, database: str = LAKE_DATABASE) -> DataFrame:
    """Land the raw feeds, build the lake, register all ten tables and count them through the catalog."""
    raw, lake_root = _built_from_raw_zone(spark, load_inputs(spark, data_dir))
    locations = {
        "orders_raw": ("csv", raw["orders_raw"], None),
        "products_raw": ("json", raw["products_raw"], PRODUCT_FEED_SCHEMA),
        "users_raw": ("json", raw["users_raw"], USER_FEED_SCHEMA),
        **{name: ("parquet", lake.table_path(lake_root, name), None) for name in lake.LAKE_TABLES},
    }
    lake.register_catalog(spark, database, locations, home=f"{lake_root}/_catalog")
    return labelled_rows(
        [
            spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in locations
        ]
    )


# Stored figures.


def refresh_monthly_reports(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_REFRESH_CUTOFF) -> DataFrame:
    """Store report figures of a lake built up to ``cutoff``, then refresh both with the later batches.

    ``changed`` tells the months whose figures were computed anew.
    """
    raw_zone, lake_root, aliases = _built_and_landed(spark, data_dir, cutoff)
    stored_reports.store_figures(spark, lake_root)
    changed = lake.refresh_lake(spark, raw_zone, lake_root, aliases, F.col(BATCH_COLUMN) > cutoff)
    stored_reports.store_figures(spark, lake_root, changed)
    return stored_reports.stored_monthly_revenue(spark, lake_root).select(
        "year", "month", as_double("revenue").alias("revenue"), "order_count",
        (F.col("year") * 100 + F.col("month")).isin(changed).alias("changed"),
    )


def active_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known customers of each month, quarter and year, and how many of them were new."""
    bitmaps = materialize(stored_reports.customer_bitmaps(_model(spark, data_dir).fact_sales), "customer-bitmaps")
    return stored_reports.active_customers_by_period(bitmaps)


def batch_profile_history(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_REFRESH_CUTOFF) -> DataFrame:
    """Profile the batches up to ``cutoff``, add the later ones, and compare each batch with all before it."""
    orders_raw = load_inputs(spark, data_dir).orders_raw
    profiles = run_folder(spark, "batch-profiles")
    for new in (F.col(BATCH_COLUMN) <= cutoff, F.col(BATCH_COLUMN) > cutoff):
        stored_reports.add_batch_profiles(orders_raw.where(new), profiles)
    return stored_reports.batch_profile_history(spark.read.parquet(profiles))


def order_line_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw order line by what became of it on its way to the sales fact."""
    m = _model(spark, data_dir)
    return profiling.order_line_fates(m.inputs.orders_raw, m.inputs.country_aliases, m.product_keys, m.customer_keys)


def stock_cover(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01", months: int = 3) -> DataFrame:
    """How many days each product's stock lasts at its recent rate of sale."""
    m = _model(spark, data_dir)
    return analytics.stock_cover(m.fact_sales, m.silver_products, as_of, months)


# Streams: batches arrive quarter by quarter in ingestion-date order.


def _replay(spark: SparkSession, data_dir: str, label: str, run_wave) -> tuple[SalesModel, str]:
    """Land the batches wave by wave under a fresh folder, running ``run_wave`` after each wave."""
    m = _model(streams.stream_session(spark), data_dir)
    root = run_folder(spark, label)
    raw_zone = f"{root}/raw/orders_raw"
    streams.replay_batches(m.inputs.orders_raw, raw_zone, lambda wave: run_wave(m, raw_zone, root), files.write_order_batches)
    return m, root


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the silver order table current as batches arrive, deduplicating across all batches."""

    def run(m: SalesModel, raw_zone: str, root: str) -> None:
        lines = streams.order_line_stream(m.spark, raw_zone)
        streams.run_to_files(
            streams.silver_line_stream(lines, m.inputs.country_aliases), f"{root}/silver_orders", f"{root}/_checkpoints/silver", "silver_orders"
        )

    _, root = _replay(spark, data_dir, "stream-silver", run)
    return spark.read.parquet(f"{root}/silver_orders")


def stream_restart_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the streaming silver job in the middle of a batch, restart it from its checkpoint, and finish."""
    m = _model(streams.stream_session(spark), data_dir)
    root = run_folder(spark, "stream-restart")
    raw_zone = f"{root}/raw/orders_raw"
    out, checkpoint = f"{root}/silver_orders", f"{root}/_checkpoints/silver"
    waves = streams.arrival_waves(m.inputs.orders_raw)
    stop_at = len(waves) // 2
    for k, wave in enumerate(waves):
        files.write_order_batches(streams.wave_lines(m.inputs.orders_raw, wave), raw_zone)
        silver_stream = streams.silver_line_stream(streams.order_line_stream(m.spark, raw_zone), m.inputs.country_aliases)
        if k == stop_at:
            streams.start_and_stop_midway(silver_stream, out, checkpoint, "silver_orders_stopped")
        streams.run_to_files(silver_stream, out, checkpoint, "silver_orders")
    return spark.read.parquet(out)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each arriving batch into the sales fact with resolved keys, never repeating a row."""

    def run(m: SalesModel, raw_zone: str, root: str) -> None:
        lines = streams.order_line_stream(m.spark, raw_zone)
        facts = streams.fact_line_stream(lines, m.inputs.country_aliases, m.product_keys, m.customer_keys)
        streams.run_to_files(facts, f"{root}/fact_sales", f"{root}/_checkpoints/fact", "fact_sales")

    _, root = _replay(spark, data_dir, "stream-fact", run)
    return spark.read.parquet(f"{root}/fact_sales")


def stream_daily_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per invoice day and country, updated by late lines whenever they arrive."""

    def run(m: SalesModel, raw_zone: str, root: str) -> None:
        silver_lines = streams.silver_line_stream(streams.order_line_stream(m.spark, raw_zone), m.inputs.country_aliases)
        streams.run_complete_to_table(
            streams.daily_country_revenue_stream(silver_lines), f"{root}/daily_country_revenue", f"{root}/_checkpoints/daily", "daily_country_revenue"
        )

    _, root = _replay(spark, data_dir, "stream-daily", run)
    return streams.daily_country_revenue_table(spark.read.parquet(f"{root}/daily_country_revenue"))


def stream_orphan_line_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per new valid line whose product or customer is unknown, emitted once."""

    def run(m: SalesModel, raw_zone: str, root: str) -> None:
        silver_lines = streams.silver_line_stream(streams.order_line_stream(m.spark, raw_zone), m.inputs.country_aliases)
        alerts = streams.orphan_alert_stream(silver_lines, m.catalogue_product_keys, m.catalogue_customer_keys)
        streams.run_to_files(alerts, f"{root}/orphan_alerts", f"{root}/_checkpoints/alerts", "orphan_alerts")

    _, root = _replay(spark, data_dir, "stream-alerts", run)
    return spark.read.parquet(f"{root}/orphan_alerts")


def stream_batch_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arriving batch: raw, valid, rejected and new-after-deduplication line counts."""

    def run(m: SalesModel, raw_zone: str, root: str) -> None:
        streams.run_batch_metrics(
            streams.order_line_stream(m.spark, raw_zone),
            m.inputs.country_aliases,
            f"{root}/seen_lines",
            f"{root}/batch_metrics",
            f"{root}/_checkpoints/metrics",
        )

    _, root = _replay(spark, data_dir, "stream-metrics", run)
    return streams.batch_metrics_table(spark.read.parquet(f"{root}/batch_metrics"))


# Estimates, forecasts, graphs and scores.


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known customers per month."""
    return estimates.approx_distinct_customers_by_month(_model(spark, data_dir).fact_sales)


def approx_basket_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile basket value per country."""
    return estimates.approx_basket_quantiles_by_country(_model(spark, data_dir).fact_sales)


def approx_top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of units sold."""
    return estimates.approx_top_products_by_units(_model(spark, data_dir).fact_sales)


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line forecast of revenue for the next three months."""
    return estimates.monthly_revenue_forecast(_model(spark, data_dir).fact_sales)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records grouped by shared id, e-mail or phone, transitively."""
    return graphs.customer_identity_clusters(_model(spark, data_dir).inputs.users_raw)


def product_co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of products often bought in the same invoice."""
    return graphs.product_co_purchase_groups(_written(_model(spark, data_dir).fact_lines, "fact_sales"))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores and segments of known customers."""
    return scoring.customer_value_segments(_model(spark, data_dir).fact_sales)


def return_likelihood_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likelihood of each fact line from product, country and price."""
    return scoring.return_likelihood_scoring(_model(spark, data_dir).fact_sales)


def invoice_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices shipped to more than one country, per country."""
    return analytics.invoice_country_conflicts(_model(spark, data_dir).fact_sales)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of first-purchase cohorts by months since their first purchase."""
    return analytics.customer_cohort_retention(_model(spark, data_dir).fact_sales)


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices charged per known product, with the first and last day each was seen."""
    return analytics.price_change_history(_model(spark, data_dir).fact_sales)


def late_line_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each month's revenue after its first close, through lines landed later."""
    m = _model(spark, data_dir)
    return analytics.late_line_impact_by_month(m.valid_lines, m.product_keys, m.customer_keys)


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return with the sale it most likely reverses and the days between them."""
    return analytics.match_returns_to_sales(_written(_model(spark, data_dir).fact_lines, "fact_sales"))


def related_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products most strongly bought together with it."""
    return analytics.related_products(_written(_model(spark, data_dir).fact_lines, "fact_sales"), k)


def country_alias_suggestions(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Country spellings without an alias, the revenue behind them and the alias each may be a typo of."""
    i = load_inputs(spark, data_dir)
    return profiling.country_alias_suggestions(i.orders_raw, i.country_aliases, max_distance)
