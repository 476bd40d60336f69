"""The lake's tables as one lazily built model over a set of raw inputs.

A :class:`SalesModel` turns the raw tables into silver and gold DataFrames on
first use and reuses them, so a report that needs the fact and a dimension
builds (and size-checks) each of them once.  Nothing is computed until an
action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import broadcast_if_bounded, key_set
from ledgerline.plans import gold, silver
from ledgerline.sources.tables import LakeInputs, load_inputs


class SalesModel:
    """Silver and gold tables derived from one :class:`LakeInputs`."""

    def __init__(self, inputs: LakeInputs):
        self.inputs = inputs

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "SalesModel":
        return cls(load_inputs(spark, data_dir))

    @property
    def spark(self) -> SparkSession:
        return self.inputs.orders_raw.sparkSession

    @cached_property
    def typed_lines(self) -> DataFrame:
        return silver.typed_order_lines(self.inputs.orders_raw, self.inputs.country_aliases)

    @cached_property
    def valid_lines(self) -> DataFrame:
        """Lines passing validation, in silver columns plus their batch, repeats kept."""
        return silver.silver_columns(self.typed_lines.where(silver.validity_condition()), "ingestion_date")

    @cached_property
    def silver_orders(self) -> DataFrame:
        return self.valid_lines.drop("ingestion_date").distinct()

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.inputs.products_raw)

    @cached_property
    def silver_users(self) -> DataFrame:
        return silver.silver_users(self.inputs.users_raw)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.silver_orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.silver_users)

    @cached_property
    def product_keys(self) -> DataFrame:
        return gold.dimension_keys(self.dim_product, "product_id", self.inputs.products_raw)

    @cached_property
    def customer_keys(self) -> DataFrame:
        return gold.dimension_keys(self.dim_customer, "customer_id", self.inputs.users_raw)

    @cached_property
    def fact_lines(self) -> DataFrame:
        """The rows of :attr:`fact_sales`, repeats kept."""
        return gold.resolve_fact_lines(self.valid_lines.drop("ingestion_date"), self.product_keys, self.customer_keys)

    @cached_property
    def fact_sales(self) -> DataFrame:
        # Resolving keys before the one deduplication gives the same rows as
        # resolving the deduplicated silver table, with one shuffle fewer.
        return self.fact_lines.distinct()

    @cached_property
    def fact_sales_from_silver(self) -> DataFrame:
        """The same rows as :attr:`fact_sales`, derived from :attr:`silver_orders`.

        For jobs reading both tables: the silver deduplication is then one
        shared exchange, so the raw text is scanned and parsed once.
        """
        return gold.resolve_fact_lines(self.silver_orders, self.product_keys, self.customer_keys).distinct()

    @cached_property
    def fact_sales_all_lines(self) -> DataFrame:
        return gold.resolve_fact_lines(self.silver_orders, self.product_keys, self.customer_keys)

    @cached_property
    def catalogue_product_keys(self) -> DataFrame:
        """Distinct product ids of the silver catalogue."""
        return broadcast_if_bounded(key_set(self.silver_products, "product_id"), bound_by=self.inputs.products_raw)

    @cached_property
    def catalogue_customer_keys(self) -> DataFrame:
        """Distinct customer ids of the silver customer table."""
        return broadcast_if_bounded(key_set(self.silver_users, "customer_id"), bound_by=self.inputs.users_raw)
