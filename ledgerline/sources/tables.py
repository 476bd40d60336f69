"""Loading the four raw input tables of the lake from a folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("orders_raw", "products_raw", "users_raw", "country_aliases")


@dataclass(frozen=True)
class LakeInputs:
    """The raw order lines, the two catalogue feeds and the country spelling rules."""

    orders_raw: DataFrame
    products_raw: DataFrame
    users_raw: DataFrame
    country_aliases: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_inputs(spark: SparkSession, data_dir: str) -> LakeInputs:
    """Lazily open the four raw tables found in ``data_dir``."""
    return LakeInputs(*(read_table(spark, data_dir, name) for name in RAW_TABLES))
