"""From raw documents to packed training sequences, one written stage after another.

``run(spark, data_dir)`` applies ``STAGES`` to the table ``documents`` of a folder.
Every stage but the last returns documents with the same columns.  What a stage
returns is written as Parquet and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.exact_dedup import drop_exact_duplicates
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import drop_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import keep_good
from ledgerline.llm.queries import tokenizer_file
from ledgerline.sources.tables import read_table
from ledgerline.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, fitted on the table ``labels``, accept."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned out until the sources have their target sizes."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
