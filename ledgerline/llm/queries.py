"""The corpus operators applied to the tables of a data folder, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.chunk_dedup import repeated_passages
from ledgerline.llm.collocations import collocations
from ledgerline.llm.exact_dedup import exact_duplicates
from ledgerline.llm.host_rules import judged_documents
from ledgerline.llm.licenses import license_notices
from ledgerline.llm.mixing import mixing_plan
from ledgerline.llm.ngram_join import near_duplicate_groups
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.pseudonyms import with_pseudonyms
from ledgerline.llm.quality import fit_quality, held_out, with_quality
from ledgerline.llm.warc import page_number, read_archives, write_archives
from ledgerline.llm.whitening import whitened_vectors
from ledgerline.sources.tables import read_table
from ledgerline.sources.workspace import run_folder


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays: the one with the largest identifier."""
    marked = exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
    return marked.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    planned, names = mixing_plan(docs)
    size, copies = F.col(names["size"]), F.col(names["copies"])
    return planned.select(
        "doc_id",
        size.alias("size"),
        F.col(names["source_size"]).alias("source_size"),
        F.col(names["target"]).alias("target"),
        (size * copies).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the size of its set of 5-word n-grams and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from rules fitted on labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list the records found when the archives are read back."""
    archives = write_archives(read_table(spark, data_dir, "pages"), run_folder(spark, "warc"))
    return read_archives(archives, with_payload=False).select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number("refers_to").alias("refers_to"),
        "target_uri",
    )


def passages_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that also stand in a document with a smaller identifier, and that document."""
    passages = repeated_passages(read_table(spark, data_dir, "documents"))
    return passages.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in documents, with their coverage and place."""
    return license_notices(read_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced under the key in ``spark.ledgerline.pseudonymKey``.

    Without that setting every run draws a key of its own, which nobody can use to undo
    the pseudonyms or to link them with those of another run.
    """
    key = spark.conf.get("spark.ledgerline.pseudonymKey", None) or secrets.token_hex(32)
    return with_pseudonyms(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def documents_judged_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails by itself, and whether it stays once its source is judged too."""
    return judged_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in its first four whitened components; deviations past 64 bits are null."""
    whitened = whitened_vectors(read_table(spark, data_dir, "embeddings"))
    return whitened.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))
