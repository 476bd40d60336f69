"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition yields one run: its distinct text digests, each with the
identifier to keep and the number of rows.  Runs are then merged in rounds, as
in a binomial tree: a round joins the runs whose numbers agree once their last
``ROUND_BITS`` bits are cut off, so all runs are one after a logarithmic number
of rounds.  Every round combines equal digests before its exchange and spreads
the rest by digest, so neither a text with very many copies nor the last, single
run meets in one task.  The merged run is written sorted after each round, and
a lost executor repeats at most that round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import unused_name
from ledgerline.operators.relational import broadcast_if_bounded
from ledgerline.sources.workspace import materialize

# Runs merged at once in a round: 2 to this power.
ROUND_BITS = 4

# Texts count as equal only if all three agree: SHA-256, an independent 64-bit hash, and length.
TEXT_KEY = ("digest", "check", "n_bytes")


def text_key(text_col: str) -> list[Column]:
    """The columns ``TEXT_KEY`` of a text; null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64(text).alias("check"),
        F.octet_length(text).alias("n_bytes"),
    ]


def row_key(id_col: str, key: list[str | Column]) -> Column:
    """Identifier and text's key as one value that is never null; rows without an identifier sort last."""
    return F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), *key)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the text's key and the number of the run (input partition) of every row; null text counts as empty."""
    return docs.select(F.col(id_col).alias("id"), *text_key(text_col), F.spark_partition_id().alias("run"))


def merge_runs(digests: DataFrame, keep: str) -> DataFrame:
    """One row per distinct text: its key, ``keep_id`` and ``group_size``.

    ``keep`` is ``smallest`` or ``largest``: which identifier of equal texts stays.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    runs = digests.select("run", *TEXT_KEY, F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    last_run = digests.agg(F.max("run")).first()[0] or 0
    while True:
        merged = runs.groupBy(F.shiftright("run", ROUND_BITS).alias("run"), *TEXT_KEY).agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        runs = materialize(merged.sortWithinPartitions("run", "digest"), "digest-runs")
        last_run >>= ROUND_BITS
        if last_run == 0:
            return runs.drop("run")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Which row of each group of equal texts stays, one result row per input row.

    Columns: ``id``, ``keep_id`` (identifier of the row that stays), ``group_size``,
    ``kept`` and ``digest`` (binary SHA-256 of the text in UTF-8).  Null and empty
    texts are equal.  A null identifier is never preferred; in a group without any
    identifier ``keep_id`` is null and all its rows stay.  Rows that repeat both
    identifier and text are the same document and share one fate.  An empty table
    gives an empty result; columns other than the two named are not read.
    """
    digests = materialize(text_digests(docs, id_col, text_col), "text-digests")
    groups = merge_runs(digests, keep)
    return digests.join(groups, list(TEXT_KEY)).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def row_name(key: Column) -> Column:
    """128 bits that name a ``row_key``: short enough to send those of millions of rows to every executor."""
    return F.struct(F.xxhash64(key).alias("first"), F.xxhash64(F.lit("second"), key).alias("second"))


def without_rows(docs: DataFrame, dropped: DataFrame, repeated: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose key is in ``dropped``, and with one row for each key in ``repeated``.

    Both have one column, a ``row_key``.  Of rows with the same key, the one whose
    other columns come first when written as JSON stays.  Rows to drop are sent to all
    executors by name, so no text is shuffled for them up to the broadcast bound.
    """
    name, row = unused_name(docs, "row_name"), unused_name(docs, "first_row")
    names = lambda keys: keys.select(row_name(F.col(keys.columns[0])).alias(name))
    left = docs.withColumn(name, row_name(row_key(id_col, text_key(text_col))))
    left = left.join(broadcast_if_bounded(names(dropped), bound_by=dropped), name, "left_anti")
    if repeated.isEmpty():
        return left.drop(name)
    others = [F.col(c) for c in docs.columns if c not in (id_col, text_col)]
    order = F.to_json(F.struct(F.col(text_col).isNull().alias("no_text"), F.struct(*others).alias("others") if others else F.lit(0)))
    repeated = broadcast_if_bounded(names(repeated), bound_by=repeated)
    first = left.join(repeated, name, "left_semi").groupBy(name).agg(F.min_by(F.struct(*docs.columns), order).alias(row))
    return left.join(repeated, name, "left_anti").drop(name).unionByName(first.select(f"{row}.*"))


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    The row with the identifier to keep stays.  Where several rows have it, or none
    of a text's rows has an identifier, ``without_rows`` says which one.
    """
    digests = materialize(text_digests(docs, id_col, text_col), "text-digests")
    copies = digests.join(merge_runs(digests, keep).where("group_size > 1"), list(TEXT_KEY)).select(
        row_key("id", list(TEXT_KEY)).alias("row"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
    copies = materialize(copies, "copies")
    repeated = copies.where("kept").groupBy("row").count().where("count > 1").select("row")
    return without_rows(docs, copies.where("not kept").select("row"), materialize(repeated, "repeated-rows"), id_col, text_col)
