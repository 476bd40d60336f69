"""Passages that repeat across documents, found by content-defined chunks.

A gear rolling hash over the last ``WINDOW`` bytes decides where a text is cut, so
an insertion moves no cut but those next to it, and equal passages fall into equal
chunks wherever they stand.  A chunk is too short to tell one document from another, so
runs of ``RUN`` neighbouring chunks are matched by digest.  Runs that follow each other
and occur in the same earlier document form one repeated passage: as each overlaps the
next by all but one chunk, that document holds their chunks in the same order.

Digests are counted with an aggregation that combines before its shuffle; only
the digests that several documents share are joined back to the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.columns import unused_name
from ledgerline.llm.words import run_hashes

# Bytes that a cut depends on.  One place in CUT_EVERY is a cut, but none within MIN_BYTES of the last.
WINDOW, CUT_EVERY, MIN_BYTES = 16, 16, 8

# Neighbouring chunks that are matched together.
RUN = 3

# Words in whole chunks that make a passage.  Chunks at its ends are partly other text, so it loses some there.
MIN_WORDS = 32

# A fixed random number for every byte value.
GEAR = np.random.default_rng(20).integers(0, 2**16, 256, dtype=np.uint16)


def cuts(text: bytes) -> list[int]:
    """Where the chunks of a text end; never within a UTF-8 character."""
    data = np.frombuffer(text, np.uint8)
    # The gear hash h = 2 h + GEAR[byte] in 16 bits, for all places at once: sums over 1, 2, 4, ... bytes.
    rolling, reach = GEAR[data], 1
    while reach < WINDOW:
        longer = rolling.copy()
        longer[reach:] += rolling[:-reach] << np.uint16(reach)
        rolling, reach = longer, 2 * reach
    at_cut = rolling < 2**16 // CUT_EVERY
    at_cut[:-1] &= (data[1:] & 0xC0) != 0x80
    ends, last = [], 0
    for end in (np.flatnonzero(at_cut) + 1).tolist():
        if end - last >= MIN_BYTES:
            ends.append(end)
            last = end
    if last < len(text):
        ends.append(len(text))
    return ends


def text_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All runs of ``RUN`` chunks of all texts.

    Columns: ``id``, ``chunk`` (number of the first one), ``digest``, ``start``, ``bytes``,
    ``words`` and ``words_before``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                rows, columns = [], [[np.array([], np.int64)] for _ in range(6)]
                for row, text in enumerate(batch.column(1).to_pylist()):
                    ends = cuts(text) if text else []
                    runs = len(ends) - RUN + 1
                    if runs < 1:
                        continue
                    bounds = np.array([0, *ends])
                    spaces = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) <= 32)])[bounds]
                    chunks = np.array([xxh3_64_intdigest(text[a:b]) for a, b in zip([0, *ends], ends)], np.uint64)
                    start, before = bounds[:runs], spaces[:runs]
                    found = (np.arange(runs), run_hashes(chunks, RUN).view(np.int64), start, bounds[RUN:] - start, spaces[RUN:] - before, before)
                    for column, values in zip(columns, found):
                        column.append(values)
                    rows.append(np.full(runs, row))
                ids = batch.column(0).take(pa.array(np.concatenate([np.array([], np.int64), *rows])))
                yield pa.RecordBatch.from_arrays(
                    [ids, *[pa.array(np.concatenate(column)) for column in columns]],
                    names=["id", "chunk", "digest", "start", "bytes", "words", "words_before"],
                )

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col), F.col(text_col).cast("binary"))
    return rows.mapInArrow(cut, f"id {id_type}, chunk long, digest long, start long, bytes long, words long, words_before long")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Each passage of ``min_words`` or more that also stands in a document with a smaller identifier.

    Columns: ``id``, ``start`` and ``end`` (bytes of the text in UTF-8), ``words`` and
    ``first_id``, the first document that has them.  Text that several earlier documents
    hold in parts only makes a passage for each part, and none where the parts are short.
    The first document's own passage is not listed, so removing the listed ones leaves one
    of each.  Null and empty texts have no passages, rows without an identifier are not
    compared, and rows that repeat an identifier count as one document.
    """
    runs = text_runs(docs, id_col, text_col)
    shared = runs.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id != last_id")
    later = runs.join(shared.drop("last_id"), "digest").where("id != first_id")
    in_order = Window.partitionBy("id", "first_id").orderBy("chunk")
    return (
        later.withColumn("passage", F.col("chunk") - F.dense_rank().over(in_order))
        .groupBy("id", "first_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("bytes")).alias("end"),
            (F.max(F.col("words_before") + F.col("words")) - F.min("words_before")).alias("words"),
        )
        .where(F.col("words") >= min_words)
        .select("id", "start", "end", "words", "first_id")
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts, all else unchanged."""
    passages, repeats_of, repeated = repeated_passages(docs, id_col, text_col), unused_name(docs, "repeats_of"), unused_name(docs, "repeated_spans")
    spans = passages.groupBy(F.col("id").alias(repeats_of)).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(repeated)
    )
    data = F.col(text_col).cast("binary")
    # Passages from different documents may overlap: what follows one begins where all before it have ended.
    ended = lambda i: F.array_max(F.slice(F.col(repeated), F.lit(1), i + 1)["end"])
    following = lambda i: F.coalesce(F.get(F.col(repeated), i + 1)["start"], F.octet_length(data))
    parts = F.transform(
        repeated,
        lambda span, i: F.substring(data, (ended(i) + 1).cast("int"), F.greatest(F.lit(0), following(i) - ended(i)).cast("int")),
    )
    before = F.substring(data, F.lit(1), F.get(F.col(repeated), F.lit(0))["start"].cast("int"))
    kept = F.aggregate(parts, before, lambda text, part: F.concat(text, part))
    joined = docs.join(spans, docs[id_col] == spans[repeats_of], "left")
    text = F.when(F.col(repeated).isNull(), F.col(text_col)).otherwise(kept.cast("string"))
    return joined.withColumn(text_col, text).select(*docs.columns)
