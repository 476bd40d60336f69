"""Packing tokenized documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest document that still fits.  Then
its smallest document is taken out again if two unpacked documents fill the gap
it leaves more tightly.  Lengths are whole numbers up to the sequence length, so
a count per length finds every fit directly.

Documents are dealt evenly into independent shares of a fixed expected size, one
per task: memory stays bounded, and each share leaves at most about one sequence
partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import unused_name
from ledgerline.llm.tokens import word_encoder
from ledgerline.sources.workspace import materialize

SEQUENCE_LENGTH = 4096
END_ID = 1

# Pieces packed together in one task.
SHARE_ROWS = 10_000


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Token ids of every document, followed by ``end_id`` and cut into pieces of ``max_length``.

    Columns: the identifier as ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    Null and empty texts are just ``end_id``.  ``tokenizer_file`` must exist on every executor.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema[id_col].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                rows, pieces, starts, blobs = [], [], [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    ids = encoder.encode(text or "") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * max_length)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(at // 4)
                        blobs.append(ids[at : at + 4 * max_length])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(b) // 4 for b in blobs], pa.int64()),
                        pa.array(blobs, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    schema = f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


class LengthCounts:
    """How many unpacked documents there are of each length, and the longest one up to any length."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.count = np.bincount(lengths, minlength=capacity + 1)
        every = np.arange(capacity + 1)
        self.longest = np.maximum.accumulate(np.where(self.count > 0, every, 0))
        self.every = every

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if self.count[length] == 0:
            self.longest[length : np.searchsorted(self.longest, length, "right")] = self.longest[length - 1]

    def put_back(self, length: int) -> None:
        self.count[length] += 1
        if self.count[length] == 1:
            self.longest[length : np.searchsorted(self.longest, length, "left")] = length

    def best_pair(self, room: int) -> tuple[int, int]:
        """Two unpacked documents of the largest total up to ``room``; (0, 0) if there are none."""
        first = self.every[1:room][self.count[1:room] > 0]
        if not len(first):
            return 0, 0
        # The second is no longer than the first, and another document where lengths are equal.
        alone = self.count[first] == 1
        second = self.longest[np.minimum(first - alone, room - first)]
        total = np.where(second > 0, first + second, 0)
        best = int(total.argmax())
        return (int(first[best]), int(second[best])) if total[best] else (0, 0)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of the sequence and the place in it for each length, from 1 to ``capacity``."""
    left = LengthCounts(lengths, capacity)
    sequences: list[list[int]] = []
    unpacked = len(lengths)
    while unpacked:
        room, filled = capacity, []
        while room and (length := int(left.longest[room])):
            left.take(length)
            filled.append(length)
            room -= length
        if room and filled:
            smallest = filled[-1]
            pair = left.best_pair(room + smallest)
            if sum(pair) > smallest:
                left.put_back(smallest)
                filled.pop()
                for length in pair:
                    left.take(length)
                    filled.append(length)
        unpacked -= len(filled)
        sequences.append(filled)
    # The places made for a length go to the documents of that length in their order.
    sizes = np.array([len(s) for s in sequences], dtype=np.int64)
    flat = np.array([x for s in sequences for x in s], dtype=np.int64)
    number = np.repeat(np.arange(len(sequences)), sizes)
    before = np.concatenate([[0], np.cumsum(flat)[:-1]]) if len(flat) else flat
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    offset = before - before[first] if len(flat) else flat
    places, documents = np.argsort(flat, kind="stable"), np.argsort(lengths, kind="stable")
    sequence_of, offset_of = np.empty_like(flat), np.empty_like(flat)
    sequence_of[documents], offset_of[documents] = number[places], offset[places]
    return sequence_of, offset_of


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, share_rows: int = SHARE_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for every row in a sequence of ``capacity`` tokens.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; each row is packed,
    repeated rows too.  It should be a written table, since rows are numbered by
    their place in its files.  Sequences hold their documents without gaps.
    """
    shares = pieces.count() // share_rows + 1
    share = unused_name(pieces, "share")
    dealt = pieces.withColumn(share, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shares)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(group["length"].to_numpy(np.int64), capacity)
        number = (int(group[share].iloc[0]) << 32) + sequence
        return group.drop(columns=share).assign(sequence_id=number, offset=offset)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy(share).applyInPandas(pack, f"{columns}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place: the columns of :func:`token_pieces`, ids as a CRC-32, and the place.

    Rows that repeat are packed as often as they occur.  An empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(materialize(narrow, "token-pieces"))
