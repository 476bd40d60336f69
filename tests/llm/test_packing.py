"""Packing against the tokenizer library itself and the rules of a full, gapless layout."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.packing import best_two_fit, pack_documents, token_pieces
from ledgerline.llm.queries import tokenizer_file
from ledgerline.llm.tokens import WordEncoder
from ledgerline.sources.tables import read_table


def library_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_tokenizers(spark, odd_dir):
    odd = [
        "", " ", "a  b\n\nc", "It's I'LL we'RE 'S", "ΑΣ ΟΔΟΣ", "é café İI ı", "x y z\x1cq\x85r\tb",
        "<|endoftext|>a <|startoftext|>", "½ ² ª x²3 12345", "中文字 テスト 한국어", "🙂🙂 a🙂", "soft­hyphen", "ﬁ ŉ ǅ ß ẞ", "__a_b-- $$%",
    ]
    texts = odd + [r["text"] or "" for r in read_table(spark, odd_dir, "documents").limit(300).collect()]
    encoder = WordEncoder(tokenizer_file())
    for text, ids in zip(texts, library_ids(texts)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text[:80]


def test_every_length_gets_its_own_gapless_place():
    rng = random.Random(5)
    for lengths in ([], [7], [10], [5, 5, 5], [1] * 40, [rng.randint(1, 100) for _ in range(3000)]):
        capacity = 100 if len(lengths) > 100 else 10
        sequence, offset = best_two_fit(np.array(lengths, dtype=np.int64), capacity)
        ends = {}
        for s, o, n in sorted(zip(sequence, offset, lengths)):
            assert o == ends.get(s, 0)
            ends[s] = o + n
        assert all(end <= capacity for end in ends.values())
        assert len(ends) <= sum(lengths) / capacity * 1.01 + 1


def test_two_documents_replace_the_smallest_where_they_fit_more_tightly():
    # Greedy filling takes 6 and 3 and leaves 1; taking 2 and 2 instead of 3 fills the sequence.
    sequence, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 0]


def test_documents_are_cut_and_packed_whole(spark):
    texts = ["long text " * 5000, None, "", "short"] + [f"word{i} " * (i % 90) for i in range(300)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, "short", "x"), (None, "short", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    ids = {i: np.array(x + [1], "<u4").tobytes() for i, x in enumerate(library_ids([t or "" for t in texts]))}
    joined = {}
    for r in token_pieces(docs.where("doc_id != 3"), tokenizer_file()).orderBy("doc_id", "piece").collect():
        assert r["start"] * 4 == len(joined.get(r["doc_id"], b"")) and r["length"] * 4 == len(r["ids"])
        joined[r["doc_id"]] = joined.get(r["doc_id"], b"") + bytes(r["ids"])
    assert joined == {i: x for i, x in ids.items() if i != 3}
    packed = pack_documents(docs, tokenizer_file()).collect()
    assert sum(r["length"] for r in packed) == sum(map(len, ids.values())) // 4 + 2 * len(ids[3]) // 4
    places = {}
    for r in packed:
        start = 4 * r["start"]
        assert r["ids_crc32"] == zlib.crc32(ids[3 if r["doc_id"] is None else r["doc_id"]][start : start + 4 * r["length"]])
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 4096
    assert pack_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_vocabulary_file_comes_from_the_environment():
    assert os.path.exists(tokenizer_file())
