"""Exact deduplication against a grouping in plain Python."""

import hashlib
from collections import defaultdict

from ledgerline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, run string, KEEP_ID int"


def test_groups_match_plain_grouping(spark):
    texts = ["a", "b", "a ", "", None, "é" * 30_000, "a", "A"]
    rows = [(i, texts[i * 7 % 8], "x", i) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(40)
    ids = defaultdict(list)
    for i, text, _, _ in rows:
        ids[text or ""].append(i)
    for keep, best in (("smallest", min), ("largest", max)):
        got = {r["id"]: r for r in exact_duplicates(docs, keep=keep).collect()}
        assert len(got) == 200
        for text, members in ids.items():
            for i in members:
                assert (got[i]["keep_id"], got[i]["group_size"]) == (best(members), len(members))
                assert got[i]["kept"] == (i == best(members))
                assert bytes(got[i]["digest"]) == hashlib.sha256(text.encode()).digest()


def test_dropping_copies_keeps_columns_and_one_row_each(spark):
    docs = spark.createDataFrame([(1, "a", "r", 1), (2, "a", None, 2), (3, None, "r", 3), (4, "", "r", 4)], SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]


def test_null_identifiers_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", "r", 1), (5, "a", "r", 1), (5, "a", "r", 1), (None, "b", "r", 1)], SCHEMA)
    got = sorted((r["id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect())
    assert got == [(0, 0, 1, True), (0, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_every_distinct_text_stays_once_with_missing_and_repeated_identifiers(spark):
    rows = [(5, "a"), (None, "a"), (None, "b"), (3, "x"), (5, "x"), (5, "y"), (7, "z"), (7, "z"), (None, "c"), (None, "c")]
    docs = spark.createDataFrame([(i, t, f"r{n}", n) for n, (i, t) in enumerate(rows)], SCHEMA).repartition(4)
    left = sorted((r["text"], r["doc_id"], r["KEEP_ID"]) for r in drop_exact_duplicates(docs).collect())
    assert left == [("a", 5, 0), ("b", None, 2), ("c", None, 8), ("x", 3, 3), ("y", 5, 5), ("z", 7, 6)]
