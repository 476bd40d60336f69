"""Mixing against targets dealt out round by round in plain Python."""

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix_sources, mixing_plan

SCHEMA = "doc_id long, text string, source string, size int, Copies string"


def dealt_targets(sizes: dict, weights: list, budget: float, most: float) -> dict:
    """Deal the budget by weight; stop full sources and deal their excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, dict(weight)
    while True:
        words = budget * sum(sizes.values()) - sum(full.values())
        share = {s: words * w / sum(left.values()) for s, w in left.items()}
        above = [s for s in share if share[s] > most * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = most * sizes[s]
            left.pop(s)


def documents(spark):
    rows = [(i, "w " * (i % 13), f"s{i % 3}" if i % 5 else None, 1, "x") for i in range(3000)]
    rows += [(5000 + i, "w" if i else None, "Z", 1, "x") for i in range(4)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_targets_and_taken_words(spark):
    docs, rows = documents(spark)
    planned, names = mixing_plan(docs)
    assert names["size"] == "size_" and names["copies"] == "copies_"
    sizes = {}
    for _, text, source, _, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = dealt_targets(sizes, [3, 1, 2], 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for r in planned.collect():
        assert r["size_"] == len((r["text"] or "").split())
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["copies_"] <= 2
        taken[r["source"]] += r["size_"] * r["copies_"]
    for source, words in taken.items():
        assert words == pytest.approx(want[source], rel=0.1)


def test_mix_repeats_documents_and_reruns_agree(spark):
    docs, _ = documents(spark)
    planned, names = mixing_plan(docs)
    want = sorted(r["doc_id"] for r in planned.collect() for _ in range(r[names["copies"]]))
    mixed = mix_sources(docs.repartition(7))
    assert mixed.columns == docs.columns
    assert sorted(r["doc_id"] for r in mixed.collect()) == want


def test_empty_table_and_sources_without_words(spark):
    docs, _ = documents(spark)
    assert mix_sources(docs.limit(0)).count() == 0
    silent = spark.createDataFrame([(1, None, None, 1, "x"), (None, " \t", "a", 1, "x")], SCHEMA)
    planned, names = mixing_plan(silent)
    assert [(r["target"], r[names["copies"]]) for r in planned.collect()] == [(0.0, 0), (0.0, 0)]


def test_sources_of_few_long_documents_come_near_their_targets(spark):
    lengths = [3000, 2500, 900, 700, *[40] * 30]
    rows = [(1000 * s + i, "w " * n, f"s{s}") for s in range(6) for i, n in enumerate(lengths)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned, names = mixing_plan(docs)
    for row in planned.groupBy("source").agg(
        F.sum(F.col(names["size"]) * F.col(names["copies"])).alias("taken"), F.max(names["target"]).alias("target")
    ).collect():
        assert abs(row["taken"] - row["target"]) < 0.05 * row["target"]
