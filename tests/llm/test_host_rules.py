"""Document measures against plain Python, and verdicts on hosts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.host_rules import MEASURES, beta_prior, host_verdicts, judged_documents, keep_judged

SCHEMA = "doc_id long, text string, source string, host string"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {place for i, w in enumerate(windows) if times[w] > 1 for place in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum((text or "").count(s) for s in "#*$%&|<>")
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


# Made up for the tests.
TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "five words and no more",
    "a a a a a a a",
    "one two three four five one two three four five six",
    "x\nx\n\n x\nx \n#*$%&|<>\x1fy",
    "één twee drie 四 五 één twee drie 四 五 zes",
    "the same line again and again\n" * 40,
    " ".join(f"w{i % 977}" for i in range(120_000)),
]


def test_measures_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(TEXTS)], SCHEMA)
    for row in judged_documents(docs).collect():
        expected = measures(TEXTS[row.id])
        assert tuple(row[m] for m in MEASURES) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def clean(i):
    return " ".join(f"word{i}x{k}" for k in range(12))


def test_a_host_of_mostly_bad_documents_loses_all_of_them(spark):
    rows = [(i, "too short", "bad", None) for i in range(40)] + [(100 + i, clean(i), "bad", None) for i in range(5)]
    rows += [(1000 + 50 * h + i, clean(i), f"good{h}", None) for h in range(10) for i in range(40)]
    # One failure of one document is no evidence against its host.
    rows += [(5000, "too short", "small", None), (5001, clean(1), None, None), (5002, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.id: r for r in judged_documents(docs).collect()}
    assert len(found) == len(rows)
    assert found[100].host_rejected and not found[100].base_failed and not found[100].kept
    assert found[1000].kept and found[5001].kept
    assert not found[5000].host_rejected and not found[5002].host_rejected and not found[5002].kept
    kept = keep_judged(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_small_hosts_shrink_more(spark):
    hosts = spark.createDataFrame(
        [("a", 1000, 100), ("b", 1000, 300), ("c", 1000, 600), ("d", 2, 2)], "host string, documents long, few_words long"
    )
    mean, strength = beta_prior(hosts, "few_words")
    assert mean == pytest.approx(1002 / 3002)
    assert 10 <= strength < 50
    assert (2 + mean * strength) / (2 + strength) < (600 + mean * strength) / (1000 + strength) + 0.2


def test_equal_rates_leave_no_spread_and_empty_tables_give_empty_results(spark):
    hosts = spark.createDataFrame([("a", 50, 5), ("b", 100, 10)], "host string, documents long, few_words long")
    assert beta_prior(hosts, "few_words") == (pytest.approx(0.1), None)
    empty = spark.createDataFrame([], SCHEMA)
    assert judged_documents(empty).count() == 0
    assert keep_judged(empty).count() == 0
    assert host_verdicts(judged_documents(empty).withColumn("host", F.lit("a"))).count() == 0
