"""Near-duplicate groups against all pairs compared in plain Python."""

import random
import re

import numpy as np
import pytest

from ledgerline.llm.ngram_join import (
    drop_near_duplicates,
    least_overlap,
    near_duplicate_groups,
    parity_bitmap,
    sample_size,
    sure_overlap,
)
from ledgerline.llm.words import shingle_set
from ledgerline.sources.tables import read_table

SCHEMA = "doc_id long, text string, node string, Ngram int"


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    """Identifier to (set size, smallest identifier reachable)."""
    sets = {i: plain_set(t) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def changed(rng, text, times):
    words = text.split(" ")
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    """Texts made up for the test: chains of edits, shared passages, copies, short and odd ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    fresh = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, texts = fresh(60), [None, "", " \t\n", "one", "One", "two words", "a b c d e", "a b c d e f", "É b", "é b"]
    for n in (8, 20, 45, 90, 250):
        for _ in range(6):
            text = fresh(n)
            texts += [text, text.upper(), fresh(n) + " " + passage]
            for _ in range(5):
                text = changed(rng, text, 1 + n // 60)
                texts.append(text)
    base = fresh(120)
    texts += [changed(rng, base, rng.randrange(5)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    want = all_pairs(rows)
    assert got == want
    assert len({c for _, c in want.values()}) < len(rows) - 50
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {c for _, c in want.values()}


def test_samples_of_linked_sets_share_what_is_sure():
    rng = np.random.default_rng(4)
    for n in range(1, 1500):
        assert sure_overlap(n, 75) >= 1
    for _ in range(400):
        n = int(rng.integers(1, 400))
        m = int(rng.integers(-(-75 * n // 100), 100 * n // 75 + 1))
        both = int(least_overlap(n, m, 75))
        if both <= min(n, m):
            values = rng.permutation(10_000)[: n + m - both]
            a, b = np.sort(values[:n]), np.sort(values[n - both :])
            shared = np.intersect1d(a[: sample_size(n, 75)], b[: sample_size(m, 75)])
            assert len(shared) >= max(sure_overlap(n, 75), sure_overlap(m, 75))


def test_bitmaps_never_differ_in_more_bits_than_the_sets_do():
    rng = np.random.default_rng(5)
    for size in (0, 1, 30, 200, 3000):
        values = rng.integers(0, 2**63, size + 20).astype(np.uint64)
        a, b = values[:size], values[rng.integers(0, 20) :]
        differing = int.from_bytes((parity_bitmap(a) ^ parity_bitmap(b)).tobytes(), "little").bit_count()
        assert differing <= len(np.setxor1d(a, b))


def test_n_grams_are_those_of_plain_python(spark, odd_dir):
    for r in read_table(spark, odd_dir, "documents").limit(100).collect():
        assert len(shingle_set(r["text"].encode() if r["text"] else None)) == len(plain_set(r["text"]))


@pytest.mark.parametrize("rows", [[], [(None, "a b c d e f g", "x", 1), (None, None, "x", 1)]])
def test_empty_tables_and_missing_identifiers(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r["component_id"] for r in near_duplicate_groups(docs).collect()] == [None] * len(rows)
    assert drop_near_duplicates(docs).count() == len(rows)


def test_one_row_of_each_group_stays_with_missing_and_repeated_identifiers(spark):
    near = lambda name: [" ".join(f"{name}{i}" for i in range(40)) + end for end in ("", " more")]
    (a, a2), (b, b2), (c, c2), (d, _) = (near(name) for name in "abcd")
    rows = [(5, a), (None, a2), (None, b), (None, b2), (3, c), (5, c2), (5, d), (None, b), (5, d), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", n) for n, (i, t) in enumerate(rows)], SCHEMA).repartition(4)
    left = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(docs).collect()]
    assert len(left) == 5 and {(5, a), (3, c), (5, d), (None, None)} < set(left)
    assert len({(None, b), (None, b2)} & set(left)) == 1
