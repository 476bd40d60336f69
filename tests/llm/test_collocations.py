"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm.collocations import collocations


def plain_collocations(rows, least=10, best=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        contained = set()
        for phrase, a in candidates.items():
            if len(phrase) == 3:
                contained |= {part for part in (phrase[:2], phrase[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for phrase, a in candidates.items():
            if phrase in contained:
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


def made_up_texts():
    """Random words of a small vocabulary, with a few fixed phrases, odd characters and missing values."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "日本", "x\x1fy", "a\x00b", "don't"]
    rows = [("en", None), ("en", ""), (None, "One Two three. " * 12), ("und", "one two\tTHREE four, " * 5), ("fr", " . \n\t")]
    for i in range(400):
        words = [draw.choice(vocabulary[: 10 + i % 56]) for _ in range(draw.randrange(1, 90))]
        if i % 3 == 0:
            words[len(words) // 2 : len(words) // 2] = ["New", "York", "City"]
        if i % 5 == 0:
            words += ["the"] * draw.randrange(2, 9)
        glue = [draw.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for _ in words]
        rows.append((draw.choice(["en", "en", "fr", None]), "".join(w + g for w, g in zip(words, glue))))
    return rows + rows[:50]


@pytest.mark.parametrize("budget", [2_000_000, 600])
def test_equal_to_a_plain_count(spark, budget):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    expected = plain_collocations(rows)
    assert {len(phrase.split(" ")) for _, _, phrase, *_ in expected} == {2, 3}
    assert sorted(map(tuple, collocations(docs, budget=budget).collect())) == expected


def test_only_the_best_are_returned_and_empty_tables_give_none(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations(docs, best=7).collect())) == plain_collocations(rows, best=7)
    assert collocations(docs.limit(0)).count() == 0
