"""Fingerprints against the same construction in plain Python loops, and their sense of order."""

import random

from pyspark.sql import functions as F

from ledgerline.llm.order_minhash import likeness, printed, with_fingerprint

# Made-up text without spaces: characters drawn at random.
CHINESE = "".join(map(chr, random.Random(3).choices(range(0x4E00, 0x9F00), k=200))) + "𠀀é"
SCHEMA = "doc_id long, text string, minhash_words int, other string"


def texts():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    long = " ".join(rng.choices(words, k=900))
    halves = long.split(" ")
    moved = " ".join(halves[450:] + halves[:450])
    scrambled = " ".join(rng.sample(halves, 900))
    odd = [None, "", " ", "one", "a b", "b a", "same " * 3000, "a b " * 500, "x y z " * 7 + "q", CHINESE, "a b " * 9 + CHINESE]
    return [long, moved, scrambled, " ".join(halves[:880] + ["new"] * 20), *odd]


def test_signatures_match_plain_loops(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts())], SCHEMA)
    got = with_fingerprint(docs, "text", "fp")
    assert got.columns == [*docs.columns, "fp"]
    fingerprints = {r["doc_id"]: r["fp"] for r in got.collect()}
    # The same hashes, k-mer by k-mer, with occurrences counted in a dictionary.
    split = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")).alias("at", "word"))
    by_doc = {}
    for r in split.orderBy("doc_id", "at").collect():
        by_doc.setdefault(r["doc_id"], []).append(r["word"])
    rows = []
    for doc, words in by_doc.items():
        seen, few = {}, len(words) < 8
        words = [u for w in words for u in ([w[i : i + 4] for i in range(len(w))] or [w] if few or len(w) > 32 else [w])]
        for at, pair in enumerate(zip(words, [*words[1:], None])):
            rows.append((doc, at, *pair, seen.get(pair, 0)))
            seen[pair] = seen.get(pair, 0) + 1
    hashed = spark.createDataFrame(rows, "doc long, at int, a string, b string, n int").withColumn(
        "rank", F.shiftright(F.xxhash64(F.shiftright(F.xxhash64("a", "b"), 28), "n"), 28)
    )
    buckets = {}
    for r in hashed.collect():
        buckets.setdefault((r["doc"], r["rank"] >> 30), []).append((r["rank"], r["at"]))
    tuples = []
    for (doc, bucket), members in buckets.items():
        first = sorted(sorted(members)[:2], key=lambda m: m[1])
        tuples.append((doc, bucket, [rank for rank, _ in first]))
    want = {}
    one, two = F.xxhash64(F.col("t")[0]), F.xxhash64(F.col("t")[0], F.get("t", F.lit(1)))
    signed = spark.createDataFrame(tuples, "doc long, bucket int, t array<long>").withColumn(
        "s", F.when(F.size("t") == 1, one).otherwise(two)
    )
    for r in signed.orderBy("doc", "bucket").collect():
        want.setdefault(r["doc"], []).append(r["s"])
    assert fingerprints == want


def test_likeness_follows_edits_and_order(spark):
    pairs = [(0, t, 1, o) for t, o in [(texts()[0], x) for x in texts()[:4]] + [("", None), ("a b", "a b"), ("a b", "c d")]]
    both = with_fingerprint(with_fingerprint(spark.createDataFrame(pairs, SCHEMA), "text", "f"), "other", "g")
    same, moved, scrambled, edited, empty, equal, apart = (r[0] for r in both.select(likeness("f", "g")).collect())
    assert same == empty == equal == 1.0 and apart == 0.0
    assert edited > 0.8 > moved > scrambled and scrambled < 0.05
    assert all(r[0] for r in both.select(printed("f")).collect())
    assert with_fingerprint(both.limit(0), "text", "h").count() == 0


def test_one_edit_in_a_text_without_spaces_changes_little(spark):
    edited = CHINESE[:90] + "新" + CHINESE[90:]
    other = CHINESE[::-1]
    pairs = [(0, CHINESE, 1, edited), (0, CHINESE, 1, other), (0, "international agreement", 1, "international agreements"), (0, "x" * 50_000, 1, "x" * 50_001)]
    both = with_fingerprint(with_fingerprint(spark.createDataFrame(pairs, SCHEMA), "text", "f"), "other", "g")
    near, apart, short, run = (r[0] for r in both.select(likeness("f", "g")).collect())
    assert near > 0.8 and apart == 0.0 and short > 0.7 and run > 0.8
