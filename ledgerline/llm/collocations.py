"""Collocations: phrases whose words stand together more often than their parts suggest.

Phrase counts are read from a suffix tree over the words of all texts, cut off below
``DEPTH`` words, as longer phrases aren't wanted.  The tree never exists as a whole:

1. Word counts give the size of the subtree below each word.  Where one exceeds the
   memory budget of a task, its prefix is extended by the next word, and again.
2. Prefixes are grouped so that each group's subtrees fit the budget together.
3. Every suffix goes to the group of its prefix, equal ones combined beforehand.  A group
   builds its subtrees by sorting, independently of all others, and sums the totals of
   the leaves below each node: that is how often the node's phrase occurs.

Words are named by 64-bit hashes of language and word, so languages never mix.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.words import ORDER_FACTOR, scrambled
from ledgerline.operators.relational import broadcast_if_bounded
from ledgerline.sources.workspace import materialize

DEPTH = 3

# Suffixes of which one group may hold the subtrees: about 300 MB while it sorts them.
GROUP_SUFFIXES = 2_000_000

# Bytes of text that are split at once, and words whose suffixes are combined at once.
CHUNK_BYTES = 4_000_000
SLICE_WORDS = 1 << 20

# Bits for a word's number within a slice: three numbers make one sortable key.
NUMBER_BITS = 21

# Most words, of about 100 bytes each, that are sent to every executor.
WORDS_BROADCAST = 500_000

# Parts in which each language's phrases are ranked before the best of all parts are.
RANKING_PARTS = 256

# Punctuation that ends a piece of text becomes a word of its own, to which no phrase extends.
BREAK = b"."
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz.......... ")

PHRASE_SCHEMA = "first long, second long, third long, occurrences long"


def word_slices(batches: Iterator[pa.RecordBatch], overlap: int = 0) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of all texts, at most ``SLICE_WORDS`` at once, plus the ``overlap`` words after them."""
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts[lang].append(text)
        for lang, found in texts.items():
            plain = BREAK.join(found).translate(PLAIN)
            start = 0
            while start < len(plain):
                end = plain.find(BREAK, start + CHUNK_BYTES)
                end = len(plain) if end < 0 else end
                words = plain[start:end].replace(BREAK, b" . ").split() + [BREAK] * overlap
                for first in range(0, len(words) - overlap, SLICE_WORDS):
                    yield lang, words[first : first + SLICE_WORDS + overlap]
                start = end


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    """Hashes that name the words of one language."""
    seed = xxh3_64_intdigest(lang.encode())
    return np.fromiter(map(xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in word_slices(batches):
        found = Counter(words)
        del found[BREAK]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(word_keys(lang, list(found)).view(np.int64)),
                pa.array([lang] * len(found), pa.string()),
                pa.array(list(found), pa.binary()),
                pa.array(list(found.values()), pa.int64()),
            ],
            names=["key", "lang", "word", "occurrences"],
        )


def suffixes(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct suffixes of up to three words, as three arrays of word keys (0: ended before), and their counts."""
    numbers = defaultdict(count().__next__)
    numbers[BREAK]
    found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    first, second, third = found[:-2], found[1:-1], found[2:]
    packed = (first << 2 * NUMBER_BITS) | (second << NUMBER_BITS) | np.where(second == 0, 0, third)
    packed, times = np.unique(packed[first != 0], return_counts=True)
    keys = word_keys(lang, list(numbers))
    keys[0] = 0
    mask = (1 << NUMBER_BITS) - 1
    return keys[packed >> 2 * NUMBER_BITS], keys[(packed >> NUMBER_BITS) & mask], keys[packed & mask], times


def longer_prefix(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The name of a prefix that is extended by one word."""
    return scrambled(prefix * ORDER_FACTOR + word)


def find_large_pairs(large: np.ndarray, share: float) -> Callable:
    """Prefixes of two words, the first in ``large``, that hold at least ``share`` of the suffixes of some slice.

    A prefix that holds this share of all suffixes does so in one slice at least.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in word_slices(batches, DEPTH - 1):
            first, second, _, times = suffixes(lang, words)
            extended = np.isin(first, large) & (second != 0)
            keys, pair = np.unique(longer_prefix(first, second)[extended], return_inverse=True)
            found = keys[np.bincount(pair, times[extended], len(keys)) >= share * (len(words) - DEPTH + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["key"])

    return run


def deal_suffixes(groups: int, large: np.ndarray, large_pairs: np.ndarray) -> Callable:
    """Suffixes and their counts, packed into one row for each group of prefixes and slice of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in word_slices(batches, DEPTH - 1):
            first, second, third, times = suffixes(lang, words)
            pairs = longer_prefix(first, second)
            prefix = np.where(np.isin(first, large), pairs, first)
            prefix = np.where(np.isin(pairs, large_pairs), longer_prefix(pairs, third), prefix)
            group = np.mod(prefix.view(np.int64), groups)
            order = np.argsort(group, kind="stable")
            rows = np.stack([first, second, third, times.astype(np.uint64)])[:, order]
            filled, starts = np.unique(group[order], return_index=True)
            parts = [part.tobytes() for part in np.split(rows, starts[1:], axis=1)] if len(filled) else []
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(parts, pa.binary())], names=["group", "suffixes"])

    return run


def node_totals(levels: list[np.ndarray], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each node of sorted suffixes begins, when cut off after ``levels``, and the sum of its leaves."""
    new = np.ones(len(times), bool)
    new[1:] = np.any([level[1:] != level[:-1] for level in levels], axis=0)
    starts = np.flatnonzero(new)
    return starts, np.add.reduceat(times, starts)


def frequent_phrases(least: int, large_pairs: np.ndarray) -> Callable:
    """Phrases of two and three words in one group's subtrees that occur at least ``least`` times.

    The subtrees of ``large_pairs`` lie in several groups, each of which gives its part of their totals.
    """

    def run(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part, np.uint64).reshape(4, -1) for part in group.column("suffixes").to_pylist()]
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.lexsort(rows[2::-1])]
        words, times = rows[:3], rows[3].astype(np.int64)
        found = []
        for depth in (2, 3):
            starts, totals = node_totals(list(words[:depth]), times)
            node = words[:, starts]
            wanted = totals >= least
            if depth == 2:
                wanted |= np.isin(longer_prefix(node[0], node[1]), large_pairs)
            kept = wanted & (node[depth - 1] != 0)
            third = node[2][kept] if depth == 3 else np.zeros(kept.sum(), np.uint64)
            found.append([node[0][kept], node[1][kept], third, totals[kept].astype(np.uint64)])
        columns = [np.concatenate(column).view(np.int64) for column in zip(*found)]
        return pa.table([pa.array(c) for c in columns], names=["first", "second", "third", "occurrences"])

    return run


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, budget: int) -> DataFrame:
    """``first``, ``second``, ``third`` (0: none) and ``occurrences`` of all phrases that occur at least ``least`` times."""
    # A prefix may fill a quarter of a group at most, so there are few larger ones next to all suffixes.
    most = budget // 4
    keys = lambda prefixes: np.sort(np.array([row.key for row in prefixes.select("key").distinct().collect()], np.int64)).view(np.uint64)
    total = words.agg(F.sum("occurrences")).first()[0] or 0
    large = keys(words.where(F.col("occurrences") > most))
    large_pairs = keys(texts.mapInArrow(find_large_pairs(large, most / total), "key long")) if len(large) else large

    groups = 2 * total // budget + 1
    small = words.where(F.col("occurrences") <= most)
    load = lambda: small.groupBy(F.pmod("key", F.lit(groups))).agg(F.sum("occurrences").alias("load")).agg(F.max("load")).first()[0] or 0
    while load() > budget:
        groups *= 2

    dealt = texts.mapInArrow(deal_suffixes(groups, large, large_pairs), "group long, suffixes binary")
    phrases = materialize(dealt.groupBy("group").applyInArrow(frequent_phrases(least, large_pairs), PHRASE_SCHEMA), "phrase-parts")
    phrases = phrases.groupBy("first", "second", "third").agg(F.sum("occurrences").alias("occurrences"))
    return materialize(phrases.where(F.col("occurrences") >= least), "phrases")


# Millionths of a² / (l·r), rounded down; whole decimals keep every digit.
SCORE = """
CAST(1000000 AS DECIMAL(7,0)) * CAST(occurrences AS DECIMAL(15,0)) * CAST(occurrences AS DECIMAL(15,0))
div (CAST({l} AS DECIMAL(19,0)) * CAST({r} AS DECIMAL(19,0)))
"""


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 10,
    contained_percent: int = 50,
    best: int = 2000,
    budget: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The ``best`` phrases of two or three words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n`` all
    words of the language.  Of two cuts with equal scores the first counts.  A phrase that
    stands within a longer one in ``contained_percent`` of its occurrences gives way to it.
    A missing language is ``und``.  Null and empty texts hold no words, repeated rows count
    each time, and other columns are not read.  An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    words = texts.mapInArrow(count_words, "key long, lang string, word binary, occurrences long")
    words = words.groupBy("key", "lang", "word").agg(F.sum("occurrences").alias("occurrences"))
    words = materialize(words.withColumn("word", F.col("word").cast("string")), "word-counts")
    phrases = phrase_counts(texts, words, least, budget)

    known = words.where(F.col("occurrences") >= least)
    named = {
        name: broadcast_if_bounded(known.select(F.col("key").alias(name), F.struct("lang", "word", "occurrences").alias(f"{name}_word")), WORDS_BROADCAST, known)
        for name in ("first", "second", "third")
    }
    pairs = phrases.where("third = 0").select("first", "second", "occurrences")
    triples = phrases.where("third != 0")
    left_pair = pairs.withColumnRenamed("occurrences", "left_pair")
    right_pair = pairs.toDF("second", "third", "right_pair")
    triples = triples.join(left_pair, ["first", "second"]).join(right_pair, ["second", "third"])
    triples = materialize(triples, "three-word-phrases")

    within = triples.select("first", "second", "occurrences").unionByName(
        triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "occurrences")
    )
    within = within.groupBy("first", "second").agg(F.max("occurrences").alias("longer"))
    pairs = pairs.join(within, ["first", "second"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("occurrences") * contained_percent)
    )
    for name in ("first", "second"):
        pairs = pairs.join(named[name], name)
    for name in ("first", "second", "third"):
        triples = triples.join(named[name], name)

    cut = lambda l, r: F.struct(F.expr(SCORE.format(l=l, r=r)).alias("score"), F.col(l).alias("l"), F.col(r).alias("r"))
    first, second, third = (F.col(f"{name}_word") for name in ("first", "second", "third"))
    pairs = pairs.select(
        first["lang"].alias("lang"), F.concat_ws(" ", first["word"], second["word"]).alias("phrase"), "occurrences",
        cut("first_word.occurrences", "second_word.occurrences").alias("cut"),
    )
    cuts = cut("first_word.occurrences", "right_pair"), cut("left_pair", "third_word.occurrences")
    triples = triples.select(
        first["lang"].alias("lang"), F.concat_ws(" ", first["word"], second["word"], third["word"]).alias("phrase"), "occurrences",
        F.when(cuts[1]["score"] < cuts[0]["score"], cuts[1]).otherwise(cuts[0]).alias("cut"),
    )
    scored = pairs.unionByName(triples).select("lang", "phrase", F.col("occurrences").alias("a"), "cut.*")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    leading = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    sizes = words.groupBy("lang").agg(F.sum("occurrences").alias("n"))
    return ranked.where(F.col("rank") <= best).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
