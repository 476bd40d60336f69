"""Text fingerprints that follow edit distance: order MinHash over word pairs.

A text's k-mers are its pairs of neighbouring words, numbered by occurrence, so
that repeats count.  Hashing deals them into 64 buckets by its first ``BUCKET_BITS`` bits.  Each bucket
keeps the two k-mers with the smallest hashes, puts them back into text order and
hashes that tuple: one signature.  Two texts agree in a signature only if they
share the minimal k-mers *and* their order, so moved passages count as edits,
which plain MinHash would not see.

Long words count by their characters, and so do all words of a text that has few of
them.  So one edit in a text without spaces, as in Chinese, changes only a few k-mers.

Everything is built from array functions of one row: no shuffle, no rows per word.
The time grows with n log n for a text of n words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import unused_name

BUCKET_BITS = 6

# Words of more characters, and those of texts with fewer words, count as runs of RUN_CHARS characters.
LONG_WORD, FEW_WORDS, RUN_CHARS = 32, 8, 4

# K-mers travel as one long each, which sorts fast: hash bits above, their place in the text below.
PLACE_BITS = 28

# Repeats of a k-mer numbered by looking back directly; longer runs take the general way.
SHORT_RUN = 3


def _units(words: Column) -> Column:
    """The words, with those that count by characters replaced by the run that starts at each character."""
    few, is_long = F.size(words) < FEW_WORDS, lambda word: F.length(word) > LONG_WORD
    run = lambda letters: F.transform(
        letters, lambda x, i: F.concat_ws("", x, *[F.get(letters, i + ahead) for ahead in range(1, RUN_CHARS)])
    )
    # An array of one array gives its letters a name, so that they are split once and not for each run.
    runs = lambda word: F.get(F.transform(F.array(F.split(word, "")), run), F.lit(0))
    cut = F.flatten(F.transform(words, lambda word: F.when(few | is_long(word), runs(word)).otherwise(F.array(word))))
    return F.when(few | F.exists(words, is_long), cut).otherwise(words)


def _packed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def _hash_bits(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _run_starts(kmers: Column) -> Column:
    """For k-mers in sorted order, the place of the first equal one; null far into a long run."""
    same = lambda x, i, back: _hash_bits(F.get(kmers, i - back)).eqNullSafe(_hash_bits(x))

    def run_start(x: Column, i: Column) -> Column:
        start = F.when(~same(x, i, 1), i)
        for back in range(2, SHORT_RUN + 1):
            start = start.when(~same(x, i, back), i - (back - 1))
        return start

    return F.transform(kmers, run_start)


def _fill_run_starts(starts: Column) -> Column:
    """Replace nulls by the last start before them, doubling the distance looked back in each step."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(starts) + 1)).cast("int"))
    look_back = lambda filled, step: F.transform(
        filled, lambda x, i: F.greatest(x, F.get(filled, i - F.pow(F.lit(2), step).cast("int")))
    )
    known = F.transform(starts, lambda x: F.coalesce(x, F.lit(0)))
    return F.when(F.exists(starts, lambda x: x.isNull()), F.aggregate(steps, known, look_back)).otherwise(starts)


def _signatures(ranked: Column) -> Column:
    """One hash per bucket that has k-mers: of its two smallest ones in text order."""
    bucket = lambda x: F.shiftright(x, 64 - BUCKET_BITS)
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))

    def signature(x: Column, i: Column) -> Column:
        second = F.get(ranked, i + 1)
        pair = F.when(place(x) < place(second), F.xxhash64(_hash_bits(x), _hash_bits(second))).otherwise(
            F.xxhash64(_hash_bits(second), _hash_bits(x))
        )
        tuple_hash = F.when(bucket(second) == bucket(x), pair).otherwise(F.xxhash64(_hash_bits(x)))
        return F.when(~bucket(F.get(ranked, i - 1)).eqNullSafe(bucket(x)), tuple_hash)

    return F.filter(F.transform(ranked, signature), lambda s: s.isNotNull())


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the text's signatures, an array of up to 64 longs.

    Equal texts have equal fingerprints.  Null counts as empty, and an empty text has
    one signature.  A step refers to the one before it more than once or not within a
    lambda, so that the planner computes each array once per row.
    """
    words, units, kmers, starts, ranked = (unused_name(df, f"minhash_{x}") for x in ("words", "units", "kmers", "starts", "ranked"))
    kmer = lambda unit, i: _packed(F.xxhash64(unit, F.get(units, i + 1)), i)
    repeat = F.zip_with(
        F.transform(kmers, lambda x, i: i), _fill_run_starts(F.col(starts)), lambda i, start: i - start
    )
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    rank = lambda x, number: _packed(F.xxhash64(_hash_bits(x), number), place(x))
    return (
        df.withColumn(words, F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"))
        .withColumn(units, _units(F.col(words)))
        .withColumn(kmers, F.sort_array(F.transform(units, kmer)))
        .withColumn(starts, _run_starts(F.col(kmers)))
        .withColumn(ranked, F.sort_array(F.zip_with(kmers, repeat, rank)))
        .withColumn(name, _signatures(F.col(ranked)))
        .drop(words, units, kmers, starts, ranked)
    )


def likeness(a: str, b: str) -> Column:
    """Share of signatures that two fingerprints have in common, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))


def printed(fingerprint: str) -> Column:
    """A fingerprint as text: its signatures in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lower(F.hex(s))), "-")
