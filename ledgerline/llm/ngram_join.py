"""Near-duplicate groups: an exact Jaccard join over the n-gram sets of all texts.

Two texts link when their sets of word n-grams overlap by at least ``percent`` of
their union.  The groups are the components of all such links.

**Nodes.**  Texts with equal sets are one node, named by a hash of the set, so
copies are never paired with each other.

**Which pairs can link.**  N-grams have one global order: by number of texts,
rarest first.  Linked sets share an n-gram in a short prefix of that order.  To
count n-grams without moving all of them, each text contributes only its
``sample_size`` smallest hashes.  Linked sets still share at least
``sure_overlap`` of those, so the prefix rule holds within the samples.  N-grams
of a single text go first in the order and pair with nothing, which leaves texts
that merely quote a common passage or line without any partner to compare.

**Comparing.**  The global order of hashes is cut into fragments.  Overlaps are
counted separately for each fragment and summed per pair; a pair that can't reach
the overlap it needs any more leaves before the next fragment.

**Groups of near copies.**  Texts that share a rare n-gram are first compared with
one of them, the hub: the one with the fewest n-grams of its own, then another one
while that finds many links.  What is then left are texts outside of their hubs'
components.  For these, and whatever they may still link with, n-grams are counted
and ordered in full.  The place of the first n-gram that a pair shares bounds its
overlap, and so the sizes of possible partners, mostly to none.  Bitmaps of the
sets bound from below how many n-grams a pair does not share, which drops most
pairs of copies that have one edit in common and differ elsewhere.  The remaining
pairs are all compared.  So a large group of near copies costs a few comparisons for each
text, and no link between two components is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from xxhash import xxh3_64_intdigest

from ledgerline.llm.exact_dedup import row_key, text_key, without_rows
from ledgerline.llm.words import shingle_set
from ledgerline.operators.components import connected_components
from ledgerline.operators.relational import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from ledgerline.sources.workspace import materialize

WIDTH = 5
PERCENT = 75

# Classes of set sizes per factor e, for finding partners whose size fits.
SIZE_CLASSES = 50

# Parts into which the range of hashes is cut for comparing.
FRAGMENTS = 3

# Most row keys, of about 100 bytes each, that are sent to every executor.
KEYS_BROADCAST = 250_000

# 64-bit words in the bitmap of a set.
BITMAP_WORDS = 16


def least_overlap(n: int, m: np.ndarray, percent: int) -> np.ndarray:
    """The smallest intersection with which sets of ``n`` and ``m`` n-grams link."""
    return -(-percent * (n + m) // (100 + percent))


def sample_size(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many of a text's ``n`` hashes, the smallest ones, take part in the search for pairs."""
    return np.minimum(n, (115 - percent) * n // 100 + 8)


@lru_cache(maxsize=100_000)
def sure_overlap(n: int, percent: int) -> int:
    """How many n-grams the samples of a set of ``n`` and of any set linked with it share at least.

    Of two samples, take the one whose largest hash is smaller.  All of its
    n-grams that the other set holds are in the other sample too, and the set it
    comes from has only so many that the other set lacks.
    """
    if n == 0:
        return 0
    m = np.arange(-(-percent * n // 100), 100 * n // percent + 1)
    overlap = least_overlap(n, m, percent)
    m, overlap = m[overlap <= np.minimum(n, m)], overlap[overlap <= np.minimum(n, m)]
    own = sample_size(n, percent) - (n - overlap)
    other = sample_size(m, percent) - (m - overlap)
    return int(min(own.min(), other.min()))


def map_sets(
    docs: DataFrame, id_col: str, text_col: str, width: int, rows: Callable, schema: str
) -> DataFrame:
    """``rows(ids, sets)`` as Arrow arrays for small batches of texts and their n-gram sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = None
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                arrays = rows(batch.column(0), [shingle_set(t, width) for t in batch.column(1).to_pylist()])
                names = names or [part.split()[0] for part in schema.split(", ")]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)


def node_of(ngrams: np.ndarray) -> int:
    """The name of a set of n-grams, as a signed 64-bit number."""
    return int(np.uint64(xxh3_64_intdigest(ngrams.tobytes())).astype(np.int64))


def node_rows(ids: pa.Array, sets: list[np.ndarray]) -> list[pa.Array]:
    """Identifier, node and size of each set; texts without words have no node."""
    return [
        ids,
        pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
        pa.array([len(s) for s in sets], pa.int64()),
    ]


def sampled_rows(percent: int) -> Callable:
    """A row for each hash in each text's sample: the hash, the node, and what its prefix loses to sure overlaps.

    A prefix has the sample's size less the sure overlap, plus one.
    """

    def rows(ids: pa.Array, sets: list[np.ndarray]) -> list[pa.Array]:
        samples = [s[: sample_size(len(s), percent)] for s in sets]
        sizes = [len(s) for s in samples]
        flat = np.concatenate(samples).view(np.int64)
        nodes = np.array([node_of(s) for s in sets], np.int64)
        return [
            pa.array(flat),
            pa.array(np.repeat(nodes, sizes)),
            pa.array(np.repeat(np.array([sure_overlap(len(s), percent) - 1 for s in sets], np.int32), sizes)),
        ]

    return rows


def parity_bitmap(ngrams: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of hashes fall on it.

    An n-gram that only one of two sets holds flips one bit, so bitmaps differ in
    at most as many bits as there are such n-grams.
    """
    odd = np.bincount((ngrams % np.uint64(64 * BITMAP_WORDS)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fragment_rows(ids: pa.Array, sets: list[np.ndarray]) -> list[pa.Array]:
    """Each set cut at fixed places of the range of hashes: node, size, fragment, hashes after it and in it.

    The first fragment carries the bitmap of the whole set.
    """
    cuts = np.array([i * (2**64 // FRAGMENTS) for i in range(1, FRAGMENTS)], np.uint64)
    parts = [part for s in sets for part in np.split(s, np.searchsorted(s, cuts))]
    lengths = np.array([len(part) for part in parts], np.int32)
    sizes = np.repeat(np.array([len(s) for s in sets], np.int32), FRAGMENTS)
    up_to = np.cumsum(lengths.reshape(-1, FRAGMENTS), axis=1, dtype=np.int32).ravel()
    return [
        pa.array(np.repeat(np.array([node_of(s) for s in sets], np.int64), FRAGMENTS)),
        pa.array(sizes),
        pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sets))),
        pa.array(sizes - up_to),
        pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(np.concatenate(parts).view(np.int64))
        ),
        pa.array([bits for s in sets for bits in (parity_bitmap(s), *[None] * (FRAGMENTS - 1))], pa.list_(pa.int64())),
    ]


def shared_prefixes(sampled: DataFrame) -> DataFrame:
    """``ngram``, ``node``: the n-grams in each set's prefix of the global order that another set has in its own.

    ``common`` is how many of the set's sampled n-grams occur in other texts.

    N-grams of a single text come first in the order and fill the prefix, so what is
    left of it are the first of the common ones, less as many as it loses at its end.
    """
    texts = sampled.groupBy("ngram").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    common = (
        sampled.join(texts, "ngram").groupBy("node", "ngram").agg(F.max("lost").alias("lost"), F.max("texts").alias("texts"))
    )
    ranked = common.groupBy("node").agg(
        F.max("lost").alias("lost"), F.sort_array(F.collect_list(F.struct("texts", "ngram"))).alias("ngrams")
    )
    kept = F.slice("ngrams", F.lit(1), F.size("ngrams") - F.col("lost"))["ngram"]
    members = materialize(
        ranked.where(F.size("ngrams") > F.col("lost")).select(
            "node", F.size("ngrams").alias("common"), F.explode(kept).alias("ngram")
        ),
        "prefixes",
    )
    several = members.groupBy("ngram").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1").drop("nodes")
    return materialize(members.join(several, "ngram"), "shared-ngrams")


def linked_pairs(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets link: overlaps are counted fragment by fragment and summed."""
    pairs = pairs.withColumn("shared", F.lit(0))
    for fragment in range(FRAGMENTS):
        part = fragments.where(F.col("fragment") == fragment)
        first = part.select(F.col("node").alias("a"), *[F.col(c).alias(f"a_{c}") for c in ("size", "after", "ngrams")])
        second = part.select(F.col("node").alias("b"), *[F.col(c).alias(f"b_{c}") for c in ("size", "after", "ngrams")])
        possible = F.col("shared") + F.least("a_after", "b_after")
        pairs = (
            pairs.join(first, "a")
            .join(second, "b")
            .withColumn("shared", F.col("shared") + F.size(F.array_intersect("a_ngrams", "b_ngrams")))
            .where(possible * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent)
            .select("a", "b", "shared")
        )
    return pairs.select("a", "b")


def hub_pairs(members: DataFrame, order: Column) -> tuple[DataFrame, DataFrame]:
    """Each node paired with the first in ``order`` of those that share an n-gram with it, and the hubs.

    N-grams whose nodes are all in one component have no hub, and nodes in their hub's component no pair.
    """
    hubs = (
        members.groupBy("ngram")
        .agg(
            F.min(F.struct(order.alias("order"), "node", "component")).alias("hub"),
            (F.min("component") != F.max("component")).alias("open"),
        )
        .where("open")
        .select("ngram", F.col("hub.node").alias("hub"), F.col("hub.component").alias("hub_component"))
    )
    pairs = members.join(hubs, "ngram").where("component != hub_component")
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(), hubs


def remaining_pairs(members: DataFrame, hubs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """All pairs across components that may still link, from full counts over the nodes of ``hubs``' n-grams."""
    nodes = members.join(hubs, "ngram").groupBy("node").agg(
        F.max("component").alias("component"), F.max(F.col("component") != F.col("hub_component")).alias("outside")
    )
    nodes = materialize(nodes, "open-nodes")
    ngrams = fragments.join(nodes, "node").select("node", "size", "component", "outside", F.explode("ngrams").alias("ngram"))
    # N-grams of one edit occur in the same texts and pair them alike: they share a key.
    same_texts = F.xxhash64(F.count(F.lit(1)), F.sum(F.xxhash64("node").cast("decimal(38,0)")))
    texts = ngrams.groupBy("ngram").agg(F.count(F.lit(1)).alias("texts"), same_texts.alias("key")).where("texts > 1")
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    alone = F.col("size") - F.size("ngrams")
    ranked = (
        ngrams.join(texts, "ngram")
        .groupBy("node", "size", "component", "outside")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "key", "ngram"))).alias("ngrams"))
        .withColumn("alone", alone)
        .select(
            "node", "size", "component", "outside", "alone", prefix.alias("prefix"), F.posexplode("ngrams.key").alias("place", "key")
        )
        # If this is the first n-gram that a pair shares, only those from here on can overlap.
        .withColumn("left", F.col("size") - F.col("alone") - F.col("place"))
        .withColumn("most", F.floor(F.col("left") * (100 + percent) / percent) - F.col("size"))
        .where((F.col("alone") + F.col("place") < F.col("prefix")) & (F.col("most") * 100 >= F.col("size") * percent))
        .groupBy("node", "size", "component", "outside", "key")
        .agg(F.max("most").alias("most"))
    )
    bitmaps = fragments.where("fragment = 0").select("node", "bitmap")
    ranked = materialize(ranked.join(bitmaps, "node"), "open-ngrams")
    size_class = lambda size: F.floor(F.log(size) * SIZE_CLASSES)
    seeking = ranked.where("outside").withColumn(
        "size_class",
        F.explode(F.sequence(size_class(F.ceil(F.col("size") * percent / 100)), size_class(F.col("most")))),
    )
    offered = ranked.select(
        "key",
        size_class(F.col("size")).alias("size_class"),
        F.struct("node", "size", "component", "most", "bitmap").alias("other"),
    )
    unshared = sum(F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other.bitmap")[i])) for i in range(BITMAP_WORDS))
    return (
        seeking.join(offered, ["key", "size_class"])
        .where("component != other.component and size <= other.most and other.size <= most")
        .where(unshared * (100 + percent) <= (F.col("size") + F.col("other.size")) * (100 - percent))
        .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"))
        .distinct()
    )


def node_groups(members: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """``node``, ``component`` for every node that links with another one, from the n-grams that nodes share."""
    sizes = fragments.where("fragment = 0").select("node", "size")
    members = members.join(sizes, "node").select("ngram", "node", (-F.col("common") / F.col("size")).alias("order"))
    members = materialize(members, "ngram-members").withColumn("component", F.col("node"))
    links = groups = members.sparkSession.createDataFrame([], "a long, b long")
    groups = groups.toDF("node", "component")
    found_before, finding = 0, True
    order = F.struct("order", F.xxhash64("node"))
    while True:
        pairs, hubs = hub_pairs(members, order)
        if not finding:
            pairs = remaining_pairs(members, hubs, fragments, percent)
        found = materialize(linked_pairs(pairs, fragments, percent), "linked-pairs")
        new_links = found.count()
        if new_links:
            links = links.unionByName(found)
            groups = materialize(connected_components(links), "node-groups")
            members = (
                members.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            )
        if not finding:
            return groups
        found_before += new_links
        finding = new_links * 10 > found_before
        order = F.struct(F.xxhash64("node", F.lit(found_before)))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest identifier that can be reached over links, the
    row's own included.  A text with fewer than ``width`` words is one n-gram.  Null
    texts and texts without words have none, link with nothing and are components of
    their own.  A row without an identifier takes part; its component is named by the
    smallest identifier in it, or null.  Repeated rows are in one component.
    """
    sets = materialize(map_sets(docs, id_col, text_col, width, node_rows, f"id {docs.schema[id_col].dataType.simpleString()}, node long, size long"), "ngram-sets")
    sampled = map_sets(docs, id_col, text_col, width, sampled_rows(percent), "ngram long, node long, lost int")
    members = shared_prefixes(sampled)
    # One text for each set that has a partner to be compared with.
    compared = sets.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("id").alias("compared_id"))
    compared = materialize(compared, "compared-texts").select("compared_id").distinct()
    bound = DEFAULT_BROADCAST_ROWS if isinstance(docs.schema[id_col].dataType, NumericType) else KEYS_BROADCAST
    texts = docs.join(broadcast_if_bounded(compared, bound), docs[id_col].eqNullSafe(compared["compared_id"]), "left_semi")
    fragments = map_sets(texts, id_col, text_col, width, fragment_rows, "node long, size int, fragment int, after int, ngrams array<bigint>, bitmap array<bigint>")
    fragments = materialize(fragments.dropDuplicates(["node", "fragment"]), "ngram-fragments")
    groups = node_groups(members, fragments, percent)
    named = sets.where("node is not null").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    alone = sets.where("node is null").select("id", F.col("size").alias("n_shingles"), F.col("id").alias("component_id"))
    return named.join(names, "component").select("id", F.col("size").alias("n_shingles"), "component_id").unionByName(alone)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, columns unchanged.

    The row with the smallest identifier stays, one without an identifier only if no
    other row of its group has any.  Texts without words all stay.
    """
    # Identifiers may be missing or repeated: together with the text's key they name a row.
    rows = docs.select(row_key(id_col, text_key(text_col)).alias("row"), F.col(text_col).alias("text"))
    groups = materialize(near_duplicate_groups(rows, "row", "text").where("n_shingles > 0"), "near-groups")
    dropped = materialize(groups.where("id != component_id").select("id"), "near-copies")
    repeated = groups.where("id = component_id").groupBy("id").count().where("count > 1").select("id")
    return without_rows(docs, dropped, materialize(repeated, "repeated-rows"), id_col, text_col)
