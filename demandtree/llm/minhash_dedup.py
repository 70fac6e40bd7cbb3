"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of word shingles, hashed with ``HASHES`` functions.
Bands of full minima propose candidates; of each minimum only the low bits are
kept, packed into longs, so a pair's similarity is estimated from bit counts,
corrected for chance agreement.  A parity bitmap of each set bounds from below
how many shingles two sets do not share, which rules out most pairs just under
the threshold and none above it.  Pairs that may reach the threshold are
confirmed on the full texts.

Texts with equal shingle sets are one node.  Within a bucket of near copies no
list of all pairs is made: in a few rounds every text is checked against the
most similar of its buckets' random leaders, which joins most of a group.  Only texts that are still in
another component than their bucket's leader are then compared with the
members outside their own component, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtree.llm.graph import connected_components
from demandtree.llm.tables import stored
from demandtree.session import ship_package

HASHES = 256
BITS = 4
LANES = 64 // BITS
BANDS, BAND_ROWS = 32, 5
PARITY_BITS = 1024
#: The estimate's standard error is about 0.027 at a similarity of 0.8; four of them are allowed for.
MARGIN = 0.11
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Rounds of comparing with leaders only; more of them leave less for the last, complete comparison.
LEADER_TURNS = 2
CHUNK = 4096
VOCABULARY = 1_000_000


class _WordHashes(dict):
    """64-bit hashes of words, remembered while the vocabulary stays within bounds."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= VOCABULARY:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int, words: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; a shorter text is one run."""
    parts = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, parts), np.uint64, len(parts))
    size = min(size, len(parts))
    runs = np.full(len(parts) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:len(parts) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _sketch(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed low bits of the minima, the band keys, and the parity bitmap.

    A bit of the bitmap says whether an odd number of shingles falls on it.
    """
    minima = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), CHUNK):
        np.minimum(minima, (found[start:start + CHUNK, None] * _multipliers()).min(axis=0), out=minima)
    shifts = np.arange(LANES, dtype=np.uint64) * np.uint64(BITS)
    # A product's lowest bits depend on the shingle's lowest bits alone, so higher ones are kept.
    low = (minima >> np.uint64(20)) & np.uint64(2**BITS - 1)
    packed = np.bitwise_or.reduce(low.reshape(-1, LANES) << shifts, axis=1)
    bands = minima[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = (keys ^ bands[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    odd = np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return packed.view(np.int64), keys.view(np.int64), np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        empty = np.empty(0, np.int64)
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for text in batch.column(1):
                found = shingles(text.as_py(), size, words)
                digest = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)
                packed, bands, parity = _sketch(found) if len(found) else (empty, empty, empty)
                for column, value in zip(columns, (len(found), digest[0], digest[1], packed, bands, parity)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 *(pa.array(c, pa.list_(pa.int64())) for c in columns[3:])],
                ["id", "n_shingles", "set1", "set2", "packed", "bands", "parity"])
    return run


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        last, other = None, None
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = shingles(one.as_py(), size, words), two.as_py()
                if two != last:
                    last, other = two, shingles(two, size, words)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def similarity(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two packed signatures."""
    lanes = F.lit(0x1111111111111111)
    differ = F.lit(0)
    for i in range(HASHES // LANES):
        mixed = F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))
        pairs = mixed.bitwiseOR(F.shiftrightunsigned(mixed, 1))
        differ = differ + F.bit_count(pairs.bitwiseOR(F.shiftrightunsigned(pairs, 2)).bitwiseAND(lanes))
    chance = 2.0**-BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether two rows' sets may share ``percent`` percent of their union.

    Bits that differ between the parity bitmaps are at most the shingles in one set only.
    """
    differ = sum((F.bit_count(F.get(f"{one}.parity", F.lit(i)).bitwiseXOR(F.get(f"{other}.parity", F.lit(i))))
                  for i in range(PARITY_BITS // 64)), F.lit(0))
    total = F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles")
    return ((differ * (100 + percent) <= total * (100 - percent))
            & (similarity(F.col(f"{one}.packed"), F.col(f"{other}.packed")) >= percent / 100 - MARGIN))


def _candidates(members: DataFrame, signatures: DataFrame, percent: int, turn: int | None) -> DataFrame:
    """Pairs (a, b) in different components that share a bucket and may be similar.

    With a ``turn``, each id's most similar leader; without, every such pair.
    """
    leaders = (members.groupBy("bucket")
               .agg(F.min_by(F.struct("id", "component"), F.xxhash64("id", "bucket", F.lit(turn or 0))).alias("leader"),
                    F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").select("bucket", "leader"))
    if turn is not None:
        # Near copies share many buckets, so signatures are joined to distinct pairs and not to each bucket's rows.
        pairs = (members.join(leaders, "bucket").filter("component <> leader.component")
                 .select(F.col("id").alias("a"), F.col("leader.id").alias("b")).distinct())
        close = (pairs.join(signatures.alias("member"), F.col("a") == F.col("member.id"))
                 .join(signatures.alias("leader"), F.col("b") == F.col("leader.id"))
                 .filter(_may_link("member", "leader", percent))
                 .select("a", "b", similarity(F.col("member.packed"), F.col("leader.packed")).alias("near")))
        return close.groupBy("a").agg(F.max(F.struct("near", "b")).alias("best")).select("a", "best.b")
    signed = members.join(signatures, "id")
    a = signed.join(leaders, "bucket").filter("component <> leader.component").drop("leader").alias("a")
    b = signed.alias("b")
    return (a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component"))
                   & _may_link("a", "b", percent))
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of ``shingle_words``-word shingles
    (A-Z in lower case) share at least ``percent`` percent of their union;
    ``component_id`` is the smallest id reached by links, and the document with
    that id is kept.  A text with fewer words is a single shingle; a null,
    empty or blank text has none, links with nothing and is kept.  Rows that
    share an id count as one document.  A row without an id links with nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(
        _sketches(shingle_words), f"id {kind}, n_shingles long, set1 long, set2 long, packed array<long>, bands array<long>, parity array<long>"),
        "sketches")
    linked = sketches.filter("n_shingles > 0 and id is not null")
    classes = stored(linked.groupBy("set1", "set2").agg(F.min("id").alias("first_id")), "equal-sets")
    firsts = classes.withColumnRenamed("first_id", "id")
    nodes = linked.join(firsts, ["id", "set1", "set2"], "left_semi")
    buckets = nodes.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = stored(buckets.join(shared, "bucket", "left_semi"), "band-members")
    # Only texts that share a bucket are ever compared, so the others are left behind before the rounds below.
    compared = members.select("id").distinct()
    signatures = stored(linked.join(compared, "id", "left_semi").join(firsts, ["id", "set1", "set2"], "left_semi")
                        .select("id", "n_shingles", "packed", "parity"), "signatures")
    own_texts = stored(texts.join(compared, "id", "left_semi"), "compared-texts")
    # Equal sets of differing ids: an id that occurs in several rows joins all of their sets.
    links = linked.join(classes, ["set1", "set2"]).filter("id <> first_id").join(
        classes.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(links)
    for turn in (*range(1, LEADER_TURNS + 1), None):
        now = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        pairs = stored(_candidates(now, signatures, percent, turn), "candidates")
        ones = own_texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        others = own_texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        found = pairs.join(ones, "a").join(others, "b").select("a", "b", "text_a", "text_b").mapInArrow(
            _confirmed(shingle_words, percent), f"a {kind}, b {kind}")
        links = stored(links.union(found), "links")
        components = connected_components(links)
    of_class = (classes.join(components, classes["first_id"] == components["id"], "left")
                .select("set1", "set2", F.coalesce("component", "first_id").alias("component_id")))
    out = (sketches.join(of_class, ["set1", "set2"], "left")
           .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                      component.eqNullSafe(F.col("id")).alias("kept"))
