"""Shards of near equal size by a k-d tree over document metadata.

A node holding k shards is cut where its bytes divide in the ratio of its two
halves, along the dimension in which its documents spread widest.  Medians are
found for all nodes of a level at once: byte counts of equal intervals, summed
on the cluster, narrow each cut until it is exact enough.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtree.llm.tables import stored

#: Intervals per node and pass; each pass brings at most this many sums per node to the driver.
INTERVALS = 256
PASSES = 4
DIMENSIONS = ("source", "lang", "length")


class Cut(NamedTuple):
    """Rows below ``at`` along ``dimension`` go left; a plain number is a shard."""

    dimension: str
    at: float
    left: "Cut | int"
    right: "Cut | int"


def _position(docs: DataFrame, doc_id: str, text: str) -> list[Column]:
    """Metadata as numbers from 0 to 1; a draw by row separates equal values."""
    draw = lambda salt: F.pmod(F.xxhash64(F.lit(salt), doc_id, text), F.lit(2**30)) / 2.0**30
    def label(name: str) -> Column:
        value = F.pmod(F.xxhash64(docs[name]), F.lit(1024)) if name in docs.columns else F.lit(0)
        return (value + draw(name)) / 1024
    length = F.char_length(F.coalesce(docs[text], F.lit("")))
    return [label("source").alias("source"), label("lang").alias("lang"),
            ((F.floor(4 * F.log2(length + 1)) + draw("length")) / 128).alias("length")]


def _route(tree: Cut | int) -> Column:
    """The number at the leaf that a row falls into."""
    if not isinstance(tree, Cut):
        return F.lit(tree)
    return F.when(F.col(tree.dimension) < tree.at, _route(tree.left)).otherwise(_route(tree.right))


def build_tree(rows: DataFrame, shards: int) -> Cut | int:
    """The cuts for ``rows`` (the dimensions and ``size``)."""
    cuts: dict[int, tuple[str, float]] = {}  # by node; the children of n are 2n + 1 and 2n + 2
    def tree(node: int, first: int, count: int, nodes: bool) -> Cut | int:
        if node not in cuts:
            return node if nodes else first
        half = count // 2
        return Cut(*cuts[node], tree(2 * node + 1, first, half, nodes), tree(2 * node + 2, first + half, count - half, nodes))
    level = {0: shards}
    while level := {node: count for node, count in level.items() if count > 1}:
        inside = rows.withColumn("node", _route(tree(0, 0, shards, True))).filter(F.col("node").isin(*level))
        cuts |= dict.fromkeys(level, (DIMENSIONS[0], 0.5))  # stays for nodes without rows
        cuts |= _medians(inside, {node: count // 2 / count for node, count in level.items()})
        level = {child: part for node, count in level.items()
                 for child, part in ((2 * node + 1, count // 2), (2 * node + 2, count - count // 2))}
    return tree(0, 0, shards, False)


def _medians(inside: DataFrame, shares: dict[int, float]) -> dict[int, tuple[str, float]]:
    """For each node, its widest dimension and the point with the given share of its bytes below."""
    spread = inside.groupBy("node").agg(F.sum("size").alias("bytes"), *[
        F.struct(F.min(d).alias("low"), F.max(d).alias("high")).alias(d) for d in DIMENSIONS]).collect()
    search = {}
    for row in spread:
        widest = max(DIMENSIONS, key=lambda d: row[d].high - row[d].low)
        search[row.node] = (widest, row[widest].low, row[widest].high, row.bytes * shares[row.node])
    for _ in range(PASSES if search else 0):
        limits = F.create_map(*[part for node, (dimension, low, high, _) in search.items() for part in (
            F.lit(node), F.struct(F.col(dimension).alias("at"), F.lit(low).alias("low"), F.lit(high).alias("high")))])
        at = inside.select("node", "size", limits[F.col("node")].alias("v")).filter("v.at >= v.low and v.at <= v.high")
        share = (F.col("v.at") - F.col("v.low")) / F.nullif(F.col("v.high") - F.col("v.low"), F.lit(0.0))
        interval = F.least(F.floor(F.coalesce(share, F.lit(0.0)) * INTERVALS), F.lit(INTERVALS - 1))
        sums = {(row.node, row.interval): row.bytes for row in
                at.groupBy("node", interval.alias("interval")).agg(F.sum("size").alias("bytes")).collect()}
        for node, (dimension, low, high, wanted) in search.items():
            i = 0
            while i < INTERVALS - 1 and sums.get((node, i), 0) < wanted:
                wanted -= sums.get((node, i), 0)
                i += 1
            step = (high - low) / INTERVALS
            search[node] = (dimension, low + i * step, low + (i + 1) * step, wanted)
    return {node: (dimension, high) for node, (dimension, _, high, _) in search.items()}


def shard_documents(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 8; shards get near equal sums.
    Slots number the rows of a shard from 0 without gaps.  ``source`` and
    ``lang`` take part where ``docs`` has them.  A null text has no bytes, and
    rows alike in id and text stay in one shard.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    rows = stored(docs.select(
        docs[doc_id].alias("doc_id"), (F.octet_length(whole) + 8).cast("long").alias("size"),
        F.crc32(whole).cast("long").alias("text_crc32"), *_position(docs, doc_id, text)), "document-sizes")
    tree = build_tree(rows, shards)
    # Slots are counted in blocks, so that no task has to order a whole shard.
    blocks = max(16, rows.count() // (shards * 1_000_000))
    placed = rows.select("doc_id", "size", "text_crc32", _route(tree).alias("shard"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return placed.join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("start") + F.row_number().over(inside) - 1).cast("long").alias("slot"))
