"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's documents lie in a seeded order that is cut into shards, and there
into blocks of equally many words.  The highest quotients of target over 1, 3, 5,
... get one block each.  A source takes that many blocks from the start of its
seeded order, beginning again when they exceed its own; so documents stay whole
but for the last.  Sources share out blocks with those of similar targets, as
the blocks of a large source would leave nothing to a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtree.llm.tables import stored
from demandtree.llm.texts import word_count


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, cap: float) -> DataFrame:
    """Words wanted of every source: ``budget`` of all words by weight, none above ``cap`` times its own.

    ``sizes`` has one row per source (source, source_size).  Sources take the
    weights in turn, by code point, null last.  What a full source cannot take
    goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("at", F.row_number().over(order) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("at") % len(weights))
    # Sources fill up in the order of room per weight; from the first that doesn't, all share one rate.
    by_room = Window.orderBy("room", "at")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everyone = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = (ranked.withColumn("weight", weight).withColumn("most", cap * F.col("source_size"))
              .withColumn("room", F.col("most") / F.col("weight"))
              .withColumn("left", budget * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
              .withColumn("rate", F.col("left") / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    rate = F.min(F.when(F.col("rate") <= F.col("room"), F.struct("room", "at", "rate"))).over(everyone)["rate"]
    return filled.select("source", "source_size",
                         F.coalesce(F.least("most", rate * F.col("weight")), F.col("most")).alias("target"))


def apportion(parts: DataFrame, blocks_per_source: int | None = None, by: Sequence[str] = ("shard",)) -> DataFrame:
    """Adds ``quota``, the words granted to each row of ``parts`` (shard, source_key, wanted), by highest quotient.

    They come in equal blocks of at least one word, ``blocks_per_source`` on
    average, or in single words.  Rows equal in the columns ``by`` share them out.
    """
    shard = Window.partitionBy(*by)
    total, n = F.sum("wanted").over(shard), F.count("*").over(shard)
    n_blocks = F.greatest(F.round(total), F.lit(1.0))
    if blocks_per_source is not None:
        n_blocks = F.least(n_blocks, n * F.lit(float(blocks_per_source)))
    # Shares rounded to whole blocks miss n_blocks by n / 2 at most, so the divisor that meets it is as near to one block
    # and no source ends further than this from its share.  Only the seats within that distance need comparing.
    off = F.col("share") * F.col("n") / (2 * F.col("n_blocks")) + 1
    sized = (parts.withColumns({"n": n, "n_blocks": n_blocks, "block": total / n_blocks}).filter("wanted > 0")
             .withColumn("share", F.col("wanted") / F.col("block"))
             .withColumn("sure", F.greatest(F.floor(F.col("share") - off), F.lit(0)))
             .withColumn("open", F.col("n_blocks") - F.sum("sure").over(shard)))
    seats = sized.select(*by, "source_key", "wanted", "block", "sure", "open",
                         F.explode(F.sequence(F.col("sure") + 1, F.ceil(F.col("share") + off))).alias("seat"))
    best = Window.partitionBy(*by).orderBy(F.desc(F.col("wanted") / (2 * F.col("seat") - 1)), "source_key")
    won = (seats.withColumn("place", F.row_number().over(best)).groupBy(*by, "source_key")
           .agg(((F.first("sure") + F.count_if(F.col("place") <= F.col("open"))) * F.first("block")).alias("quota")))
    return parts.join(won, [*by, "source_key"], "left").withColumn("quota", F.coalesce("quota", F.lit(0.0)))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (5, 2, 1), budget: float = 1.5, cap: float = 2.0, seed: int = 0,
                shards: int = 8, blocks: int = 1000, whole: bool = False) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, size, source, source_size, target, taken.

    ``taken`` is the number of words that the mix takes from the row, repeats
    counted, at most ``cap`` times its size, rounded up to full passes.  A source
    gets about ``blocks`` blocks in each of the ``shards``, and comes within about
    a block of its target there.  One row per source and shard may be taken in
    part; with ``whole`` it is taken or left as a whole.  The order depends on
    ``seed``, the id and the text alone, so reruns agree; rows equal in both
    share it and are taken alike, one after the other.  Null texts have no
    words.  Null sources are one source.
    """
    rows = stored(
        docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"),
                    F.xxhash64(F.coalesce(docs[text], F.lit(""))).alias("text_key"), word_count(docs[text]).alias("size"))
        .withColumn("source_key", F.xxhash64(F.col("source").isNull(), "source"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key")), "sizes")
    shard = F.pmod("draw", F.lit(shards)).cast("int")
    totals = rows.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    targets = stored(source_targets(totals.select("source", "source_size"), weights, budget, cap)
                     .withColumn("source_key", F.xxhash64(F.col("source").isNull(), "source"))
                     .join(totals.select("source_key", "n_rows"), "source_key"), "targets")
    # A running total over a source in slices: about as many slices as rows in each.
    place = F.shiftrightunsigned("draw", 32) / 2.0**32
    slices = F.ceil(F.sqrt(F.col("n_rows") / shards))
    placed = (rows.withColumn("shard", shard)
              .join(targets.select("source_key", "source_size", "target", "n_rows"), "source_key")
              .withColumn("slice", F.floor(place * slices).cast("int")))
    part = ["source_key", "shard", "slice"]
    in_slices = stored(placed.groupBy(*part).agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"),
                                                 F.first("target").alias("target")), "slices")
    earlier = Window.partitionBy("source_key", "shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_slices.select(*part, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    parts = in_slices.groupBy("source_key", "shard").agg(
        F.sum("words").alias("words"),
        (F.first("target") * F.sum("words") / F.nullif(F.first("source_size"), F.lit(0))).alias("wanted"))
    # Targets in a band differ by less than 8 times, so the smallest is still worth many blocks.
    band = F.floor(F.log2(F.greatest("wanted", F.lit(1.0))) / 3)
    quotas = apportion(parts.fillna(0.0, ["wanted"]).withColumn("band", band), blocks, ["shard", "band"]).select(
        "source_key", "shard", "words", F.least(F.round("quota"), F.floor(cap * F.col("words"))).cast("long").alias("quota"))
    plan = stored(starts.join(quotas, ["source_key", "shard"]), "quotas")
    inside = Window.partitionBy(*part).orderBy("draw", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    chosen = placed.join(plan, part).withColumn("before", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return chosen.select("doc_id", "text_key", "size", "source", "source_size", "target",
                         _taken(F.col("quota"), F.col("words"), F.col("before"), F.col("size"), whole).alias("taken"))


def _taken(quota: Column, words: Column, before: Column, size: Column, whole: bool) -> Column:
    """Words that ``quota`` words, read round and round from the start, take from one document."""
    passes = F.floor(quota / F.nullif(words, F.lit(0)))
    rest = F.greatest(F.least(quota - passes * words - before, size), F.lit(0))
    if whole:
        rest = F.when(2 * rest >= size, size).otherwise(0)
    return F.coalesce(passes * size + rest, F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    **options) -> DataFrame:
    """The documents of the mix with the columns of ``docs``; one taken twice comes twice.

    Takes the options of :func:`mix_sources`.  Documents without words are in no mix.
    """
    taken = (mix_sources(docs, doc_id, text, source, whole=True, **options)
             .filter("taken > 0").select(F.col("doc_id").alias("own_id"), "text_key",
                                         (F.col("taken") / F.col("size")).cast("int").alias("copies")))
    copies = taken.groupBy("own_id", "text_key").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    whole = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("doc"), docs[doc_id].alias("own_id"),
                        F.xxhash64(F.coalesce(docs[text], F.lit(""))).alias("text_key"))
    joined = whole.alias("w").join(copies.alias("c"), F.col("w.own_id").eqNullSafe(F.col("c.own_id"))
                                   & (F.col("w.text_key") == F.col("c.text_key")))
    times = F.ceil(F.col("copies") / F.col("rows")).cast("int")
    return joined.select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")
