"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtree.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); component is the smallest id reached.

    Alternates large-star and small-star steps until every id points straight
    at its smallest neighbour.  Each step is a minimum per id and a join, so a
    hub with very many links is pre-aggregated and never gathered.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u <> v").distinct(), "links")
    state = None
    while (now := edges.select(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != state:
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.union(least.select("u", F.col("low").alias("v"))).distinct(), "links")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
