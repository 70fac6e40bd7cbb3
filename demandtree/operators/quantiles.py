"""Ranks and exact quantiles that scale past one task per group.

A group's rows are range-partitioned together with the group key, so a hot
group is spread over many partitions.  A row's rank inside its group is its
position within the partition plus the size of the group in earlier
partitions; those offsets come from a small per-partition count.  Quantiles
need each distinct value only once, with the number of times it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandtree.session import shared_folder

_POSITION_BITS = (1 << 33) - 1  # low bits of monotonically_increasing_id: row number in the partition


def _ordered(df: DataFrame, group: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows with their partition and position, written once: a second range partitioning could differ."""
    shared_folder(df.sparkSession)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n_parts, *group, *order).sortWithinPartitions(*group, *order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))).checkpoint())


def _blocks(ordered: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per partition and group: first position, size, and rows of the group in earlier partitions."""
    blocks = ordered.groupBy("_pid", *group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))


def _ranked(ordered: DataFrame, blocks: DataFrame, group: Sequence[str]) -> DataFrame:
    return (ordered.join(blocks.select("_pid", *group, "_first", "_offset"), ["_pid", *group])
            .withColumn("rank", F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
            .drop("_pid", "_pos", "_first", "_offset"))


def ranked_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``rank``: the row's 1-based place within its (non-null) ``group`` by ``order``, ascending.

    Like a row number over a window, but a hot group is spread over many tasks.
    """
    ordered = _ordered(df, group, order, partitions)
    return _ranked(ordered, _blocks(ordered, group), group)


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str],
                    partitions: int | None = None, count: str | None = None) -> DataFrame:
    """``group, n, <names...>``: linear-interpolation quantiles (Hyndman-Fan type 7).

    The p-quantile is the value at position ``1 + (n - 1) p``, interpolated
    between its two neighbours.  A row's value occurs ``count`` times (once by
    default).  Each needed rank is picked with a weight (the interpolation
    factor) and the quantiles are one weighted sum per group.
    """
    times = F.lit(1) if count is None else F.col(count)
    values = (df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, value)
              .agg(F.sum(times).alias("_n")))
    ordered = _ordered(values, [group], [value], partitions)
    blocks = ordered.groupBy("_pid", group).agg(F.sum("_n").alias("_cnt"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_pid", group, F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"))
    so_far = Window.partitionBy("_pid", group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (ordered.withColumn("_upto", F.sum("_n").over(so_far)).join(offsets, ["_pid", group])
              .select(group, F.col(value).cast("double").alias("_v"), (F.col("_offset") + F.col("_upto")).alias("_last"), "_n"))
    counts = blocks.groupBy(group).agg(F.sum("_cnt").alias("n"))
    picks = []
    for p, name in zip(probs, names):
        pos = F.lit(1.0) + (F.col("n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        picks.append(F.struct(F.lit(name).alias("q"), F.floor(pos).cast("bigint").alias("rank"),
                              (F.lit(1.0) - frac).alias("w")))
        picks.append(F.struct(F.lit(name).alias("q"), F.ceil(pos).cast("bigint").alias("rank"), frac.alias("w")))
    wanted = counts.select(F.col(group).alias("_group"), "n", F.explode(F.array(*picks)).alias("t")).select("_group", "n", "t.*")
    holds = (F.col("rank") <= F.col("_last")) & (F.col("rank") > F.col("_last") - F.col("_n"))
    weighted = ranked.join(wanted, (F.col(group) == F.col("_group")) & holds)
    return weighted.groupBy(group, "n").agg(
        *[F.sum(F.when(F.col("q") == name, F.col("_v") * F.col("w"))).alias(name) for name in names])
