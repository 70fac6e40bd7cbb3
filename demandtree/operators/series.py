"""Series-shaped operators: gap filling and time splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_period(panel: DataFrame, ds: str = "ds") -> Column:
    """Latest period of a panel, as a scalar subquery (evaluated once, lazily)."""
    return panel.agg(F.max(ds)).scalar()


def fill_gaps(panel: DataFrame, keys: Sequence[str] = ("level", "unique_id"), end: Column | None = None,
              measure: str = "y") -> DataFrame:
    """Zero-fill each series from its first month through ``end``.

    ``end`` defaults to the latest month of the whole panel, so every series
    shares one forecast origin.  Each series is aggregated once into a map of
    its observed months (at most one entry per month of history, whatever
    the data volume), and the month grid is generated from that row with
    ``sequence``; no join back to the panel is needed.
    """
    keys = list(keys)
    series = panel.groupBy(*keys).agg(
        F.min("ds").alias("_first"), F.max("ds").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("ds", measure))).alias("_obs"))
    end = series.agg(F.max("_last")).scalar() if end is None else end
    grid = series.select(*keys, "_obs", F.explode(F.sequence(F.col("_first"), end, F.expr("INTERVAL 1 MONTH")))
                         .alias("ds"))
    value = F.coalesce(F.try_element_at(F.col("_obs"), F.col("ds")), F.lit(0)).cast("bigint")
    return grid.select(*keys, "ds", value.alias(measure))


def time_split(panel: DataFrame, train_end: str, validation_end: str, ds: str = "ds") -> DataFrame:
    """Label rows ``train`` (before ``train_end``), ``validation`` (before ``validation_end``) or ``test``."""
    d = F.col(ds)
    label = (F.when(d < F.lit(train_end).cast("date"), "train")
             .when(d < F.lit(validation_end).cast("date"), "validation")
             .otherwise("test"))
    return panel.withColumn("split", label)


def split_sizes(split_panel: DataFrame) -> DataFrame:
    """Row count of each split, the report that goes with :func:`time_split`."""
    return split_panel.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
