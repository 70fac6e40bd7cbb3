"""What-if scenarios over reconciled forecasts.

``simulated = reconciled * (1 + growth/100) * (1 + e)`` where ``e`` is a
normal draw with standard deviation ``noise/100`` keyed on the series and
month (see :mod:`demandtree.functions.noise`), so results do not depend on
partitioning and every scenario scales the same draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtree.functions.noise import keyed_standard_normal, simulate

DEFAULT_SEED = 42


def apply_scenario(df: DataFrame, growth_pct: int, noise_pct: int, seed: int = DEFAULT_SEED,
                   value: str = "reconciled", key: str = "unique_id", out: str = "simulated") -> DataFrame:
    """Add ``out``, the scenario value of ``value``, with noise keyed on ``key`` and ``ds``."""
    draw = keyed_standard_normal(seed, key, "ds")
    return df.withColumn(out, simulate(value, growth_pct, noise_pct, draw))


def for_each_preset(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every row of ``df`` once per preset, with ``scenario_name, growth_pct, noise_pct``.

    The presets reach the rows as one array from a scalar subquery, so nothing
    is collected and no join shuffles the rows.
    """
    preset = F.struct("scenario_name", F.col("growth_pct").cast("int").alias("growth_pct"),
                      F.col("noise_pct").cast("int").alias("noise_pct"))
    presets = scenarios.agg(F.collect_list(preset)).scalar()
    return df.withColumn("_p", presets).select(*df.columns, F.inline("_p"))


def under_presets(df: DataFrame, scenarios: DataFrame, seed: int = DEFAULT_SEED, value: str = "reconciled",
                  key: str = "unique_id", out: str = "simulated") -> DataFrame:
    """Every row of ``df`` under every preset, with ``scenario_name`` and ``out``.

    The keyed draw is computed once per row and scaled by each preset's noise,
    so all presets share a node-month's draw.
    """
    draw = keyed_standard_normal(seed, key, "ds")
    expanded = for_each_preset(df.withColumn("_draw", draw), scenarios)
    return (expanded.withColumn(out, simulate(value, F.col("growth_pct"), F.col("noise_pct"), F.col("_draw")))
            .drop("_draw", "growth_pct", "noise_pct"))


def simulated_totals(df: DataFrame, by: Sequence[str], n_seeds: int, value: str = "reconciled",
                     key: str = "unique_id") -> DataFrame:
    """Per ``by`` group and seed from 1: ``total``, the sum of ``value``, and ``drawn``, the sum of ``value`` times its draw.

    A preset's total is ``(1 + growth) * (total + noise * drawn)``, so every
    preset is read off the same two sums and no simulated row is kept.
    """
    seeds = df.where(F.col(value).isNotNull()).withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(n_seeds))))
    draw = keyed_standard_normal(F.col("seed"), key, "ds")
    return seeds.groupBy(*by, "seed").agg(F.sum(value).alias("total"), F.sum(F.col(value) * draw).alias("drawn"))
