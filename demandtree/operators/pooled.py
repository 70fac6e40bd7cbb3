"""One forecasting model for all series together.

A series with a handful of sales says little about its own level or season, but
thousands of such series do.  A linear regression learns from all of them how far
the coming months lie from a series' mean of the last year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtree.operators.forecast import fit_partitions, materialize

SEASON = 12


def _mean_of_last(months: int) -> Column:
    """Mean units of the last ``months`` months; ``recent`` holds the newest first."""
    return F.aggregate(F.slice("recent", 1, months), F.lit(0.0), lambda total, y: total + y) / months


def _months_ahead(series: DataFrame, keys: Sequence[str], origin: Column, h: int) -> DataFrame:
    """``keys..., ds, y, benchmark, features`` for ``h`` months from each ``origin``, described by the year before it."""
    def units(ds: Column) -> Column:
        return F.coalesce(F.try_element_at("sold", ds), F.lit(0))

    year = F.transform(F.sequence(F.lit(1), F.lit(SEASON)), lambda lag: units(F.add_months("origin", -lag)).cast("double"))
    known = (series.select(*keys, "sold", origin.alias("origin")).withColumn("recent", year)
             .select("*", _mean_of_last(SEASON).alias("benchmark"), _mean_of_last(3).alias("quarter")))
    ahead = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(h - 1))).alias("ahead")).withColumn("ds", F.add_months("origin", F.col("ahead")))
    year_before = F.element_at("recent", SEASON - F.col("ahead") % SEASON)
    by_month = {f"month_{m}": F.when(F.month("ds") == m, F.col("benchmark")).otherwise(0.0) for m in range(1, 13)}
    described = ahead.select(*keys, "ds", units(F.col("ds")).alias("y"), "benchmark", "quarter", year_before.alias("year_before"),
                             *[c.alias(name) for name, c in by_month.items()])
    inputs = ["benchmark", "quarter", "year_before", *by_month]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(described).select(*keys, "ds", "y", "benchmark", "features")


def pooled_forecast(panel: DataFrame, keys: Sequence[str], end: Column, h: int = 12, shrinkage: float = 0.01) -> DataFrame:
    """Forecast every series of a monthly panel ``keys..., ds, y`` by one model trained on all of them.

    Returns ``keys..., ds, benchmark, yhat`` for the ``h`` months after ``end``;
    later months of the panel are not used.  ``benchmark`` is the mean of the
    last 12 months, months without a row counting as 0.  The model is trained on
    every past month that had a full year before it and ``h`` months after it.
    ``shrinkage`` pulls it towards the benchmark, which is also the forecast
    where the history is too short to train on.  No forecast is negative.
    """
    keys = list(keys)
    known = panel.where(F.col("ds") <= end)
    # A small panel becomes many examples, so the series are spread by the work they make, not by their bytes.
    series = materialize(known.repartition(fit_partitions(known), *keys).groupBy(*keys).agg(
        F.min("ds").alias("first"), F.map_from_entries(F.collect_list(F.struct("ds", "y"))).alias("sold")))
    full_year = F.add_months(known.agg(F.min("ds")).scalar(), SEASON)
    first, last = F.greatest(full_year, F.add_months("first", 1)), F.add_months(end, 1 - h)
    past = F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    examples = _months_ahead(series, keys, past, h).select("features", (F.col("y") - F.col("benchmark")).alias("label"))
    coming = _months_ahead(series, keys, F.add_months(end, 1), h)
    if examples.isEmpty():
        return coming.select(*keys, "ds", "benchmark", F.col("benchmark").alias("yhat"))
    model = LinearRegression(regParam=shrinkage, solver="normal").fit(examples)
    yhat = F.greatest(F.col("benchmark") + F.col("prediction"), F.lit(0.0))
    return model.transform(coming).select(*keys, "ds", "benchmark", yhat.alias("yhat"))
