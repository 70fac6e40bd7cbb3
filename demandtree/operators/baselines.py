"""Closed-form forecasters: seasonal naive, trailing mean and trailing median.

They need only the last season of each series, so each is one aggregation
per series followed by an ``explode`` over the horizon; no Python runs.  They
serve as fallbacks for sparse series and as exact baselines for the model
forecasters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtree.operators.series import last_period


def _recent(panel: DataFrame, origin: Column, window: int) -> Column:
    """Months back from ``origin``: 0 for the origin, ``window - 1`` for the oldest kept."""
    return F.months_between(origin, F.col("ds")).cast("int")


def _horizon(origin: Column, h: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(h))).alias("_k")


def trailing_mean(panel: DataFrame, keys: Sequence[str] = ("level", "unique_id"), h: int = 12,
                  window: int = 12, origin: Column | None = None) -> DataFrame:
    """Mean of the last ``window`` months (missing months count 0), repeated ``h`` months."""
    keys = list(keys)
    origin = last_period(panel) if origin is None else origin
    back = _recent(panel, origin, window)
    level = (panel.groupBy(*keys)
             .agg((F.sum(F.when((back >= 0) & (back < window), F.col("y")).otherwise(0)) / window).alias("yhat")))
    return (level.select(*keys, "yhat", _horizon(origin, h))
            .select(*keys, F.add_months(origin, F.col("_k")).alias("ds"), F.col("yhat").cast("double")))


def trailing_median(panel: DataFrame, keys: Sequence[str] = ("level", "unique_id"), h: int = 12,
                    window: int = 12, origin: Column | None = None) -> DataFrame:
    """Median of the last ``window`` monthly values (missing months count 0), repeated ``h`` months.

    At most ``window`` values per series are gathered, padded with zeros and
    sorted; the median averages the two middle values for an even window.
    """
    keys = list(keys)
    origin = last_period(panel) if origin is None else origin
    back = _recent(panel, origin, window)
    vals = F.collect_list(F.when((back >= 0) & (back < window), F.col("y").cast("double")))
    level = panel.groupBy(*keys).agg(vals.alias("_v"))
    padded = F.array_sort(F.concat(F.col("_v"), F.array_repeat(F.lit(0.0), F.lit(window) - F.size("_v"))))
    lo, hi = (window - 1) // 2, window // 2
    med = (F.get(padded, lo) + F.get(padded, hi)) / 2.0
    return (level.select(*keys, med.alias("yhat"), _horizon(origin, h))
            .select(*keys, F.add_months(origin, F.col("_k")).alias("ds"), "yhat"))


def seasonal_naive(panel: DataFrame, keys: Sequence[str] = ("level", "unique_id"), h: int = 12,
                   season: int = 12, origin: Column | None = None) -> DataFrame:
    """Units in the same month one season earlier (0 when none), for the ``h`` months after ``origin``.

    Only series with units at or before ``origin`` are forecast.
    """
    keys = list(keys)
    origin = last_period(panel) if origin is None else origin
    back = _recent(panel, origin, season)
    entries = F.collect_list(F.when((back >= 0) & (back < season), F.struct(back.alias("k"), F.col("y"))))
    # Series seen at or before the origin, decided after grouping so the
    # condition is not pushed into the scan as another copy of the date parse.
    level = (panel.groupBy(*keys).agg(F.map_from_entries(entries).alias("_m"), F.min("ds").alias("_first"))
             .where(F.col("_first") <= origin))
    # Month origin + k looks back to origin + k - season, that is (season - k) months before origin.
    value = F.coalesce(F.try_element_at(F.col("_m"), (F.lit(season) - ((F.col("_k") - 1) % season + 1)).cast("int")),
                       F.lit(0)).cast("double")
    return (level.select(*keys, "_m", _horizon(origin, h))
            .select(*keys, F.add_months(origin, F.col("_k")).alias("ds"), value.alias("yhat")))
