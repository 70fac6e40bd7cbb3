"""Forecast evaluation: pairing forecasts with actuals and pooled error scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pooled_errors(aligned: DataFrame, by: Sequence[str] = (), y: str = "y", yhat: str = "yhat",
                  digits: int = 2) -> DataFrame:
    """``n_rows, mae, rmse`` pooled over all rows of each ``by`` group, rounded half-even."""
    err = F.col(y).cast("double") - F.col(yhat)
    return aligned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bround(F.avg(F.abs(err)), digits).alias("mae"),
        F.bround(F.sqrt(F.avg(err * err)), digits).alias("rmse"))


def rolling_origin_folds(cutoffs: Sequence[tuple[str, str]]) -> Column:
    """An array of ``(fold, cutoff)`` structs to explode a panel into backtest folds."""
    return F.array(*[F.struct(F.lit(name).alias("fold"), F.lit(c).cast("date").alias("cutoff"))
                     for name, c in cutoffs])
