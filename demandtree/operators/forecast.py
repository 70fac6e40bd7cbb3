"""Model forecasters run on Spark over many series at once.

Series are hash-partitioned by key into enough partitions to keep every core
busy (model fitting costs CPU, not bytes, so byte-based partition sizing
would put a small panel into one task) and gathered into one row each.  The
Python workers receive them in Arrow batches and fit a whole batch in step.
Results are checkpointed to the shared folder before anything reads them
twice, so a fit never runs again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandtree.operators.evaluate import rolling_origin_folds
from demandtree.operators.series import fill_gaps
from demandtree.session import ship_package, shared_folder

# Series with fewer months of sales count as sparse where a job routes those to a simpler forecast.
MIN_MONTHS_WITH_SALES = 12


def fit_partitions(df: DataFrame) -> int:
    """Partitions for CPU-bound per-series work: a few per core."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _series(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series: ``keys..., last, units`` with the monthly units in order, spread for fitting."""
    months = F.array_sort(F.collect_list(F.struct("ds", F.col("y").cast("double").alias("y"))))
    return (panel.repartition(fit_partitions(panel), *keys).groupBy(*keys)
            .agg(F.max("ds").alias("last"), months.getField("y").alias("units")))


def _model_rows(series: DataFrame, keys: Sequence[str], fit: Callable[..., pd.DataFrame], fields: str,
                inputs: Sequence[str] = ("units",)) -> DataFrame:
    """``keys..., last`` and the ``fields`` that ``fit`` returns for the ``inputs`` of a batch of series."""
    kept = [*keys, "last"]
    # Bound to the frame's own fields, so that key columns keep their names and types.
    schema = StructType([series.schema[k] for k in kept] + list(StructType.fromDDL(fields)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = fit(*(list(batch[name]) for name in inputs))
            yield pd.concat([batch[kept].reset_index(drop=True), found], axis=1)

    ship_package(series.sparkSession)
    return series.mapInPandas(run, schema)


def model_forecast(panel: DataFrame, keys: Sequence[str], model: str = "arima", h: int = 12,
                   season: int = 12) -> DataFrame:
    """Forecast every series of a zero-filled monthly panel ``keys..., ds, y``.

    Returns ``keys..., ds, yhat, method, status`` with ``h`` month starts after
    each series' last month.  ``model`` is ``arima`` (automatic seasonal
    ARIMA) or ``ets`` (automatic exponential smoothing).
    """
    keys = list(keys)

    def fit(series: list[np.ndarray]) -> pd.DataFrame:
        # Runs in an executor's Python worker: the model code is imported there.
        from demandtree.models.arima import auto_arima
        from demandtree.models.ets import auto_ets
        found = (auto_ets if model == "ets" else auto_arima)(series, h, season)
        return pd.DataFrame(found, columns=["path", "method", "status"])

    fitted = _model_rows(_series(panel, keys), keys, fit, "path array<double>, method string, status string")
    return (fitted.select(*keys, "last", "method", "status", F.posexplode("path").alias("_k", "yhat"))
            .select(*keys, F.add_months("last", F.col("_k") + 1).alias("ds"), "yhat", "method", "status"))


def arima_orders(panel: DataFrame, keys: Sequence[str], season: int = 12) -> DataFrame:
    """Stepwise ARIMA order search per series: chosen orders, AICc, models tried and status."""
    keys = list(keys)
    ints = ["p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "n_months", "n_models"]
    texts = ["constant", "aicc", "method", "status"]

    def fit(series: list[np.ndarray]) -> pd.DataFrame:
        from demandtree.models.arima import search
        varied = [i for i, y in enumerate(series) if np.ptp(y) > 0]
        rows: list[dict] = [{"n_months": len(y), "n_models": 0, "status": "constant"} for y in series]
        for i, found in zip(varied, search([series[i] for i in varied], season)):
            rows[i] |= {"n_models": found.n_models, "d": found.d, "seasonal_d": found.D, "status": "no model fitted"}
            if found.fit is not None:
                o = found.fit.order
                rows[i] |= {"p": o.p, "q": o.q, "seasonal_p": o.P, "seasonal_q": o.Q, "constant": str(o.constant).lower(),
                            "aicc": found.fit.aicc, "method": o.label(season), "status": "fitted"}
        out = pd.DataFrame(rows, columns=[*ints, *texts])
        return out.astype({**dict.fromkeys(ints, "Int32"), "aicc": float}).astype({"constant": object, "method": object})

    fields = ", ".join([f"{c} int" for c in ints] + ["constant string, aicc double, method string, status string"])
    return _model_rows(_series(panel, keys), keys, fit, fields).drop("last")


def best_model_forecast(panel: DataFrame, keys: Sequence[str], cutoff: str, h: int = 12, season: int = 12) -> DataFrame:
    """Forecast every series of a zero-filled monthly panel by the model that did best in a backtest.

    Returns ``keys..., ds, forecaster, validation_mae, naive_mae, yhat``.
    ``auto_arima``, ``auto_ets`` and ``seasonal_naive`` each forecast the ``h``
    months from ``cutoff`` on the months before it; the smallest mean absolute
    error wins, in this order if equal, and the winner is fitted to all months.
    Series that begin later get ``auto_arima`` and null errors.
    """
    keys, start = list(keys), pd.Timestamp(cutoff)

    def fit(series: list[np.ndarray], before: list[int]) -> pd.DataFrame:
        from demandtree.models.arima import auto_arima
        from demandtree.models.ets import auto_ets
        models = {"auto_arima": auto_arima, "auto_ets": auto_ets, "seasonal_naive": seasonal_naive_paths}
        old = [i for i, n in enumerate(before) if n > 0]
        errors = pd.DataFrame(np.nan, index=range(len(series)), columns=list(models))
        for name, model in models.items():
            for i, (path, *_) in zip(old, model([series[i][:before[i]] for i in old], h, season)):
                actual = series[i][before[i]:before[i] + h]
                errors.loc[i, name] = np.abs(actual - path[:len(actual)]).mean() if len(actual) else np.nan
        out = pd.DataFrame({"forecaster": errors.fillna(np.inf).idxmin(axis=1), "validation_mae": errors.min(axis=1),
                            "naive_mae": errors["seasonal_naive"], "path": None})
        for name, rows in out.groupby("forecaster").groups.items():
            for i, (path, *_) in zip(rows, models[name]([series[i] for i in rows], h, season)):
                out.at[i, "path"] = path
        return out

    # The months before the cutoff, from the end of the series: all end at one month, but begin at different ones.
    months_after = F.months_between(F.add_months("last", 1), F.lit(start.date())).cast("int")
    series = _series(panel, keys).withColumn("before", F.greatest(F.least(F.size("units") - months_after, F.size("units")), F.lit(0)))
    fitted = _model_rows(series, keys, fit, "forecaster string, validation_mae double, naive_mae double, path array<double>", ("units", "before"))
    errors = [F.nanvl(c, F.lit(None)).alias(c) for c in ("validation_mae", "naive_mae")]
    return (fitted.select(*keys, "last", "forecaster", *errors, F.posexplode("path").alias("_k", "yhat"))
            .select(*keys, F.add_months("last", F.col("_k") + 1).alias("ds"), "forecaster", "validation_mae", "naive_mae", "yhat"))


def seasonal_naive_paths(series: Sequence[np.ndarray], h: int, season: int) -> list[tuple[np.ndarray]]:
    """The value one season earlier, 0 before a series began, for each of ``h`` months."""
    last = [np.concatenate([np.zeros(season), y])[-season:] for y in series]
    return [(np.resize(y, h),) for y in last]


def backtest_forecasts(panel: DataFrame, folds: Sequence[tuple[str, str]], keys: Sequence[str] = ("unique_id",),
                       model: str = "arima", h: int = 12, season: int = 12) -> DataFrame:
    """Forecasts of each backtest fold: ``fold, keys..., ds, yhat, method, status``.

    For a fold with cutoff ``c`` a series takes part when it has units before
    ``c``; only its months before ``c`` are used, zero-filled up to the month
    before ``c``, and the ``h`` months from ``c`` are forecast.  Rows on or
    after the cutoff never reach the model.
    """
    keys = list(keys)
    exploded = panel.select(*keys, "ds", "y", F.explode(rolling_origin_folds(folds)).alias("_f")).select(
        *keys, "ds", "y", "_f.fold", "_f.cutoff")
    history = exploded.where(F.col("ds") < F.col("cutoff"))
    filled = fill_gaps(history, keys=("fold", "cutoff", *keys), end=F.add_months(F.col("cutoff"), -1))
    return model_forecast(filled, ["fold", *keys], model, h, season)
