"""Forecasting jobs: closed-form baselines over the hierarchy, with bottom-up reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandtree.functions.ids import positional_id
from demandtree.operators import hierarchy as H
from demandtree.operators.baselines import seasonal_naive, trailing_mean, trailing_median
from demandtree.operators.evaluate import pooled_errors, rolling_origin_folds
from demandtree.operators.prepare import SALES_DIMENSIONS, leaf_panel
from demandtree.operators.forecast import (MIN_MONTHS_WITH_SALES, arima_orders, backtest_forecasts, best_model_forecast,
                                          materialize, model_forecast)
from demandtree.operators.pooled import pooled_forecast
from demandtree.operators.reconcile import mintrace_wls, reconcile_bottom_up
from demandtree.operators.series import fill_gaps, last_period
from demandtree.sources import csv_files, sinks, tables
from demandtree.session import new_run_folder

HORIZON = 12
SEASON = 12

def _history(sales: DataFrame, date_col: str = "sale_date") -> tuple[DataFrame, Column]:
    """Monthly units per leaf, and the latest month with units (the forecast origin), from one pass over the sales."""
    leaves = materialize(leaf_panel(sales, H.FORECAST_DIMS, date_col=date_col))
    return leaves, last_period(leaves)


def trailing_mean_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every hierarchy node: mean of its last 12 months, repeated 12 months ahead."""
    leaves, last = _history(tables.sales(spark, folder))
    return trailing_mean(H.node_panel(leaves), h=HORIZON, window=SEASON, origin=last)


def trailing_median_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every hierarchy node: median of its last 12 monthly values, repeated 12 months ahead."""
    leaves, last = _history(tables.sales(spark, folder))
    return trailing_median(H.node_panel(leaves), h=HORIZON, window=SEASON, origin=last)


# Series keys of the forecast hierarchy.  The dimension values depend on the
# id, so carrying them as keys costs nothing and spares a join back to the
# panel when forecasts are reconciled.
SERIES = ["level", "unique_id"]
NODE_KEYS = [*SERIES, *H.FORECAST_DIMS]


def reconciled_hierarchy_forecast(base: DataFrame) -> DataFrame:
    """Bottom-up reconciliation of a base forecast ``level, unique_id, *dims, ds, yhat``."""
    rec = reconcile_bottom_up(base, keys=("ds",))
    return rec.select("level", "unique_id", "ds", "yhat", "yhat_reconciled")


def _written(base: DataFrame, job: str, target: str | None) -> DataFrame:
    """The reconciled forecast of ``base``, also written as header CSV to ``target`` or a folder of its own."""
    # Reconciliation reads the base forecast twice, and the result is read again by the caller.
    forecast = materialize(reconciled_hierarchy_forecast(materialize(base)))
    sinks.write_csv(forecast, target or f"{new_run_folder(base.sparkSession, job)}/forecast_csv")
    return forecast


def forecast_hierarchy_seasonal_naive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Seasonal naive forecast of every node, reconciled bottom-up and written as header CSV."""
    leaves, last = _history(tables.sales(spark, folder))
    base = seasonal_naive(H.node_panel(leaves), NODE_KEYS, h=HORIZON, season=SEASON, origin=last)
    return _written(base, "seasonal_naive_forecast", target)


def forecast_hierarchy_median_reconciled(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Trailing-median forecast of every node, reconciled bottom-up and written as header CSV."""
    leaves, last = _history(tables.sales(spark, folder))
    base = trailing_median(H.node_panel(leaves), NODE_KEYS, h=HORIZON, window=SEASON, origin=last)
    return _written(base, "median_forecast", target)


# Backtest folds: name and cutoff; each forecasts the 12 months from its cutoff.
BACKTEST_FOLDS = (("validation", "2025-01-01"), ("test", "2026-01-01"))


def backtest_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled MAE and RMSE of seasonal naive leaf forecasts per backtest fold.

    A leaf takes part in a fold when it has units before the cutoff.  Each
    month m of the fold is forecast by the leaf's units in m - 12 and compared
    with its units in m (0 when none), so no data after the cutoff leaks in.
    """
    leaves = leaf_panel(tables.sales(spark, folder), H.FORECAST_DIMS)
    panel = leaves.select(positional_id(list(H.FORECAST_DIMS)).alias("unique_id"), "ds", "y")
    folds = panel.select("*", F.explode(rolling_origin_folds(BACKTEST_FOLDS)).alias("_f")).select(
        "unique_id", "ds", "y", "_f.fold", "_f.cutoff")
    # Per fold and leaf, one aggregation keeps the months from a season
    # before the cutoff to the end of the horizon (at most 24 entries,
    # whatever the data volume), keyed by their offset from the cutoff.
    offset = F.months_between(F.col("ds"), F.col("cutoff")).cast("int")
    window = (offset >= -SEASON) & (offset < HORIZON)
    per_leaf = (folds.groupBy("fold", "cutoff", "unique_id")
                .agg(F.min("ds").alias("_first"),
                     F.map_from_entries(F.collect_list(F.when(window, F.struct(offset.alias("k"), F.col("y")))))
                     .alias("_m"))
                .where(F.col("_first") < F.col("cutoff")))
    k = F.col("_k")
    scored = per_leaf.select("fold", "_m", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("_k")).select(
        "fold", F.coalesce(F.try_element_at(F.col("_m"), k), F.lit(0)).alias("y"),
        F.coalesce(F.try_element_at(F.col("_m"), k - SEASON), F.lit(0)).cast("double").alias("yhat"))
    return pooled_errors(scored, ["fold"])


# ---------------------------------------------------------------- model forecasts

def _filled_panel(sales: DataFrame, keys: list[str], leaves_only: bool = False, date_col: str = "sale_date") -> DataFrame:
    """Zero-filled monthly panel of the forecast hierarchy, all series ending at the last month."""
    leaves, last = _history(sales, date_col)
    levels = [H.leaf_level(H.FORECAST_LEVELS)] if leaves_only else H.FORECAST_LEVELS
    return fill_gaps(H.node_panel(leaves, levels).select(*keys, "ds", "y"), keys, end=last)


def auto_arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic seasonal ARIMA for every monthly series of the hierarchy, 12 months ahead,
    with the chosen model and a fit status per series."""
    return model_forecast(_filled_panel(tables.sales(spark, folder), SERIES), SERIES, "arima", HORIZON, SEASON)


def forecast_all_levels_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Independent ARIMA base forecasts for every node of every level."""
    return auto_arima_forecast(spark, folder).select("level", "unique_id", "ds", "yhat")


def forecast_leaves_arima(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA forecasts of every leaf series on all history."""
    fc = model_forecast(_filled_panel(tables.sales(spark, folder), SERIES, leaves_only=True), SERIES, "arima",
                        HORIZON, SEASON)
    return fc.select("unique_id", "ds", "yhat", "method", "status")


def auto_ets_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic exponential smoothing forecasts for every hierarchy series, 12 months ahead."""
    return model_forecast(_filled_panel(tables.sales(spark, folder), SERIES), SERIES, "ets", HORIZON, SEASON)


def arima_order_search(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen seasonal ARIMA orders (stepwise AICc search) and fit status for every series."""
    return arima_orders(_filled_panel(tables.sales(spark, folder), SERIES), SERIES, SEASON)


def _reconciled_arima(sales: DataFrame, target: str | None, date_col: str = "sale_date") -> DataFrame:
    filled = _filled_panel(sales, NODE_KEYS, date_col=date_col)
    return _written(model_forecast(filled, NODE_KEYS, "arima", HORIZON, SEASON).select(*NODE_KEYS, "ds", "yhat"), "arima_forecast", target)


def forecast_reconciled_hierarchy(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """ARIMA forecast of every node, reconciled bottom-up and written as header CSV."""
    return _reconciled_arima(tables.sales(spark, folder), target)


def forecast_sales_csv(spark: SparkSession, path: str, target: str | None = None, date: str = "Date",
                       dimensions: Sequence[str] = ("Dealer_Region", "Company", "Model", "Color"),
                       line_breaks: bool = True) -> DataFrame:
    """The whole forecast on files: sales as header CSV in, ARIMA forecast reconciled bottom-up as header CSV out.

    ``date`` and ``dimensions`` are the headers of the sale date and of region,
    make, model and color.  Other columns are not read, and no other pass infers types.
    Large files are split among tasks unless a value holds a line break; with ``line_breaks`` False this is not checked first.
    """
    sales = csv_files.read_sales_csv(spark, path, [date, *dimensions], line_breaks=line_breaks)
    names = [SALES_DIMENSIONS[d] for d in H.FORECAST_DIMS]
    return _reconciled_arima(sales.toDF("sale_date", *names), target)


def forecast_with_sparse_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse series (fewer than 12 months with sales) get a trailing mean, the rest ARIMA;
    then everything is reconciled bottom-up.  The routing happens before any Python runs."""
    leaves, last = _history(tables.sales(spark, folder))
    filled = fill_gaps(H.node_panel(leaves).select(*NODE_KEYS, "ds", "y"), keys=NODE_KEYS, end=last)
    sold = F.count_if(F.col("y") > 0).over(Window.partitionBy(*NODE_KEYS))
    counted = materialize(filled.withColumn("n_months", sold))
    dense, sparse = (counted.where(F.col("n_months") >= MIN_MONTHS_WITH_SALES), counted.where(F.col("n_months") < MIN_MONTHS_WITH_SALES))
    modelled = model_forecast(dense, NODE_KEYS, "arima", HORIZON, SEASON).select(*NODE_KEYS, "ds", "yhat", "method")
    fallback = trailing_mean(sparse, NODE_KEYS, h=HORIZON, window=SEASON, origin=last).withColumn("method", F.lit("trailing mean"))
    base = materialize(modelled.unionByName(fallback))
    rec = reconcile_bottom_up(base, keys=("ds",))
    return rec.select("level", "unique_id", "ds", "yhat", "yhat_reconciled", "method")


def forecast_best_model_per_leaf(spark: SparkSession, folder: str, cutoff: str = BACKTEST_FOLDS[0][1]) -> DataFrame:
    """Every leaf forecast 12 months ahead by the model that did best on the year from ``cutoff``.

    ARIMA, exponential smoothing and seasonal naive compete; the winner is
    fitted again to all months.  Leaves without units before ``cutoff`` get ARIMA.
    """
    filled = _filled_panel(tables.sales(spark, folder), ["unique_id"], leaves_only=True)
    return best_model_forecast(filled, ["unique_id"], cutoff, HORIZON, SEASON)


def forecast_pooled_leaf_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf, however sparse, forecast 12 months ahead by one model trained on all leaves together.

    Rows of the stage ``backtest`` cover the last 12 months, forecast from the
    months before them and shown with the units sold; those of the stage
    ``forecast`` come from the model trained again on all months.
    """
    leaves, last = _history(tables.sales(spark, folder))
    dims = list(H.FORECAST_DIMS)
    backtest = (pooled_forecast(leaves, dims, F.add_months(last, -HORIZON), HORIZON).join(leaves, [*dims, "ds"], "left")
                .select(*dims, "ds", F.lit("backtest").alias("stage"), F.coalesce("y", F.lit(0)).cast("bigint").alias("y"), "benchmark", "yhat"))
    forecast = pooled_forecast(leaves, dims, last, HORIZON).select(
        *dims, "ds", F.lit("forecast").alias("stage"), F.lit(None).cast("bigint").alias("y"), "benchmark", "yhat")
    return backtest.unionByName(forecast)


def backtest_leaves_arima(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA on leaf series before each backtest cutoff, scored on the following 12 months.

    Per fold, a leaf with units before the cutoff is zero-filled up to the
    month before the cutoff, forecast 12 months, and compared with its units
    (0 when none); MAE and RMSE are pooled over leaf-months.
    """
    leaves = leaf_panel(tables.sales(spark, folder), H.FORECAST_DIMS)
    panel = leaves.select(positional_id(list(H.FORECAST_DIMS)).alias("unique_id"), "ds", "y")
    fc = materialize(backtest_forecasts(panel, BACKTEST_FOLDS, ["unique_id"], "arima", HORIZON, SEASON))
    folds = panel.select("*", F.explode(rolling_origin_folds(BACKTEST_FOLDS)).alias("_f")).select(
        "unique_id", "ds", "y", "_f.fold", "_f.cutoff")
    actual = folds.where(F.col("ds") >= F.col("cutoff")).select("fold", "unique_id", "ds", F.col("y").alias("_act"))
    scored = (fc.join(actual, ["fold", "unique_id", "ds"], "left")
              .select("fold", F.coalesce(F.col("_act"), F.lit(0)).alias("y"), "yhat"))
    return pooled_errors(scored, ["fold"])


def _rolling_median_errors(filled: DataFrame, window: int = SEASON) -> DataFrame:
    """In-sample one-step errors of the trailing-median forecaster: each month against
    the median of the ``window`` months before it (only where a full window exists)."""
    w = Window.partitionBy("level", "unique_id").orderBy("ds").rowsBetween(-window, -1)
    prev = F.array_sort(F.collect_list(F.col("y").cast("double")).over(w))
    lo, hi = (window - 1) // 2, window // 2
    med = (F.get(prev, lo) + F.get(prev, hi)) / 2.0
    return (filled.select("level", "unique_id", "y", prev.alias("_p"), med.alias("_m"))
            .where(F.size("_p") == window).select("level", "unique_id", (F.col("y") - F.col("_m")).alias("e")))


def mintrace_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing-median base forecasts reconciled by minimum trace (diagonal error covariance).

    Each node's weight is the inverse variance of its in-sample one-step
    errors; nodes with too little history get the median variance of their
    level.
    """
    leaves, last = _history(tables.sales(spark, folder))
    filled = materialize(fill_gaps(H.node_panel(leaves).select(*NODE_KEYS, "ds", "y"), keys=NODE_KEYS, end=last))
    base = materialize(trailing_median(filled, NODE_KEYS, h=HORIZON, window=SEASON, origin=last))
    errs = _rolling_median_errors(filled)
    var = errs.groupBy("level", "unique_id").agg(F.var_pop("e").alias("variance"))
    level_var = var.groupBy("level").agg(F.percentile_approx("variance", 0.5).alias("_lv"))
    nodes = base.select("level", "unique_id").distinct()
    weights = (nodes.join(var, ["level", "unique_id"], "left").join(level_var, "level", "left")
               .select("level", "unique_id", F.coalesce("variance", "_lv", F.lit(1.0)).alias("variance")))
    rec = mintrace_wls(base, weights)
    return rec.select("level", "unique_id", "ds", "yhat", "yhat_mintrace")
