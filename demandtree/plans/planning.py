"""Jobs that turn saved unit forecasts into plans: revenue, stock per dealer, and ranges of what may happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandtree.operators.hierarchy import FORECAST_DIMS
from demandtree.operators.prepare import dimension_rows
from demandtree.operators.quantiles import ranked_rows
from demandtree.operators.reconcile import LEAF_LEVEL, leaf_sums_by_node, leaf_sums_on, matching_sums
from demandtree.operators.scenario import for_each_preset, simulated_totals
from demandtree.sources import tables


def mean_prices(sales: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add ``price`` to distinct ``leaves`` (region, company, model, color): the mean price of their sales.

    A leaf without priced sales takes the mean over all colors, then over all
    models, then the make's in any region, then that of all sales.
    """
    sums = (dimension_rows(sales, FORECAST_DIMS, "price").where(F.col("price").isNotNull()).groupBy(*FORECAST_DIMS)
            .agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n")))
    mean = F.sum("total").cast("double") / F.sum("n")
    priced, found = leaves, []
    for i, dims in enumerate([FORECAST_DIMS, FORECAST_DIMS[:3], FORECAST_DIMS[:2], ["company"]]):
        found.append(f"_price{i}")
        priced = priced.join(sums.groupBy(*dims).agg(mean.alias(found[-1])), list(dims), "left")
    overall = sums.agg(mean).scalar()
    return priced.select(*leaves.columns, F.coalesce(*found, overall).alias("price"))


def forecast_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Expected revenue of every saved forecast row: leaves at their mean sale price, other nodes as sums of leaves."""
    forecasts = tables.node_forecasts(spark, folder)
    leaves = forecasts.where(F.col("level") == LEAF_LEVEL).select(*FORECAST_DIMS).distinct()
    prices = mean_prices(tables.sales(spark, folder), leaves).select(*[F.col(d).alias(f"_{d}") for d in FORECAST_DIMS], "price")
    same_leaf = [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in FORECAST_DIMS]
    priced = forecasts.join(prices, [F.col("level") == LEAF_LEVEL, *same_leaf], "left")
    rows = priced.select(*forecasts.columns, (F.col("yhat") * F.col("price")).alias("_own"))
    return leaf_sums_by_node(rows, value="_own", out="revenue").select("run_id", "level", "unique_id", "ds", "revenue")


def dealer_stock_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Whole vehicles per run, month, leaf and dealer: each region's forecast shared out by the dealers' part of its sales.

    Shares are rounded down, and the vehicles still missing from the rounded
    total of the region and month go to the largest remainders.
    """
    sold = (tables.sales(spark, folder).select(F.col("dealer_region").alias("region"), "dealer_name").dropna()
            .groupBy("region", "dealer_name").agg(F.count(F.lit(1)).alias("n")))
    dealers = sold.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("region"))).drop("n")
    leaves = (tables.node_forecasts(spark, folder).where((F.col("level") == LEAF_LEVEL) & (F.col("yhat") > 0))
              .select("run_id", "region", "ds", "unique_id", "yhat"))
    market = ["run_id", "region", "ds"]
    quota = F.col("yhat") * F.col("share")
    cells = (leaves.join(dealers, "region")
             .select(*market, "unique_id", "dealer_name", F.floor(quota).alias("units"),
                     (-F.round(quota - F.floor(quota), 9)).alias("less_remainder")))
    ranked = ranked_rows(cells, market, ["less_remainder", "unique_id", "dealer_name"])
    missing = (leaves.groupBy(*market).agg(F.bround(F.sum("yhat"), 0).cast("bigint").alias("total"))
               .join(ranked.groupBy(*market).agg(F.sum("units").alias("given")), market)
               .select(*market, (F.col("total") - F.col("given")).alias("missing")))
    units = F.col("units") + (F.col("rank") <= F.col("missing")).cast("bigint")
    return (ranked.join(missing, market).select("run_id", "region", "ds", "unique_id", "dealer_name", units.alias("units"))
            .where(F.col("units") > 0))


def reconciled_forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction intervals of every node's bottom-up forecast, at each confidence saved with its run.

    Leaves keep their saved bounds.  The errors of leaves count as independent,
    so a sum's half width is the root of the summed squares of theirs;
    ``n_unbounded`` leaves have none.
    """
    key = ["run_id", "level", "unique_id", "ds"]
    intervals = tables.forecast_intervals(spark, folder)
    levels = intervals.select("run_id", "confidence_pct").distinct()
    rows = tables.node_forecasts(spark, folder).join(levels, "run_id")
    is_leaf = F.col("level") == LEAF_LEVEL
    bounds = intervals.where(is_leaf).select(*key, "confidence_pct", F.col("yhat_lo").alias("lower"), F.col("yhat_hi").alias("upper"))
    leaves = rows.where(is_leaf).join(bounds, [*key, "confidence_pct"], "left")
    half = (F.col("upper") - F.col("lower")) / 2
    parts = leaves.where(F.col("yhat").isNotNull()).select(
        "run_id", "ds", "confidence_pct", *FORECAST_DIMS, "yhat", (half * half).alias("square"), half.isNull().cast("bigint").alias("open"))
    sums = matching_sums(rows.where(~is_leaf).drop("yhat"), parts, FORECAST_DIMS, on=["run_id", "ds", "confidence_pct"],
                         value=["yhat", "square", "open"], out=["yhat_reconciled", "square", "open"])
    spread = F.sqrt("square")
    columns = [*key, "confidence_pct", "yhat_reconciled", "lower", "upper", "n_unbounded"]
    nodes = (sums.withColumn("lower", F.col("yhat_reconciled") - spread).withColumn("upper", F.col("yhat_reconciled") + spread)
             .withColumn("n_unbounded", F.coalesce(F.col("open").cast("bigint"), F.lit(0))))
    own = leaves.withColumn("yhat_reconciled", F.col("yhat")).withColumn("n_unbounded", F.lit(None).cast("bigint"))
    return nodes.select(*columns).unionByName(own.select(*columns))


def scenario_risk_range(spark: SparkSession, folder: str, n_seeds: int = 1000) -> DataFrame:
    """Per run and what-if preset: the 5, 50 and 95 % quantiles of ``n_seeds`` simulated company-wide totals."""
    forecasts = tables.node_forecasts(spark, folder)
    totals = simulated_totals(leaf_sums_on(forecasts, "region", ["region"]), ["run_id"], n_seeds)
    runs = forecasts.select("run_id").distinct().join(totals, "run_id", "left")
    growth, noise = 1 + F.col("growth_pct") / 100, F.col("noise_pct") / 100
    total = F.coalesce(growth * (F.col("total") + noise * F.col("drawn")), F.lit(0.0))
    return (for_each_preset(runs, tables.scenarios(spark, folder)).groupBy("run_id", "scenario_name")
            .agg(F.percentile(total, [0.05, 0.5, 0.95]).alias("q"))
            .select("run_id", "scenario_name", *[F.col("q")[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))]))
