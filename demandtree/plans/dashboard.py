"""Jobs behind the sales dashboard: overview figures, drill-down and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtree.functions.dates import parse_sale_day
from demandtree.operators import analytics as A
from demandtree.operators.hierarchy import FORECAST_DIMS
from demandtree.operators.prepare import dimension_rows, leaf_panel
from demandtree.operators.reconcile import leaf_sums_by_node, leaf_sums_on, matching_sums
from demandtree.operators import scenario as S
from demandtree.sources import tables


def region_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Units and share of all units per dealer region, largest first."""
    return A.sales_share(tables.sales(spark, folder), "dealer_region", "region")


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and price-weighted mean price on the region, make, body style drill path."""
    return A.revenue_rollup(tables.sales(spark, folder))


def top_companies_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten makes with the largest summed sale price."""
    return A.top_by_revenue(tables.sales(spark, folder), "company", 10)


def top_company_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows of the ten makes with the largest revenue."""
    return A.keep_top_members(tables.sales(spark, folder), "company", 10)


def price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of sale price for each of the ten top-revenue makes."""
    counts = A.value_counts(tables.sales(spark, folder), "company", "price")
    top = A.top_by_revenue(counts.select("company", (F.col("price") * F.col("n")).alias("price")), "company", 10)
    return A.box_stats(counts.join(top, "company", "left_semi"), "company", "price")


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles for every make, from mergeable sketches."""
    return A.approx_quartiles(tables.sales(spark, folder), "company", "price")


def drilldown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted member lists for the region, make, model, color selectors."""
    return A.drilldown_members(tables.sales(spark, folder))


def monthly_zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose total units are unusually high (Spike) or low (Dip)."""
    return A.zscore_anomalies(A.monthly_units(tables.sales(spark, folder))).orderBy("ds")


def regional_zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per dealer region, months whose units are unusually high or low for that region."""
    sales = tables.sales(spark, folder).where(F.col("dealer_region").isNotNull())
    panel = A.monthly_units(sales, ["dealer_region"]).withColumnRenamed("dealer_region", "region")
    return A.zscore_anomalies(panel, ["region"]).orderBy("region", "ds")


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per saved run: units, revenue, mean price, top region, region forecast total."""
    region_rows = leaf_sums_on(tables.node_forecasts(spark, folder), "region", ["region"])
    totals = region_rows.groupBy("run_id").agg(F.sum("reconciled").alias("_t"))
    runs = (tables.forecast_runs(spark, folder).select("run_id")
            .join(totals, "run_id", "left")
            .select("run_id", F.coalesce(F.col("_t"), F.lit(0.0)).alias("forecast_total")))
    k = A.sales_kpis(tables.sales(spark, folder)).select(F.struct("units", "revenue", "avg_price", "top_member")).scalar()
    return runs.select("run_id", *[k.getField(name).alias(name) for name in ("units", "revenue", "avg_price")],
                       k.getField("top_member").alias("top_region"), "forecast_total")


def _node_rows(spark: SparkSession, folder: str) -> DataFrame:
    # A node's dimensions are the non-null values found on its rows, so a
    # row that lost a value does not split the node in two.
    return (tables.node_forecasts(spark, folder).groupBy("run_id", "level", "unique_id")
            .agg(*[F.min(d).alias(d) for d in FORECAST_DIMS]))


def forecast_node_drilldown(spark: SparkSession, folder: str, since: str = "2026-01-01") -> DataFrame:
    """Per forecast node of a run: units sold since ``since`` and the reconciled forecast total."""
    nodes = _node_rows(spark, folder)
    day = parse_sale_day("sale_date")
    recent = (dimension_rows(tables.sales(spark, folder), FORECAST_DIMS, day.alias("day")).groupBy(*FORECAST_DIMS)
              .agg(F.count_if(F.col("day") >= F.lit(since).cast("date")).alias("y")))
    units = matching_sums(nodes, recent, FORECAST_DIMS, value="y", out="recent_units")
    forecasts = tables.node_forecasts(spark, folder)
    # A month's row may have lost a dimension; its node has not.
    months = forecasts.drop(*FORECAST_DIMS).join(nodes, ["run_id", "level", "unique_id"])
    totals = (leaf_sums_by_node(forecasts, rows=months)
              .groupBy("run_id", "level", "unique_id").agg(F.sum("reconciled").alias("forecast_total")))
    return (units.join(totals, ["run_id", "level", "unique_id"], "left")
            .select("run_id", "level", "unique_id",
                    F.coalesce(F.col("recent_units"), F.lit(0)).cast("bigint").alias("recent_units"),
                    F.coalesce(F.col("forecast_total"), F.lit(0.0)).alias("forecast_total")))


def forecast_timeline(spark: SparkSession, folder: str, growth_pct: int = 0, noise_pct: int = 0,
                      seed: int = 42) -> DataFrame:
    """History, base and reconciled forecast of every forecast node on one monthly axis.

    With a non-zero ``growth_pct`` or ``noise_pct`` a ``scenario`` path (the
    reconciled forecast under that what-if, keyed noise) is added as well.
    """
    nodes = _node_rows(spark, folder)
    leaves = leaf_panel(tables.sales(spark, folder), FORECAST_DIMS)
    history = (matching_sums(nodes, leaves, FORECAST_DIMS, by=["ds"], value="y", out="value", how="inner")
               .select("run_id", "level", "unique_id", F.lit("history").alias("kind"), "ds",
                       F.col("value").cast("double").alias("value")))
    rec = leaf_sums_by_node(tables.node_forecasts(spark, folder))
    # Both forecast paths come from one pass over the reconciled rows.
    kinds = [F.struct(F.lit("base").alias("kind"), F.col("yhat").alias("value")),
             F.struct(F.lit("reconciled").alias("kind"), F.col("reconciled").alias("value"))]
    if growth_pct or noise_pct:
        rec = S.apply_scenario(rec, growth_pct, noise_pct, seed)
        kinds.append(F.struct(F.lit("scenario").alias("kind"), F.col("simulated").alias("value")))
    paths = rec.select("run_id", "level", "unique_id", "ds", F.explode(F.array(*kinds)).alias("_p"))
    forecasts = paths.select("run_id", "level", "unique_id", "_p.kind", "ds", "_p.value")
    return history.unionByName(forecasts)
