"""Jobs over saved forecast runs: reconciliation, checks, reports and scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandtree.functions.ids import positional_id, split_positional
from demandtree.functions.noise import keyed_standard_normal, simulate
from demandtree.operators import hierarchy as H
from demandtree.operators.evaluate import pooled_errors
from demandtree.operators.prepare import leaf_panel
from demandtree.operators.reconcile import LEAF_LEVEL, leaf_sums_by_node, leaf_sums_on, matching_sums
from demandtree.operators.scenario import DEFAULT_SEED, apply_scenario as scenario_values, for_each_preset, under_presets
from demandtree.sources import sinks, tables
from demandtree.session import published_table

FORECAST_KEY = ["run_id", "level", "unique_id", "ds"]


def _reconciled(spark: SparkSession, folder: str, out: str = "reconciled") -> DataFrame:
    return leaf_sums_by_node(tables.node_forecasts(spark, folder), out=out)


def reconcile_bottom_up(spark: SparkSession, folder: str) -> DataFrame:
    """Saved forecasts made coherent bottom-up; the base column is kept."""
    return _reconciled(spark, folder, "yhat_reconciled").select(*FORECAST_KEY, "yhat", "yhat_reconciled")


def forecast_coherence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and level, how far base forecasts are from the sum of their leaves."""
    rec = _reconciled(spark, folder, "leaf_sum")
    gaps = (rec.where((F.col("level") != LEAF_LEVEL) & F.col("yhat").isNotNull() & F.col("leaf_sum").isNotNull())
            .select("run_id", "level", F.abs(F.col("yhat") - F.col("leaf_sum")).alias("gap")))
    return gaps.groupBy("run_id", "level").agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.avg("gap").alias("mean_abs_gap"),
                                                F.max("gap").alias("max_abs_gap"))


def region_level_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Region rows of each saved forecast with their bottom-up reconciled values."""
    rows = leaf_sums_on(tables.node_forecasts(spark, folder), "region", ["region"], out="yhat_reconciled")
    return rows.select("run_id", "unique_id", "ds", "yhat", "yhat_reconciled")


def region_forecast_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total reconciled forecast over all regions per run and month."""
    rows = leaf_sums_on(tables.node_forecasts(spark, folder), "region", ["region"])
    return (rows.groupBy("run_id", "ds").agg(F.coalesce(F.sum("reconciled"), F.lit(0.0)).alias("total"))
            .orderBy("run_id", "ds"))


def node_forecast_series(spark: SparkSession, folder: str, level: str = "region/company",
                         unique_id: str = "Northvale/Aurelo", region: str = "Northvale",
                         company: str = "Aurelo") -> DataFrame:
    """One node's saved forecast path per run, with its bottom-up value, in month order."""
    fc = tables.node_forecasts(spark, folder)
    rows = fc.where((F.col("level") == level) & (F.col("unique_id") == unique_id)).select("run_id", "ds", "yhat")
    sums = (fc.where((F.col("level") == LEAF_LEVEL) & (F.col("region") == region) & (F.col("company") == company))
            .groupBy("run_id", "ds").agg(F.sum("yhat").alias("yhat_reconciled")))
    return rows.join(sums, ["run_id", "ds"], "left").orderBy("run_id", "ds")


def split_node_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension values of each forecast node recovered from its positional id."""
    nodes = tables.node_forecasts(spark, folder).select("level", "unique_id").distinct()
    level_dims = {lv.name: lv.dims for lv in H.FORECAST_LEVELS}
    return nodes.select("level", "unique_id", *split_positional("unique_id", "level", level_dims, H.FORECAST_DIMS))


def sample_forecast_series(spark: SparkSession, folder: str, n: int = 30, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` distinct forecast series drawn at random, repeatably.

    Each series gets a hash of (seed, level, id) as its random key, so the
    draw does not depend on partitioning; the ``n`` smallest keys win.
    """
    nodes = tables.node_forecasts(spark, folder).select("level", "unique_id").distinct()
    key = F.xxhash64(F.lit(seed), "level", "unique_id")
    return nodes.orderBy(key, "level", "unique_id").limit(n)


def forecast_detail_report(spark: SparkSession, folder: str, growth_pct: int = 10) -> DataFrame:
    """Printable forecast table: month names with base, reconciled and scenario values."""
    rec = _reconciled(spark, folder)
    scenario = F.col("reconciled") * (1.0 + growth_pct / 100.0)

    def fmt(c):
        # Thousands separators and one decimal; a negative value keeps its
        # sign even when it rounds to zero (as -0.0).
        text = F.format_number(c, 1)
        return F.when(c.isNotNull(), F.when((c < 0) & ~text.startswith("-"), F.concat(F.lit("-"), text))
                      .otherwise(text))

    return rec.select("run_id", "level", "unique_id", F.date_format("ds", "MMMM yyyy").alias("timeline"),
                      fmt(F.col("yhat")).alias("base"), fmt(F.col("reconciled")).alias("reconciled"),
                      fmt(scenario).alias("simulated"))


def apply_scenario(spark: SparkSession, folder: str, growth_pct: int = 15, noise_pct: int = 3) -> DataFrame:
    """Every reconciled forecast row under 15 % growth with 3 % keyed noise."""
    rec = _reconciled(spark, folder)
    return scenario_values(rec, growth_pct, noise_pct).select(
        "run_id", "level", "unique_id", "ds", "reconciled", "simulated")


def scenario_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every reconciled forecast row under every named scenario preset."""
    rec = _reconciled(spark, folder)
    return under_presets(rec, tables.scenarios(spark, folder)).select(
        "scenario_name", "run_id", "level", "unique_id", "ds", "reconciled", "simulated")


def _region_rows(spark: SparkSession, folder: str) -> DataFrame:
    return leaf_sums_on(tables.node_forecasts(spark, folder), "region", ["region"])


def scenario_region_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and preset: region-month forecasts perturbed first, then summed, in whole units."""
    fc = tables.node_forecasts(spark, folder)
    presets = tables.scenarios(spark, folder)
    sims = under_presets(_region_rows(spark, folder), presets)
    totals = sims.groupBy("run_id", "scenario_name").agg(F.sum("simulated").alias("_t"))
    grid = for_each_preset(fc.select("run_id").distinct(), presets).select("run_id", "scenario_name")
    return (grid.join(totals, ["run_id", "scenario_name"], "left")
            .select("run_id", "scenario_name", F.bround(F.coalesce(F.col("_t"), F.lit(0.0)), 0).alias("total")))


def scenario_by_month(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per run, preset and month: all-region total, and that total perturbed after summing."""
    rows = _region_rows(spark, folder)
    totals = (rows.groupBy("run_id", "ds").agg(F.coalesce(F.sum("reconciled"), F.lit(0.0)).alias("total"))
              .withColumn("_key", F.lit("total")))
    sims = under_presets(totals, tables.scenarios(spark, folder), seed, value="total", key="_key")
    return sims.select("run_id", "scenario_name", "ds", "total", "simulated")


def node_scenario_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per forecast node, run and preset: reconciled total, scenario total and their difference."""
    rec = _reconciled(spark, folder)
    sims = under_presets(rec, tables.scenarios(spark, folder))
    out = sims.groupBy("run_id", "level", "unique_id", "scenario_name").agg(
        F.coalesce(F.sum("reconciled"), F.lit(0.0)).alias("forecast_total"),
        F.coalesce(F.sum("simulated"), F.lit(0.0)).alias("scenario_total"))
    return out.withColumn("delta", F.col("scenario_total") - F.col("forecast_total"))


def _leaf_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return leaf_panel(tables.sales(spark, folder), H.FORECAST_DIMS)


def align_forecast_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Saved leaf forecasts paired with the units actually sold in that leaf and month."""
    leaves = tables.node_forecasts(spark, folder).where(F.col("level") == LEAF_LEVEL)
    return (leaves.join(_leaf_actuals(spark, folder), [*H.FORECAST_DIMS, "ds"])
            .select("run_id", "unique_id", "ds", "yhat", "y"))


def holdout_run_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled MAE and RMSE of each saved run's leaf forecasts against actual units."""
    pairs = (tables.node_forecasts(spark, folder)
             .where((F.col("level") == LEAF_LEVEL) & F.col("yhat").isNotNull())
             .join(_leaf_actuals(spark, folder), [*H.FORECAST_DIMS, "ds"]))
    scores = pooled_errors(pairs, ["run_id"])
    return (tables.forecast_runs(spark, folder).select("run_id", "run_name")
            .join(scores, "run_id", "left")
            .select("run_id", "run_name", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"), "mae", "rmse"))


def forecast_interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of actual leaf-months inside each saved run's forecast intervals, by nominal confidence."""
    actual = _leaf_actuals(spark, folder).select(positional_id(list(H.FORECAST_DIMS)).alias("unique_id"), "ds", "y",
                                                 F.lit(LEAF_LEVEL).alias("level"))
    pairs = tables.forecast_intervals(spark, folder).join(actual, ["level", "unique_id", "ds"], "left")
    paired = F.col("y").isNotNull() & F.col("yhat_lo").isNotNull() & F.col("yhat_hi").isNotNull()
    inside = paired & F.col("y").between(F.col("yhat_lo"), F.col("yhat_hi"))
    return (pairs.groupBy("run_id", "confidence_pct")
            .agg(F.count_if(paired).alias("n_rows"), F.count_if(inside).alias("n_inside"))
            .withColumn("coverage", F.try_divide("n_inside", "n_rows")))


def publish_forecast_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each saved run's base and reconciled forecast with its parameters, in a run-partitioned table.

    Only the partitions of the runs being written are replaced, so writing a
    run again (as after a stop) leaves one copy of it and other runs as they
    were.
    """
    rec = _reconciled(spark, folder, "yhat_reconciled")
    runs = tables.forecast_runs(spark, folder).select("run_id", "run_name", "horizon", "forecaster", "reconciler")
    out = rec.join(runs, "run_id").select("run_id", "run_name", "horizon", "forecaster", "reconciler",
                                          "level", "unique_id", "ds", "yhat", "yhat_reconciled")
    target = target or published_table(spark, "published_forecasts")
    # Rebalanced by run, so that a run is stored in few files; a large one is still split.
    sinks.overwrite_partitions(out.hint("rebalance", "run_id"), target, ["run_id"])
    written = tables.node_forecasts(spark, folder).join(runs, "run_id", "left_semi").select("run_id").distinct()
    return read_published(spark, target).join(written, "run_id", "left_semi")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The run-partitioned forecast table, columns in their published order.

    ``run_id`` is a partition folder name, so its type is restored on read.
    """
    return spark.read.parquet(path).select(F.col("run_id").cast("bigint").alias("run_id"), "run_name", "horizon", "forecaster", "reconciler",
                                           "level", "unique_id", "ds", "yhat", "yhat_reconciled")


def reconciled_holdout_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled MAE and RMSE of each saved run's bottom-up reconciled forecasts, per level.

    A forecast row is paired with the units actually sold in its month by
    the sales whose dimensions (null read as ``ALL``) equal each of the row's
    non-null dimensions; rows without units or without a reconciled value
    are not scored.  This shows whether reconciliation helps at the levels
    people plan on, not only at the leaves.
    """
    rec = _reconciled(spark, folder).where(F.col("reconciled").isNotNull())
    leaves = _leaf_actuals(spark, folder).select(*H.FORECAST_DIMS, "ds", "y")
    pairs = matching_sums(rec.select("run_id", "level", *H.FORECAST_DIMS, "ds", "reconciled"), leaves,
                          H.FORECAST_DIMS, on=["ds"], value="y", out="y", how="inner")
    return pooled_errors(pairs, ["run_id", "level"], yhat="reconciled")
