"""Jobs over sales history: hierarchy panels, their structure and series statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtree.functions.dates import month_start, parse_sale_day
from demandtree.functions.ids import label_value, positional_id
from demandtree.operators import hierarchy as H
from demandtree.operators.analytics import monthly_units
from demandtree.operators.forecast import materialize
from demandtree.operators.prepare import dimension_rows, leaf_panel
from demandtree.operators.series import fill_gaps, last_period, split_sizes, time_split
from demandtree.sources import sinks, tables
from demandtree.session import published_table
from demandtree.streaming import hierarchy_merge

# Backtest cutoffs: training data ends before the first, validation before the second.
TRAIN_END = "2025-01-01"
VALIDATION_END = "2026-01-01"


def aggregate_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units of every node of the region, make, model, color hierarchy."""
    return H.hierarchy_panel(tables.sales(spark, folder))


def summing_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Which leaf series add up into each node of the forecast hierarchy."""
    return H.summing_edges(tables.sales(spark, folder))


def level_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Which series belong to which level of the forecast hierarchy."""
    return H.level_tags(tables.sales(spark, folder))


def daily_leaf_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Units per leaf series and day, the finest panel."""
    leaves = leaf_panel(tables.sales(spark, folder), H.FORECAST_DIMS, grain="day")
    return leaves.select(positional_id(list(H.FORECAST_DIMS)).alias("unique_id"), *H.FORECAST_DIMS, "ds", "y")


def fill_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every forecast-hierarchy series zero-filled from its first month to the last month of the data."""
    leaves = materialize(leaf_panel(tables.sales(spark, folder), H.FORECAST_DIMS))
    return fill_gaps(H.node_panel(leaves).select("level", "unique_id", "ds", "y"), end=last_period(leaves))


def time_split_panel(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Leaf-months labelled train, validation or test by the backtest cutoffs.

    The row count of each split is stored as the table ``report``.
    """
    leaves = leaf_panel(tables.sales(spark, folder), H.FORECAST_DIMS)
    panel = leaves.select(positional_id(list(H.FORECAST_DIMS)).alias("unique_id"), "ds", "y")
    labelled = materialize(time_split(panel, TRAIN_END, VALIDATION_END))
    sinks.overwrite_table(split_sizes(labelled).coalesce(1), report or published_table(spark, "split_sizes"))
    return labelled


def monthly_hierarchy_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units of every series of the nine-level labelled hierarchy, none dropped."""
    panel = H.hierarchy_panel(tables.sales(spark, folder), H.PANEL_LEVELS, H.PANEL_DIMS, labelled=True)
    return panel.select("level", "unique_id", "ds", "y")


def _labelled_panel(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_hierarchy_panel(spark, folder)


def build_monthly_hierarchy(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Nine-level panel without sparse series, written over the hierarchy table (schema replaced)."""
    kept = H.drop_sparse_series(_labelled_panel(spark, folder), 12)
    target = target or published_table(spark, "monthly_hierarchy")
    sinks.overwrite_table(kept, target, replace_schema=True)
    return spark.read.parquet(target)


def distinct_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every series of the nine-level hierarchy."""
    leaves = H.distinct_leaves(tables.sales(spark, folder), H.PANEL_DIMS)
    return H.ancestors(leaves, H.PANEL_LEVELS, H.PANEL_DIMS, labelled=True).distinct()


def series_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Months with sales per nine-level series, shortest first."""
    return (H.periods_per_series(_labelled_panel(spark, folder))
            .orderBy("n_periods", "level", "unique_id"))


def series_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of nine-level series, and how many have sales in at least 12 months."""
    lengths = H.periods_per_series(_labelled_panel(spark, folder))
    return lengths.agg(F.count(F.lit(1)).alias("n_series"),
                       F.count_if(F.col("n_periods") >= 12).cast("bigint").alias("n_kept"))


def filter_series_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Nine-level series whose labelled id has the Company label after another label."""
    return _labelled_panel(spark, folder).where(F.col("unique_id").contains("/Company/"))


def complete_leaf_series(spark: SparkSession, folder: str) -> DataFrame:
    """Nine-level series whose labelled id names all five dimensions."""
    panel = _labelled_panel(spark, folder)
    labels = list(H.DIMENSION_LABELS.values())
    return panel.where(H.has_all_labels("unique_id", labels)).select("unique_id", "ds", "y")


def extract_level_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each dimension's value read back out of the nine-level labelled ids."""
    ids = distinct_series(spark, folder).select("unique_id").distinct()
    return ids.select("unique_id", *[label_value("unique_id", lb).alias(d)
                                     for d, lb in H.DIMENSION_LABELS.items()])


def node_history(spark: SparkSession, folder: str, region: str = "Northvale", company: str = "Aurelo") -> DataFrame:
    """Monthly units of one region and make, in date order."""
    sales = tables.sales(spark, folder).where((F.col("dealer_region") == region) & (F.col("company") == company))
    return monthly_units(sales).orderBy("ds")


def history_known_at_run(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly leaf history as it had arrived when each saved run was made, beside what is known now.

    Covers the months before a run's first forecast month, so that a forecast
    can be repeated or audited without later knowledge.
    """
    run = F.struct("created_at", "run_id", "first_ds")
    runs = tables.forecast_runs(spark, folder).agg(F.array_sort(F.collect_list(run))).scalar()
    ds = month_start(parse_sale_day("sale_date"))
    # Sales are counted by the number of runs made before they arrived: those runs did not know them.
    sales = dimension_rows(tables.sales(spark, folder), H.FORECAST_DIMS, ds.alias("ds"), "loaded_at").withColumn("runs", runs)
    unaware = F.size(F.filter("runs", lambda r: r["created_at"] < F.col("loaded_at")))
    counted = sales.groupBy(*H.FORECAST_DIMS, "ds", unaware.alias("unaware")).agg(F.count(F.lit(1)).alias("y"))
    months = (counted.where(F.col("ds").isNotNull()).groupBy(*H.FORECAST_DIMS, "ds")
              .agg(F.sum("y").alias("y_now"), F.collect_list(F.struct("unaware", "y")).alias("arrivals")))
    known = F.aggregate(F.filter("arrivals", lambda a: a["unaware"] <= F.col("place")), F.lit(0).cast("bigint"), lambda n, a: n + a["y"])
    return (months.withColumn("runs", runs).select("*", F.posexplode("runs").alias("place", "run"))
            .where(F.col("ds") < F.col("run.first_ds"))
            .select("run.run_id", positional_id(list(H.FORECAST_DIMS)).alias("unique_id"), "ds", known.alias("y_known"), "y_now"))


def approx_series_count(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct series per forecast level, for sizing a forecast job.

    One pass of theta sketches (partial aggregation, so hot keys cost nothing
    extra) counts every level: exactly while a sketch can hold all keys, and
    within about one percent beyond.
    """
    # Leaf-month counts are far fewer rows than sales and carry the same keys.
    rows = leaf_panel(tables.sales(spark, folder), H.FORECAST_DIMS)
    counts = rows.agg(F.array(*[
        F.struct(F.lit(lv.name).alias("level"),
                 F.theta_sketch_estimate(F.theta_sketch_agg(F.to_json(F.array(*lv.dims)), SKETCH_LOG2_KEYS)).alias("n_series"))
        for lv in H.FORECAST_LEVELS]).alias("counts"))
    return counts.select(F.inline("counts"))


# Base-2 logarithm of the keys that a distinct-count sketch holds.
SKETCH_LOG2_KEYS = 15


def incremental_hierarchy_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Five-level monthly hierarchy table maintained by merging deliveries of sales."""
    return hierarchy_merge.incremental_hierarchy_upsert(spark, folder)
