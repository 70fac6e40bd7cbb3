"""Jobs that turn raw deliveries into the tables that other work builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtree.functions.dates import month_start
from demandtree.functions.ids import positional_id
from demandtree.operators.forecast import materialize
from demandtree.operators.hierarchy import FORECAST_DIMS
from demandtree.operators.prepare import (common_spellings, dimension_rows, latest_sales, sort_panel, with_common_spellings,
                                          with_sale_day)
from demandtree.operators.series import fill_gaps, time_split
from demandtree.plans.history import TRAIN_END, VALIDATION_END
from demandtree.session import new_run_folder
from demandtree.sources import sinks, tables

SPELLED = ("region", "company", "model", "body_style", "color")


def clean_sales_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One row per dated sale, as last delivered, with one spelling per region, make, model, body style and color.

    Writes ``clean_sales`` and, for sales without a real date,
    ``quarantined_sales`` under ``target``; together they hold every sale once.
    """
    target = target or new_run_folder(spark, "sales_history")
    sales = tables.sales(spark, folder).withColumnRenamed("dealer_region", "region")
    latest = latest_sales(sales, ["sale_date", *SPELLED, "price"])
    dated = materialize(with_sale_day(latest))
    sinks.overwrite_table(dated.where(F.col("sale_day").isNull()).drop("sale_day"), f"{target}/quarantined_sales")
    clean = with_common_spellings(dated.where(F.col("sale_day").isNotNull()), common_spellings(sales, SPELLED), SPELLED)
    sinks.overwrite_table(clean.select("sale_id", "sale_day", *SPELLED, "price"), f"{target}/clean_sales")
    return spark.read.parquet(f"{target}/clean_sales")


def publish_leaf_panel(spark: SparkSession, sales_table: str, validated_table: str, panel_table: str) -> DataFrame:
    """From one catalog table to two: validated sales, and the monthly leaf panel that models are fitted to.

    The validated table keeps every raw row and adds the sale day.  The panel
    has no gaps, is labelled train, validation or test, and is stored and
    returned in the order of region, make, model, color and month.
    """
    sinks.overwrite_catalog_table(with_sale_day(tables.catalog_table(spark, sales_table)), validated_table)
    dated = tables.catalog_table(spark, validated_table).where(F.col("sale_day").isNotNull())
    leaves = (dimension_rows(dated, FORECAST_DIMS, month_start("sale_day").alias("ds"))
              .groupBy(*FORECAST_DIMS, "ds").agg(F.count(F.lit(1)).alias("y")))
    panel = time_split(fill_gaps(materialize(leaves), FORECAST_DIMS), TRAIN_END, VALIDATION_END)
    named = panel.select(positional_id(list(FORECAST_DIMS)).alias("unique_id"), *FORECAST_DIMS, "ds", "y", "split")
    sinks.overwrite_catalog_table(sort_panel(named, FORECAST_DIMS), panel_table, replace_schema=True)
    return sort_panel(tables.catalog_table(spark, panel_table), FORECAST_DIMS)
