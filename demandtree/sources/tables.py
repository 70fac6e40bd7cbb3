"""Input tables, read by name from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_TABLE = "vehicle_sales"
RUNS_TABLE = "forecast_runs"
FORECASTS_TABLE = "node_forecasts"
INTERVALS_TABLE = "forecast_intervals"
SCENARIOS_TABLE = "scenarios"

INPUT_TABLES = (SALES_TABLE, RUNS_TABLE, FORECASTS_TABLE, SCENARIOS_TABLE)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES_TABLE)


def forecast_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUNS_TABLE)


def node_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FORECASTS_TABLE)


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INTERVALS_TABLE)


def scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCENARIOS_TABLE)


def catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog."""
    return spark.table(name)
