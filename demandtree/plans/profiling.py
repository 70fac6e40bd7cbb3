"""Jobs that profile and validate a raw sales delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from demandtree.operators import profile as P
from demandtree.operators.prepare import with_sale_day
from demandtree.session import published_table
from demandtree.sources import sinks, tables


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of every input table."""
    return P.table_profile({name: tables.read_table(spark, folder, name) for name in tables.INPUT_TABLES})


def sale_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last parsed sale day."""
    return P.sale_date_range(tables.sales(spark, folder))


def monthly_transaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows per sale month, undated rows under a null month."""
    return P.monthly_transaction_counts(tables.sales(spark, folder))


def missing_sale_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months inside the sales history with no sales at all."""
    return P.missing_sale_months(tables.sales(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the raw sales, as one row."""
    return P.null_counts(tables.sales(spark, folder))


def unparseable_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sale date texts that give no date, with their row counts."""
    return P.unparseable_sale_dates(tables.sales(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten raw sales rows for a quick look."""
    return P.preview(tables.sales(spark, folder), 10)


def validate_sales_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add the parsed sale day to the raw sales, overwrite the validated sales table, and report on the feed.

    Every row is kept as delivered.  The report, stored at ``<target>_report``
    as ``measure, item, value``, holds the numbers of rows and columns, the
    first and last sale day, units per month and nulls per column.
    """
    sales = tables.sales(spark, folder)
    target = target or published_table(spark, "validated_sales")
    metrics = Observation()
    # Observed while the table is written, so the sales are read once.
    sinks.overwrite_table(with_sale_day(sales).observe(metrics, *P.feed_metrics(sales.columns)), target)
    written = spark.read.parquet(target)
    units = P.monthly_units(written).selectExpr("'units'", "coalesce(string(month), 'no date')", "string(n)")
    sinks.overwrite_table(P.feed_report(spark, metrics.get, len(sales.columns)).union(units).coalesce(1), f"{target}_report")
    return written
