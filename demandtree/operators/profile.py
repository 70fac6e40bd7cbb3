"""First look at a delivery: sizes, date coverage, nulls and bad date texts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtree.functions.dates import month_start, parse_sale_day


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows, n_columns`` for each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """One row: the number of SQL nulls in every column, under the column's own name."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def sale_date_range(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """One row: first and last parsed sale day."""
    day = parse_sale_day(date_col)
    return sales.agg(F.min(day).alias("min_day"), F.max(day).alias("max_day"))


def monthly_transaction_counts(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Rows per sale month; undated rows are counted under a null month."""
    month = month_start(parse_sale_day(date_col))
    return (sales.select(month.alias("month")).groupBy("month")
            .agg(F.count(F.lit(1)).alias("transaction_count")).orderBy(F.asc_nulls_last("month")))


def missing_sale_months(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Calendar months strictly between the first and last sale month with no sales."""
    month = month_start(parse_sale_day(date_col))
    # Distinct months first (undated rows form a null group, dropped after),
    # so the parser runs once per row; the span comes from the small result.
    present = (sales.select(month.alias("month")).groupBy("month")
               .agg(F.bool_or(F.col("month").isNotNull()).alias("_dated")).where("_dated").select("month"))
    span = present.agg(F.min("month").alias("f"), F.max("month").alias("l"))
    grid = (span.where(F.col("f").isNotNull())
            .select(F.explode(F.sequence("f", "l", F.expr("INTERVAL 1 MONTH"))).alias("month"), "f", "l")
            .where((F.col("month") > F.col("f")) & (F.col("month") < F.col("l"))).select("month"))
    return grid.join(present, "month", "left_anti").orderBy("month")


def unparseable_sale_dates(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Distinct stored sale date texts that give no date, with their row counts."""
    return (sales.select(date_col).where(parse_sale_day(date_col).isNull())
            .groupBy(date_col).agg(F.count(F.lit(1)).alias("n_rows")))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A quick look at ``n`` rows, in no particular order."""
    return df.limit(n)


def feed_metrics(columns: Sequence[str], day: str = "sale_day") -> list[Column]:
    """Rows, first and last ``day``, and nulls per column, to observe while a feed is written."""
    nulls = [F.count_if(F.col(c).isNull()).alias(f"nulls {c}") for c in columns]
    return [F.count(F.lit(1)).alias("rows"), F.min(day).alias("first day"), F.max(day).alias("last day"), *nulls]


def feed_report(spark: SparkSession, metrics: Mapping[str, object], n_columns: int) -> DataFrame:
    """Observed :func:`feed_metrics` as rows of ``measure, item, value``."""
    rows = [("columns", None, str(n_columns))]
    for name, value in metrics.items():
        measure, _, item = name.partition(" ") if name.startswith("nulls ") else (name, "", None)
        rows.append((measure, item, None if value is None else str(value)))
    return spark.createDataFrame(rows, "measure string, item string, value string")


def monthly_units(dated: DataFrame, day: str = "sale_day") -> DataFrame:
    """``month, n``: rows per month of ``day``, undated rows under a null month."""
    return dated.groupBy(month_start(day).alias("month")).agg(F.count(F.lit(1)).alias("n"))
