"""Keep the monthly hierarchy table up to date by merging deliveries.

A delivery is a UTC calendar day of ``loaded_at``.  Beside the table lie the
leaf-month counts that each delivery has contributed.  A merge compares the
offered counts with those and adds only what is new, so a day that arrives in
parts is completed and a day offered again changes nothing.  Table and counts
are written as a new numbered version; a one-row ledger entry then commits it.
A merge that stops before that entry is simply redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from demandtree.functions.dates import month_start, parse_sale_day
from demandtree.operators.forecast import materialize
from demandtree.operators.hierarchy import FORECAST_DIMS, FORECAST_LEVELS, expand_levels, node_id
from demandtree.operators.prepare import MISSING_MEMBER, SALES_DIMENSIONS
from demandtree.session import new_run_folder
from demandtree.sources import tables

TABLE_COLUMNS = ("level", "unique_id", "ds", "y")
COUNT_KEY = ["delivery", *FORECAST_DIMS, "ds"]


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the last committed version; 0 before the first."""
    try:
        ledger = spark.read.parquet(f"{root}/ledger")
    except AnalysisException:
        return 0
    return int(ledger.agg(F.max("version")).first()[0] or 0)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of the merged hierarchy table."""
    v = current_version(spark, root)
    if v == 0:
        return spark.createDataFrame([], "level string, unique_id string, ds date, y bigint")
    return spark.read.parquet(f"{root}/data/v={v}").select(*TABLE_COLUMNS)


def _delivery() -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))


def _delivery_rows(sales: DataFrame) -> DataFrame:
    """Delivery, leaf and sale month of every sale; the month is null if the sale date can't be read."""
    dims = [F.coalesce(F.col(SALES_DIMENSIONS[d]), F.lit(MISSING_MEMBER)).alias(d) for d in FORECAST_DIMS]
    return sales.select(_delivery().alias("delivery"), *dims, month_start(parse_sale_day("sale_date")).alias("ds"))


def delivery_counts(sales: DataFrame) -> DataFrame:
    """Units per delivery, leaf and sale month."""
    counted = (_delivery_rows(sales).groupBy(*COUNT_KEY)
               .agg(F.count("*").alias("y"), F.bool_or(F.col("ds").isNotNull()).alias("dated")))
    return counted.where("dated").drop("dated")


def _contents(rows: DataFrame, units: Column) -> DataFrame:
    """One row per delivery: its units, and sums of hashes that tell other leaf-month counts apart."""
    mark = F.xxhash64(*FORECAST_DIMS, "ds")
    halves = mark.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(mark, 32)
    return rows.groupBy("delivery").agg(F.array(F.sum(units), *[F.sum(units * half) for half in halves]).alias("contents"))


def _changed_deliveries(sales: DataFrame, merged: DataFrame) -> DataFrame:
    """The deliveries in ``sales`` whose counts differ from those merged so far."""
    offered = _contents(_delivery_rows(sales), F.col("ds").isNotNull().cast("long"))
    known = _contents(merged, F.col("y")).withColumnRenamed("contents", "known")
    return offered.join(known, "delivery", "left").where(~F.col("contents").eqNullSafe(F.col("known"))).select("delivery")


def merge_deliveries(spark: SparkSession, sales: DataFrame, root: str) -> int:
    """Merge what ``sales`` adds to the deliveries merged so far; returns the current version.

    ``sales`` holds every row received so far of the days in it.  Only days
    that changed are counted by leaf and month.
    """
    version = current_version(spark, root)
    if version:
        merged = spark.read.parquet(*[f"{root}/counts/v={v}" for v in range(1, version + 1)])
        changed = materialize(_changed_deliveries(sales, merged))
        if changed.isEmpty():
            return version
        # One row per calendar day, so it stays small however many sales there are.
        days = F.broadcast(changed.withColumnRenamed("delivery", "changed_day"))
        sales = sales.join(days, _delivery().eqNullSafe(F.col("changed_day")), "left_semi")
        merged = merged.join(days, F.col("delivery") == F.col("changed_day"), "left_semi")
    new = delivery_counts(sales)
    if version:
        known = merged.groupBy(*COUNT_KEY).agg(F.sum("y").alias("known"))
        new = new.join(known, COUNT_KEY, "left").withColumn("y", F.col("y") - F.coalesce("known", F.lit(0))).drop("known")
    counts = f"{root}/counts/v={version + 1}"
    new.where("y > 0").write.mode("overwrite").parquet(counts)
    new = spark.read.schema(new.schema).parquet(counts)
    if new.isEmpty():
        return version
    version += 1
    added = expand_levels(new, FORECAST_LEVELS, FORECAST_DIMS).withColumn("unique_id", node_id(FORECAST_LEVELS))
    table = added.select(*TABLE_COLUMNS)
    if version > 1:
        table = (read_table(spark, root).union(table)
                 .groupBy("level", "unique_id", "ds").agg(F.sum("y").cast("bigint").alias("y")))
    table.write.mode("overwrite").parquet(f"{root}/data/v={version}")
    spark.range(1, numPartitions=1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{root}/ledger")
    return version


def incremental_hierarchy_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The five-level monthly hierarchy table, kept by merging deliveries.

    The backlog of deliveries is merged in one commit that records each day;
    then the whole feed is offered again, as after a restart, which adds
    nothing.  The result equals a full rebuild.
    """
    sales = tables.sales(spark, folder)
    root = new_run_folder(spark, "hierarchy_merge")
    merge_deliveries(spark, sales, root)
    merge_deliveries(spark, sales, root)
    return read_table(spark, root)
