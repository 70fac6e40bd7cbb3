"""Structured Streaming jobs over arriving sales files.

Both jobs read a folder of parquet delivery files as a file stream, keep
their progress in a checkpoint, and write sinks that tolerate a replayed
micro-batch, so a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from demandtree.functions.dates import month_start, parse_sale_day
from demandtree.operators.prepare import MISSING_MEMBER, with_sale_day


def _source(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_validated_sales(spark: SparkSession, source_dir: str, schema: StructType, target: str,
                          checkpoint: str, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append every arriving sales row, with its parsed ``sale_day``, to the validated table.

    The parquet file sink records committed batches in its own log and the
    checkpoint records source progress, so each batch lands exactly once.
    """
    rows = with_sale_day(_source(spark, source_dir, schema, files_per_batch))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_validated_sales(spark: SparkSession, target: str) -> DataFrame:
    """The validated sales table written by :func:`start_validated_sales`."""
    return spark.read.parquet(target)


def start_region_month_units(spark: SparkSession, source_dir: str, schema: StructType, target: str,
                             checkpoint: str, files_per_batch: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Running units per dealer region and sale month as rows arrive.

    Counts are kept as streaming state (one entry per region and month, so
    the state stays small) without a watermark: a row arriving long after its
    sale still updates its month.  Each micro-batch's updated counts are
    written to their own ``epoch`` partition, replaced if the batch is
    replayed, so the sink is idempotent.
    """
    rows = _source(spark, source_dir, schema, files_per_batch)
    ds = month_start(parse_sale_day("sale_date"))
    counts = (rows.select(F.coalesce(F.col("dealer_region"), F.lit(MISSING_MEMBER)).alias("region"), ds.alias("ds"))
              .where(F.col("ds").isNotNull()).groupBy("region", "ds").agg(F.count(F.lit(1)).alias("y")))

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(target))

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_epoch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_region_month_units(spark: SparkSession, target: str) -> DataFrame:
    """Latest running count per region and month from the epoch-partitioned sink."""
    updates = spark.read.parquet(target)
    latest = updates.groupBy("region", "ds").agg(F.max_by("y", "epoch").alias("y"))
    return latest.select("region", "ds", F.col("y").cast("bigint").alias("y"))
