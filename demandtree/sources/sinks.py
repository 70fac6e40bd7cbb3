"""Writers for the tables a job publishes.

Tables are parquet folders.  An overwrite either keeps the table's schema
(and refuses a different one) or replaces it; a run-partitioned table is
overwritten only in the partitions being written, so a restarted write of a
run leaves exactly one copy of it and other runs untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def _check_schema(df: DataFrame, current: StructType, table: str) -> None:
    if [(f.name, f.dataType) for f in current] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"schema of {table} differs; pass replace_schema=True to replace it")


def overwrite_table(df: DataFrame, path: str, replace_schema: bool = False) -> None:
    """Replace the rows of the parquet table at ``path``.

    Without ``replace_schema`` the new rows must have the table's current
    schema (names and types), as a guard against silently changing a table
    other jobs read.
    """
    if not replace_schema:
        try:
            _check_schema(df, df.sparkSession.read.parquet(path).schema, path)
        except AnalysisException:
            pass  # no table yet
    df.write.mode("overwrite").parquet(path)


def overwrite_catalog_table(df: DataFrame, name: str, replace_schema: bool = False) -> None:
    """:func:`overwrite_table` for a table of the session catalog, created if it is missing."""
    if not replace_schema and df.sparkSession.catalog.tableExists(name):
        _check_schema(df, df.sparkSession.table(name).schema, name)
    df.write.mode("overwrite").saveAsTable(name)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder, replacing any previous output at ``path``."""
    # Values keep their outer spaces: they are part of the stored text.  Quotes are doubled, so backslashes stay too.
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
