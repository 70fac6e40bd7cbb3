"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandtree.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Cuts the lineage, so a lost executor costs only the reading tasks, and
    gives the planner the true size, so that it broadcasts only what is under
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    folder = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
