"""Jobs whose exact rows are open: checked by their stated properties."""

from __future__ import annotations

from collections import Counter

from demandtree.plans import profiling, saved_forecasts
from tests.conftest import table_folder


def test_sample_is_distinct_repeatable_and_sized(spark):
    folder = table_folder("sf0.001")
    rows = [tuple(r) for r in saved_forecasts.sample_forecast_series(spark, folder).collect()]
    nodes = {(r.level, r.unique_id) for r in
             spark.read.parquet(f"{folder}/node_forecasts.parquet").select("level", "unique_id").collect()}
    assert len(rows) == min(30, len(nodes)) == len(set(rows))
    assert set(rows) <= nodes
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = [tuple(r) for r in saved_forecasts.sample_forecast_series(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(again) == sorted(rows)
    other_seed = [tuple(r) for r in saved_forecasts.sample_forecast_series(spark, folder, seed=7).collect()]
    assert sorted(other_seed) != sorted(rows)


def test_preview_rows_come_from_the_table(spark):
    folder = table_folder("odd")
    sales = spark.read.parquet(f"{folder}/vehicle_sales.parquet")
    got = profiling.preview_rows(spark, folder).collect()
    assert len(got) == min(10, sales.count())
    available = Counter(tuple(r) for r in sales.collect())
    for row, k in Counter(tuple(r) for r in got).items():
        assert available[row] >= k


def test_timeline_scenario_path_only_when_asked(spark):
    from pyspark.sql import functions as F
    from demandtree.plans import dashboard
    folder = table_folder("sf0.001")
    plain = dashboard.forecast_timeline(spark, folder)
    assert {r.kind for r in plain.select("kind").distinct().collect()} == {"history", "base", "reconciled"}
    with_growth = dashboard.forecast_timeline(spark, folder, growth_pct=10)
    got = (with_growth.where(F.col("kind").isin("reconciled", "scenario"))
           .groupBy("kind").agg(F.sum("value").alias("t")).collect())
    totals = {r.kind: r.t for r in got}
    assert abs(totals["scenario"] - 1.1 * totals["reconciled"]) < 1e-6 * max(1.0, abs(totals["reconciled"]))
