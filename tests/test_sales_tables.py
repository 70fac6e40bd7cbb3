"""Clean sales, named catalog tables and rankings, on small invented deliveries."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandtree.operators.quantiles import ranked_rows
from demandtree.plans import history, sales_tables
from demandtree.sources import sinks
from tests.conftest import assert_same_rows, table_folder
from tests.test_sinks_and_streams import SALES_SCHEMA, sales_rows


def test_clean_and_quarantined_sales_add_up(spark, tmp_path):
    folder = table_folder("odd")
    clean = sales_tables.clean_sales_history(spark, folder, str(tmp_path)).select("sale_id").collect()
    refused = spark.read.parquet(f"{tmp_path}/quarantined_sales").select("sale_id").collect()
    sales = spark.read.parquet(f"{folder}/vehicle_sales.parquet").select("sale_id").distinct().collect()
    assert refused and sorted(clean + refused) == sorted(sales)


def test_latest_delivery_and_common_spelling(spark, tmp_path):
    def row(sale_id, date, region, day):
        return (sale_id, date, region, "d", "Acme", "A1", None, "Red", None, dt.datetime(2024, 1, day))
    rows = [row(1, "2024-01-01", "East", 1), row(1, "2024-01-02", " EAST ", 2), row(2, "1/2/2024", "East", 1),
            row(3, "31/02/2024", "EAST", 1), row(4, None, "east", 1), row(5, "2024-01-05", "", 1), row(6, "2024-01-06", None, 1)]
    spark.createDataFrame(rows, SALES_SCHEMA).write.parquet(f"{tmp_path}/vehicle_sales.parquet")
    got = sales_tables.clean_sales_history(spark, str(tmp_path)).select("sale_id", "sale_day", "region").collect()
    # Both spellings stand on two rows, so the smaller one wins.
    assert_same_rows(got, [(1, dt.date(2024, 1, 2), "EAST"), (2, dt.date(2024, 2, 1), "EAST"), (5, dt.date(2024, 1, 5), ""),
                           (6, dt.date(2024, 1, 6), None)])


@pytest.fixture
def schema(spark, tmp_path):
    name = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/catalog'")
    return name


def test_leaf_panel_through_named_tables(spark, schema):
    spark.createDataFrame(sales_rows(), SALES_SCHEMA).write.saveAsTable(f"{schema}.raw")
    names = [f"{schema}.{t}" for t in ("raw", "validated", "panel")]
    first = sales_tables.publish_leaf_panel(spark, *names).collect()
    assert [tuple(r[1:6]) for r in first] == sorted(tuple(r[1:6]) for r in first)
    assert spark.table(names[1]).count() == spark.table(names[0]).count()
    assert sum(r.y for r in first) == spark.table(names[1]).where("sale_day IS NOT NULL").count()
    assert {r.split for r in first} == {"train"} and min(r.y for r in first) == 0
    # A second run leaves the same tables.
    validated = spark.table(names[1]).collect()
    assert sales_tables.publish_leaf_panel(spark, *names).collect() == first
    assert_same_rows(spark.table(names[1]).collect(), validated)


def test_catalog_table_keeps_its_schema_unless_told(spark, schema):
    name = f"{schema}.t"
    sinks.overwrite_catalog_table(spark.createDataFrame([(1, "x")], "a int, b string"), name)
    with pytest.raises(ValueError):
        sinks.overwrite_catalog_table(spark.createDataFrame([(1,)], "a int"), name)
    sinks.overwrite_catalog_table(spark.createDataFrame([(2,)], "a int"), name, replace_schema=True)
    assert [tuple(r) for r in spark.table(name).collect()] == [(2,)]


def test_ranks_equal_a_window_over_each_group(spark):
    rows = spark.range(500).select((F.col("id") % 7 % 2).alias("g"), (F.col("id") * 37 % 11).alias("v"), "id")
    window = Window.partitionBy("g").orderBy("v", "id")
    assert_same_rows(ranked_rows(rows, ["g"], ["v", "id"], 5).select("id", "rank").collect(),
                     rows.select("id", F.row_number().over(window)).collect())


def test_what_a_run_knew_is_less_than_now(spark):
    rows = history.history_known_at_run(spark, table_folder("sf0.001")).collect()
    assert all(0 <= r.y_known <= r.y_now for r in rows)
    assert any(r.y_known < r.y_now for r in rows)
