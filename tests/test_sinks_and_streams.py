"""Writes, merges and streams: restart and rerun behaviour on small invented tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from demandtree.sources import csv_files, sinks
from demandtree.streaming import hierarchy_merge, sales_stream
from demandtree.operators.hierarchy import hierarchy_panel
from tests.conftest import assert_same_rows

SALES_SCHEMA = ("sale_id bigint, sale_date string, dealer_region string, dealer_name string, company string, "
                "model string, body_style string, color string, price decimal(12,2), loaded_at timestamp")


def sales_rows(n=40):
    """Invented sales rows: mixed date formats, a junk date, null and oddly spelled regions, late loads."""
    rows = []
    for i in range(n):
        day = dt.date(2023, 1 + i % 12, 1 + i % 27)
        text = day.strftime("%d/%m/%Y") if i % 3 else day.isoformat()
        region = None if i % 17 == 0 else ("East", "West", "Eastmoor ")[i % 3]
        loaded = dt.datetime(2023, 1 + i % 12, 1 + i % 27) + dt.timedelta(days=(i % 5) * 40)
        rows.append((i, text if i % 19 else "N/A", region, "dealer", ("Acme", "Bolt")[i % 2], ("A1", "C/K")[i % 2],
                     "SUV", "Red", Decimal("100.00") + i, loaded))
    rows.append(rows[5])  # an exact repeat of a delivered row
    return rows


def scratch():
    return tempfile.mkdtemp(prefix="demandtree-test-")


def test_partition_overwrite_replaces_only_written_runs(spark):
    path = os.path.join(scratch(), "published")
    df = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0)], "run_id bigint, k string, v double")
    sinks.overwrite_partitions(df, path, ["run_id"])
    rerun = spark.createDataFrame([(1, "a", 10.0), (1, "b", 20.0)], "run_id bigint, k string, v double")
    sinks.overwrite_partitions(rerun, path, ["run_id"])
    sinks.overwrite_partitions(rerun, path, ["run_id"])
    got = spark.read.parquet(path).select("run_id", "k", "v").collect()
    assert_same_rows(got, [(1, "a", 10.0), (1, "b", 20.0), (2, "a", 3.0)])


def test_overwrite_keeps_schema_unless_told(spark):
    path = os.path.join(scratch(), "table")
    sinks.overwrite_table(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    with pytest.raises(ValueError):
        sinks.overwrite_table(spark.createDataFrame([(1,)], "a int"), path)
    sinks.overwrite_table(spark.createDataFrame([(2,)], "a int"), path, replace_schema=True)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2,)]


def test_delivery_merge_equals_rebuild_and_is_idempotent(spark):
    sales = spark.createDataFrame(sales_rows(), SALES_SCHEMA)
    root = scratch()
    first = sales.where(F.col("loaded_at") < F.lit("2023-06-01").cast("timestamp"))
    v1 = hierarchy_merge.merge_deliveries(spark, first, root)
    v2 = hierarchy_merge.merge_deliveries(spark, sales, root)
    v3 = hierarchy_merge.merge_deliveries(spark, sales, root)
    assert (v1, v2, v3) == (1, 2, 2)
    rebuilt = hierarchy_panel(sales).select("level", "unique_id", "ds", "y")
    assert_same_rows(hierarchy_merge.read_table(spark, root).collect(), rebuilt.collect())


def test_delivery_in_two_parts_and_a_stop_before_the_commit(spark):
    sales = spark.createDataFrame([r[:9] + (dt.datetime(2023, 5, 1, 3),) for r in sales_rows(11)], SALES_SCHEMA)
    root = scratch()
    hierarchy_merge.merge_deliveries(spark, sales.where("sale_id < 5"), root)
    # What a merge leaves behind when it stops before its ledger entry.
    hierarchy_merge.delivery_counts(sales).write.parquet(f"{root}/counts/v=2")
    assert hierarchy_merge.merge_deliveries(spark, sales, root) == 2
    rebuilt = hierarchy_panel(sales).select("level", "unique_id", "ds", "y")
    assert_same_rows(hierarchy_merge.read_table(spark, root).collect(), rebuilt.collect())


def test_only_changed_deliveries_are_counted_again(spark, monkeypatch):
    counted = []
    def count(sales, counts=hierarchy_merge.delivery_counts):
        counted.append({row.sale_id for row in sales.select("sale_id").collect()})
        return counts(sales)
    monkeypatch.setattr(hierarchy_merge, "delivery_counts", count)
    days = [dt.datetime(2023, 5, 1 + i // 4, 3) for i in range(12)]
    rows = [(*r[:9], day) for r, day in zip(sales_rows(12), days)]
    # As many rows as before, but one of the second day now has another color.
    corrected = [(*r[:7], "Blue", *r[8:]) if r[0] == 5 else r for r in rows]
    root = scratch()
    versions = [hierarchy_merge.merge_deliveries(spark, spark.createDataFrame(r, SALES_SCHEMA), root) for r in (rows, rows, corrected)]
    assert versions == [1, 1, 2]
    assert counted == [set(range(12)), {4, 5, 6, 7}]
    leaves = hierarchy_merge.read_table(spark, root).where("level = 'region/company/model/color'")
    assert leaves.agg(F.sum("y")).first()[0] == 12  # 11 dated sales and the blue one


def test_a_sale_without_load_time_is_never_taken_as_merged(spark):
    sales = spark.createDataFrame([(*r[:9], None if r[0] == 1 else r[9]) for r in sales_rows(6)], SALES_SCHEMA)
    root = scratch()
    assert [hierarchy_merge.merge_deliveries(spark, sales, root) for _ in range(2)] == [1, 2]


def _write_files(spark, rows, folder, start):
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    tmp = os.path.join(folder, f"_batch{start}")
    df.coalesce(1).write.parquet(tmp)
    for i, name in enumerate(sorted(n for n in os.listdir(tmp) if n.endswith(".parquet"))):
        os.replace(os.path.join(tmp, name), os.path.join(folder, f"delivery-{start + i:04d}.parquet"))


def test_streams_resume_without_loss_or_repeats(spark):
    rows = sales_rows()
    schema = spark.createDataFrame([], SALES_SCHEMA).schema
    base = scratch()
    source = os.path.join(base, "incoming")
    os.makedirs(source)
    for k in range(3):
        _write_files(spark, rows[k * 10:(k + 1) * 10], source, k)
    targets = {name: (os.path.join(base, name), os.path.join(base, name + "_ckpt")) for name in ("valid", "units")}
    for starter, key in ((sales_stream.start_validated_sales, "valid"), (sales_stream.start_region_month_units, "units")):
        starter(spark, source, schema, *targets[key], files_per_batch=1).awaitTermination()
    _write_files(spark, rows[30:], source, 3)  # more deliveries arrive after a stop
    for starter, key in ((sales_stream.start_validated_sales, "valid"), (sales_stream.start_region_month_units, "units")):
        starter(spark, source, schema, *targets[key], files_per_batch=2).awaitTermination()
        starter(spark, source, schema, *targets[key], files_per_batch=2).awaitTermination()
    everything = spark.createDataFrame(rows, SALES_SCHEMA)
    validated = sales_stream.read_validated_sales(spark, targets["valid"][0])
    from demandtree.operators.prepare import with_sale_day
    assert_same_rows(validated.collect(), with_sale_day(everything).collect())
    units = sales_stream.read_region_month_units(spark, targets["units"][0])
    from demandtree.operators.prepare import dated_units
    batch = dated_units(everything, ["region"]).groupBy("region", "ds").agg(F.count("*").alias("y"))
    assert_same_rows(units.collect(), batch.collect())


def test_csv_readers_select_by_header(spark):
    folder = scratch()
    path = os.path.join(folder, "sales.csv")
    with open(path, "w") as f:
        # Invented export: extra columns, shuffled order, a quoted comma and an empty price.
        f.write('Extra,Price ($),Color,Model,Body Style,Company,Dealer_Region,Date\n')
        f.write('x,100.50,Red,"A, B",SUV,Acme, East ,3/2/2022\n')
        f.write('y,,Black,C/K,Sedan,Bolt,West,\n')
    df = csv_files.read_sales_csv(spark, path)
    assert df.columns == ["date", "dealer_region", "company", "body_style", "model", "color", "price_"]
    rows = {r.company: tuple(r) for r in df.collect()}
    assert rows["Acme"] == ("3/2/2022", " East ", "Acme", "SUV", "A, B", "Red", Decimal("100.50"))
    assert rows["Bolt"][0] is None and rows["Bolt"][-1] is None
    missing = csv_files.read_saved_forecast(spark, os.path.join(folder, "nothing-here.csv"))
    assert missing.count() == 0 and missing.columns == ["run_id", "level", "unique_id", "ds", "yhat"]


def test_clean_column_names():
    assert csv_files.clean_column_name(" Price ($) ") == "price_"
    assert csv_files.clean_column_name("Body Style") == "body_style"
    assert csv_files.clean_column_name("Dealer-Region") == "dealer_region"


def test_published_runs_keep_their_id_type_and_one_copy(spark):
    from demandtree.plans.saved_forecasts import publish_forecast_run
    from tests.conftest import table_folder
    target = os.path.join(scratch(), "published")
    first = publish_forecast_run(spark, table_folder("sf0.001"), target=target)
    assert dict(first.dtypes)["run_id"] == "bigint"
    n_first = first.count()
    again = publish_forecast_run(spark, table_folder("sf0.001"), target=target)
    source = spark.read.parquet(f"{table_folder('sf0.001')}/node_forecasts.parquet").count()
    assert again.count() == n_first == source


def test_feed_report_is_stored_and_the_table_replaced(spark, tmp_path):
    from demandtree.plans.profiling import validate_sales_feed
    rows = sales_rows()
    spark.createDataFrame(rows, SALES_SCHEMA).write.parquet(f"{tmp_path}/vehicle_sales.parquet")
    target = f"{tmp_path}/validated"
    for _ in range(2):
        validated = validate_sales_feed(spark, str(tmp_path), target)
        assert validated.count() == len(rows)
    report = {(r["measure"], r["item"]): r["value"] for r in spark.read.parquet(f"{target}_report").collect()}
    days = [r.sale_day for r in validated.collect() if r.sale_day]
    assert report["rows", None] == str(len(rows)) and report["columns", None] == "10"
    assert (report["first day", None], report["last day", None]) == (str(min(days)), str(max(days)))
    assert report["nulls", "dealer_region"] == str(sum(r[2] is None for r in rows))
    assert sum(int(n) for (measure, _), n in report.items() if measure == "units") == len(rows)
    assert report["units", "no date"] == str(len(rows) - len(days))


def test_split_sizes_are_stored(spark, tmp_path):
    from demandtree.plans.history import time_split_panel
    from tests.conftest import table_folder
    panel = time_split_panel(spark, table_folder("sf0.001"), f"{tmp_path}/sizes")
    sizes = {r["split"]: r["n_rows"] for r in spark.read.parquet(f"{tmp_path}/sizes").collect()}
    assert sizes == {r["split"]: r["count"] for r in panel.groupBy("split").count().collect()}


def test_texts_survive_a_csv_round_trip(spark, tmp_path):
    texts = [" spaces ", 'a "quote"', "back\\", "comma, semicolon;", "two\nlines", "é", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    sinks.write_csv(frame, f"{tmp_path}/csv")
    assert_same_rows(csv_files.read_csv_table(spark, f"{tmp_path}/csv", "i int, t string").collect(), frame.collect())
