"""Property tests on generated inputs (all values are invented by the generators)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandtree.functions.ids import positional_id, split_positional
from demandtree.operators import hierarchy as H
from demandtree.operators.reconcile import leaf_sums_by_node

SETTINGS = dict(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.sampled_from(list("ab/%2F5 é")), min_size=1, max_size=6)


@settings(**SETTINGS)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=20))
def test_positional_ids_round_trip(spark, parts):
    df = spark.createDataFrame(parts, "region string, company string, model string, color string")
    level_dims = {lv.name: lv.dims for lv in H.FORECAST_LEVELS}
    ids = df.select(F.lit("region/company/model/color").alias("level"),
                    positional_id(list(H.FORECAST_DIMS)).alias("unique_id"))
    back = ids.select(*split_positional("unique_id", "level", level_dims, H.FORECAST_DIMS)).collect()
    assert sorted(tuple(r) for r in back) == sorted(parts)


DIM = st.one_of(st.none(), st.sampled_from(["East", "West", " east", "A/B", "50%"]))
DAY = st.dates(min_value=dt.date(2022, 1, 1), max_value=dt.date(2023, 12, 31))
FORMAT = st.sampled_from(["%Y-%m-%d", "%d/%m/%Y", "%d-%m-%Y", "junk"])


@settings(**SETTINGS)
@given(st.lists(st.tuples(DIM, DIM, DIM, DIM, DAY, FORMAT), min_size=1, max_size=40))
def test_every_level_sums_to_dated_sales(spark, rows):
    sales = spark.createDataFrame(
        [(i, "junk" if f == "junk" else d.strftime(f), r, "x", c, m, "SUV", k, Decimal("1.00"),
          dt.datetime(2024, 1, 1)) for i, (r, c, m, k, d, f) in enumerate(rows)],
        "sale_id bigint, sale_date string, dealer_region string, dealer_name string, company string, "
        "model string, body_style string, color string, price decimal(12,2), loaded_at timestamp")
    dated = sum(1 for *_, f in rows if f != "junk")
    panel = H.hierarchy_panel(sales)
    totals = {r.level: r.t for r in panel.groupBy("level").agg(F.sum("y").alias("t")).collect()}
    if dated == 0:
        assert totals == {}
    else:
        assert set(totals) == {lv.name for lv in H.FORECAST_LEVELS}
        assert set(totals.values()) == {dated}


@settings(**SETTINGS)
@given(st.lists(st.floats(min_value=-50, max_value=500, allow_nan=False), min_size=4, max_size=4))
def test_bottom_up_sums_leaves_and_keeps_them(spark, values):
    d = dt.date(2027, 1, 1)
    leaves = [("East", "Acme"), ("East", "Bolt"), ("West", "Acme"), ("West", "Bolt")]
    rows = [(1, "region/company/model/color", f"{r}/{c}/M/K", r, c, "M", "K", d, v) for (r, c), v in zip(leaves, values)]
    rows += [(1, "region", "East", "East", None, None, None, d, 0.0), (1, "company", "Acme", None, "Acme", None, None, d, 0.0)]
    df = spark.createDataFrame(rows, "run_id bigint, level string, unique_id string, region string, company string, "
                                     "model string, color string, ds date, yhat double")
    got = {(r.level, r.unique_id): r.reconciled for r in leaf_sums_by_node(df).collect()}
    assert abs(got[("region", "East")] - (values[0] + values[1])) < 1e-9
    assert abs(got[("company", "Acme")] - (values[0] + values[2])) < 1e-9
    for (r, c), v in zip(leaves, values):
        assert got[("region/company/model/color", f"{r}/{c}/M/K")] == v
