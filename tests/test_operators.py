"""Operator cases built from small hand-made tables (all values are invented)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandtree.operators import analytics as A
from demandtree.operators import hierarchy as H
from demandtree.operators.baselines import seasonal_naive, trailing_mean, trailing_median
from demandtree.operators.evaluate import pooled_errors
from demandtree.operators.quantiles import exact_quantiles
from demandtree.operators.reconcile import leaf_sums_by_node, reconcile_bottom_up
from demandtree.operators.series import fill_gaps, time_split
from tests.conftest import assert_same_rows

SALES_SCHEMA = ("sale_id bigint, sale_date string, dealer_region string, dealer_name string, company string, "
                "model string, body_style string, color string, price decimal(12,2), loaded_at timestamp")
NOW = dt.datetime(2024, 1, 1)

# A small dirty feed, invented for these tests: ambiguous and impossible dates, a missing model and price.
DIRTY = [
    (1, "3/2/2022", "East", "d", "Acme", "A1", "SUV", "Red", 20000),
    (2, "13-02-2022", "East", "d", "Acme", "A1", "SUV", "Red", 22000),
    (3, "1/13/2022", "East", "d", "Bolt", "B1", "Sedan", "Black", 30000),
    (4, "2022-02-03", "West", "d", "Acme", "A1", "SUV", "Red", 21000),
    (5, "13/04/2022", "West", "d", "Bolt", None, "Sedan", "Black", 31000),
    (6, "13/04/2022", "West", "d", "Bolt", "C/K", "Sedan", "Black", 32000),
    (7, "31/02/2022", "West", "d", "Acme", "A1", "SUV", "Red", None),
]


def sales_df(spark, rows=DIRTY):
    from decimal import Decimal
    return spark.createDataFrame([(*r[:-1], None if r[-1] is None else Decimal(r[-1]), NOW) for r in rows],
                                 SALES_SCHEMA)


def test_hierarchy_levels_add_up(spark):
    panel = H.hierarchy_panel(sales_df(spark))
    totals = {r.level: r.t for r in panel.groupBy("level").agg(F.sum("y").alias("t")).collect()}
    assert set(totals.values()) == {6}
    ids = {r.unique_id for r in panel.where(F.col("level") == "region/company/model/color").collect()}
    assert "West/Bolt/ALL/Black" in ids and "West/Bolt/C%2FK/Black" in ids
    months = {(r.ds, r.y) for r in panel.where(F.col("level") == "region").groupBy("ds")
              .agg(F.sum("y").alias("y")).collect()}
    assert months == {(dt.date(2022, 1, 1), 1), (dt.date(2022, 2, 1), 3), (dt.date(2022, 4, 1), 2)}


def test_summing_edges_five_per_leaf(spark):
    edges = H.summing_edges(sales_df(spark))
    per_leaf = {r.leaf_id: r.n for r in edges.groupBy("leaf_id").agg(F.count("*").alias("n")).collect()}
    assert set(per_leaf.values()) == {5}
    assert edges.where(F.col("unique_id") == F.col("leaf_id")).count() == len(per_leaf)


def test_drop_sparse_series_counts_months_with_sales(spark):
    rows = []
    for m in range(11):
        rows.append(("a", dt.date(2020, 1 + m, 1), 1))
    for m in range(12):
        rows.append(("b", dt.date(2020 + m // 12, 1 + m % 12, 1), 1))
    for m in range(12):
        rows.append(("c", dt.date(2020 + (2 * m) // 12, 1 + (2 * m) % 12, 1), 1))
    panel = spark.createDataFrame(rows, "unique_id string, ds date, y bigint").withColumn("level", F.lit("x"))
    kept = {r.unique_id for r in H.drop_sparse_series(panel).select("unique_id").distinct().collect()}
    assert kept == {"b", "c"}
    filled = fill_gaps(panel.select("level", "unique_id", "ds", "y"))
    kept_filled = {r.unique_id for r in H.drop_sparse_series(filled.where(F.col("y") > 0))
                   .select("unique_id").distinct().collect()}
    assert kept_filled == {"b", "c"}


def test_time_split_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 1),), (dt.date(2025, 1, 1),), (dt.date(2025, 12, 1),),
                                (dt.date(2026, 1, 1),)], "ds date")
    got = [r.split for r in time_split(df, "2025-01-01", "2026-01-01").orderBy("ds").collect()]
    assert got == ["train", "validation", "validation", "test"]


def test_pooled_errors_fixture(spark):
    df = spark.createDataFrame([(10, 12.0), (20, 18.0), (30, 36.0)], "y bigint, yhat double")
    r = pooled_errors(df).first()
    assert (r.n_rows, r.mae, r.rmse) == (3, 3.33, 3.83)
    df0 = spark.createDataFrame([(10, 12.0), (20, 18.0), (30, 36.0), (0, 5.0)], "y bigint, yhat double")
    r0 = pooled_errors(df0).first()
    assert (r0.n_rows, r0.mae, r0.rmse) == (4, 3.75, 4.15)


def test_zscore_fixture(spark):
    ys = [10] * 10 + [20, 0]
    df = spark.createDataFrame([(dt.date(2020 + i // 12, 1 + i % 12, 1), y) for i, y in enumerate(ys)],
                               "ds date, y bigint")
    rows = A.zscore_anomalies(df).orderBy("ds").collect()
    assert [(r.y, r.status) for r in rows] == [(20, "Spike"), (0, "Dip")]
    assert rows[0].z_score == pytest.approx(2.3452, abs=1e-4)
    const = spark.createDataFrame([(dt.date(2020, 1, 1), 5), (dt.date(2020, 2, 1), 5)], "ds date, y bigint")
    assert A.zscore_anomalies(const).count() == 0
    assert A.zscore_anomalies(const.limit(1)).count() == 0


def test_box_stats_fixture(spark):
    prices = [10, 20, 30, 40, 50, 60, 70, 500]
    from decimal import Decimal
    df = spark.createDataFrame([("Acme", Decimal(p)) for p in prices], "company string, price decimal(12,2)")
    r = A.box_stats(A.value_counts(df)).first()
    assert (r.q1, r.median, r.q3) == (27.5, 45.0, 62.5)
    assert (float(r.lower_whisker), float(r.upper_whisker), r.n_outliers) == (10.0, 70.0, 1)


def test_exact_quantiles_survive_repartitioning(spark):
    import random
    rng = random.Random(7)
    rows = [("hot", rng.randint(0, 10_000)) for _ in range(3000)] + [("cold", rng.randint(0, 50)) for _ in range(7)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    got = {r.g: (r.n, r.q1, r.median, r.q3) for r in
           exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75), ("q1", "median", "q3")).collect()}

    def q(vals, p):
        s = sorted(vals)
        pos = (len(s) - 1) * p
        lo = int(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    for g in ("hot", "cold"):
        vals = [v for k, v in rows if k == g]
        assert got[g][0] == len(vals)
        assert got[g][1:] == pytest.approx((q(vals, .25), q(vals, .5), q(vals, .75)))


FC_SCHEMA = "run_id bigint, level string, unique_id string, region string, company string, model string, color string, ds date, yhat double"


def test_bottom_up_fixture(spark):
    d = dt.date(2027, 1, 1)
    base = [("region", "East", "East", None, 33.0), ("region", "West", "West", None, 66.0),
            ("company", "Acme", None, "Acme", 44.0), ("company", "Bolt", None, "Bolt", 57.0)]
    leaves = [("East", "Acme", 10.0), ("East", "Bolt", 20.0), ("West", "Acme", 30.0), ("West", "Bolt", 40.0)]
    rows = [(1, lv, uid, r, c, None, None, d, y) for lv, uid, r, c, y in base]
    rows += [(1, "region/company/model/color", f"{r}/{c}/M/K", r, c, "M", "K", d, y) for r, c, y in leaves]
    df = spark.createDataFrame(rows, FC_SCHEMA)
    got = {r.unique_id: r.reconciled for r in leaf_sums_by_node(df).collect()}
    assert got["East"] == 30 and got["West"] == 70 and got["Acme"] == 40 and got["Bolt"] == 60
    assert got["East/Acme/M/K"] == 10


def test_bottom_up_is_idempotent_and_coherent(spark):
    sales = sales_df(spark)
    panel = H.hierarchy_panel(sales)
    base = trailing_median(panel.select("level", "unique_id", "ds", "y"), h=2, window=3)
    with_dims = base.join(panel.select("level", "unique_id", *H.FORECAST_DIMS).distinct(), ["level", "unique_id"])
    once = reconcile_bottom_up(with_dims)
    twice = reconcile_bottom_up(once.drop("yhat").withColumnRenamed("yhat_reconciled", "yhat"))
    assert_same_rows(once.select("level", "unique_id", "ds", "yhat_reconciled").collect(),
                     twice.select("level", "unique_id", "ds", "yhat_reconciled").collect())
    totals = {r.level: r.t for r in once.groupBy("level").agg(F.sum("yhat_reconciled").alias("t")).collect()}
    assert len({round(v, 9) for v in totals.values()}) == 1


def test_baselines_known_values(spark):
    rows = [("a", dt.date(2020, m, 1), m) for m in range(1, 13)]
    panel = spark.createDataFrame(rows, "unique_id string, ds date, y bigint")
    keys = ["unique_id"]
    mean = trailing_mean(panel, keys, h=12).collect()
    assert {r.yhat for r in mean} == {6.5} and len(mean) == 12
    med = trailing_median(panel, keys, h=12).collect()
    assert {r.yhat for r in med} == {6.5}
    naive = sorted((r.ds, r.yhat) for r in seasonal_naive(panel, keys, h=12).collect())
    assert [y for _, y in naive] == [float(m) for m in range(1, 13)]
    assert naive[0][0] == dt.date(2021, 1, 1)


def test_mintrace_matches_closed_form(spark):
    import numpy as np
    from demandtree.operators.reconcile import mintrace_wls
    rng = np.random.default_rng(2)
    d = dt.date(2027, 1, 1)
    leaves = [(r, c) for r in ("East", "West") for c in ("Acme", "Bolt")]
    nodes = [("region", (r, None, None, None)) for r in ("East", "West")]
    nodes += [("company", (None, c, None, None)) for c in ("Acme", "Bolt")]
    nodes += [("region/company", (r, c, None, None)) for r, c in leaves]
    nodes += [("region/company/model", (r, c, "M", None)) for r, c in leaves]
    nodes += [("region/company/model/color", (r, c, "M", "K")) for r, c in leaves]
    yhat = rng.uniform(5, 50, size=len(nodes))
    var = rng.uniform(0.5, 3.0, size=len(nodes))
    rows, wrows = [], []
    for (lv, dims), y, v in zip(nodes, yhat, var):
        uid = "/".join(x for x in dims if x is not None)
        rows.append((lv, uid, *dims, d, float(y)))
        wrows.append((lv, uid, float(v)))
    base = spark.createDataFrame(rows, "level string, unique_id string, region string, company string, "
                                       "model string, color string, ds date, yhat double")
    weights = spark.createDataFrame(wrows, "level string, unique_id string, variance double")
    got = {(r.level, r.unique_id): r.yhat_mintrace for r in mintrace_wls(base, weights, rel_tol=1e-14).collect()}
    s = np.array([[1.0 if all(a is None or a == b for a, b in zip(dims, (r, c, "M", "K"))) else 0.0
                   for r, c in leaves] for _, dims in nodes])
    winv = np.diag(1 / var)
    b = np.linalg.solve(s.T @ winv @ s, s.T @ winv @ yhat)
    expected = s @ b
    for ((lv, dims), e) in zip(nodes, expected):
        uid = "/".join(x for x in dims if x is not None)
        assert got[(lv, uid)] == pytest.approx(e, rel=1e-6)


def test_box_stats_without_exchange_reuse(spark):
    import random
    from demandtree.operators.analytics import box_stats, value_counts
    rng = random.Random(1)
    sales = spark.createDataFrame([(rng.choice("aaab"), float(rng.randrange(10_000))) for _ in range(20_000)], "company string, price double")
    usual = sorted(map(tuple, box_stats(value_counts(sales)).collect()))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(map(tuple, box_stats(value_counts(sales)).collect())) == usual
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
