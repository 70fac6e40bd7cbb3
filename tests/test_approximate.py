"""Approximate jobs checked against exact brute-force answers on the test tables."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from demandtree.plans import dashboard, history
from tests.conftest import table_folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_series_count_estimates_within_bounds(spark, scale):
    folder = table_folder(scale)
    exact = {r.level: r.n for r in history.level_tags(spark, folder).groupBy("level")
             .agg(F.count("*").alias("n")).collect()}
    approx = {r.level: r.n_series for r in history.approx_series_count(spark, folder).collect()}
    assert set(approx) == set(exact)
    for level, n in exact.items():
        if n < 100:
            assert approx[level] == n
        else:
            assert abs(approx[level] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_quartiles_are_prices_near_their_ranks(spark, scale):
    folder = table_folder(scale)
    sales = spark.read.parquet(f"{folder}/vehicle_sales.parquet")
    prices = {}
    for r in sales.where(F.col("company").isNotNull() & F.col("price").isNotNull()).select("company", "price").collect():
        prices.setdefault(r.company, []).append(r.price)
    got = dashboard.approx_price_quartiles(spark, folder).collect()
    assert {r.company for r in got} == set(prices)
    for r in got:
        xs = sorted(prices[r.company])
        n = len(xs)
        assert r.n_prices == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = bisect.bisect_left(xs, q) + 1
            hi = bisect.bisect_right(xs, q)
            assert lo <= hi, "returned value is not one of the prices"
            best = min(abs(rank - p * n) for rank in range(lo, hi + 1))
            assert best <= 0.01 * n + 1
