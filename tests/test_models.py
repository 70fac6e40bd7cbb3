"""Forecasting models on synthetic series with known answers (series are generated here)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandtree.models import arima, ets
from demandtree.models.arima import Order, fit_orders, kpss_stat
from demandtree.operators.forecast import arima_orders, model_forecast

T = np.arange(60, dtype=float)


def auto_arima(y):
    return arima.auto_arima([y])[0]


def auto_ets(y):
    return ets.auto_ets([y])[0]


def test_constant_series():
    fc, _, status = auto_arima(np.full(60, 7.0))
    assert np.allclose(fc, 7.0) and status == "constant"


def test_linear_series_continues():
    fc, label, status = auto_arima(5 + 2 * T)
    assert status == "fitted"
    assert np.allclose(fc, 5 + 2 * np.arange(60, 72), atol=1e-6), label


def test_repeated_pattern_repeats():
    pattern = np.array([3, 5, 9, 4, 6, 8, 12, 15, 11, 7, 5, 4], dtype=float)
    fc, _, _ = auto_arima(np.tile(pattern, 5))
    assert np.allclose(fc, pattern, atol=1e-6)


def test_ar1_coefficient_recovered():
    rng = np.random.default_rng(3)
    e = rng.normal(size=500)
    x = np.zeros(500)
    for i in range(1, 500):
        x[i] = 0.7 * x[i - 1] + e[i]
    f, = fit_orders([x], [Order(1, 0, 0, 0, 0, 0, False)], 12)
    assert abs(f.params[0] - 0.7) < 0.1


def test_beats_seasonal_naive_on_trend_and_season():
    rng = np.random.default_rng(5)
    y = 50 + 0.5 * T + 10 * np.sin(2 * np.pi * T / 12) + rng.normal(scale=1.0, size=60)
    fc, _, status = auto_arima(y[:48])
    assert status == "fitted"
    assert np.mean(np.abs(fc - y[48:])) < np.mean(np.abs(y[36:48] - y[48:]))


def test_white_noise_gets_no_lags():
    plain = 0
    for found in arima.search([10 + np.random.default_rng(seed).normal(size=60) for seed in range(25)]):
        order = found.fit.order
        plain += not (order.p or order.q or order.P or order.Q)
    assert plain > 12


def test_series_with_few_months_of_sales_is_fitted():
    y = np.zeros(60)
    y[[3, 11, 17, 25, 36, 41, 50, 57]] = [1, 2, 1, 1, 3, 1, 2, 1]
    for fc, _, status in (auto_arima(y), auto_ets(y)):
        assert status == "fitted" and len(fc) == 12 and np.all(np.isfinite(fc))


@pytest.mark.parametrize("y", [np.array([]), np.array([0.0, 4.0])])
def test_too_short_series_fall_back(y):
    for fc, _, status in (auto_arima(y), auto_ets(y)):
        assert status == "fallback" and len(fc) == 12 and np.all(np.isfinite(fc))


def test_a_series_is_forecast_alike_alone_and_in_a_batch():
    rng = np.random.default_rng(6)
    series = [rng.poisson(1 + i + 3 * np.sin(T / 2) ** 2).astype(float)[i:] for i in range(40)]
    for model in (arima.auto_arima, ets.auto_ets):
        for y, (fc, label, status) in zip(series, model(series)):
            alone, own_label, own_status = model([y])[0]
            assert (label, status) == (own_label, own_status)
            assert np.allclose(fc, alone, rtol=1e-3, atol=1e-3)


def test_residuals_follow_their_recursion():
    rng = np.random.default_rng(8)
    w, order = rng.normal(size=200), Order(1, 0, 1, 1, 0, 1, True)
    fit, = fit_orders([w], [order], 12)
    phi, theta, sphi, stheta, mean = (fit.params[i] for i in (0, 5, 10, 12, 14))
    e = np.zeros(200)
    x = np.r_[np.zeros(13), w - mean]
    for t in range(200):
        past = lambda lag: e[t - lag] if t >= lag else 0.0
        e[t] = (x[t + 13] - phi * x[t + 12] - sphi * x[t + 1] + phi * sphi * x[t]
                - theta * past(1) - stheta * past(12) - theta * stheta * past(13))
    assert np.isclose(e @ e / 200, fit.sigma2, rtol=1e-9)


def test_order_search_can_be_written(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(f"s{s}", dt.date(2020 + i // 12, 1 + i % 12, 1), int(rng.poisson(3 * s))) for s in range(3) for i in range(48)]
    orders = arima_orders(spark.createDataFrame(rows, "unique_id string, ds date, y bigint"), ["unique_id"])
    orders.write.parquet(f"{tmp_path}/orders")
    found = {r.unique_id: r for r in spark.read.parquet(f"{tmp_path}/orders").collect()}
    assert found["s0"].status == "constant"
    assert all(found[s].status == "fitted" and found[s].aicc is not None and found[s].seasonal_p is not None for s in ("s1", "s2"))


def test_kpss_flags_random_walk():
    rng = np.random.default_rng(0)
    assert kpss_stat(np.cumsum(rng.normal(size=200))) > 0.463
    assert kpss_stat(rng.normal(size=200)) < 0.463


def test_ets_tracks_seasonal_series():
    rng = np.random.default_rng(9)
    y = 30 + 8 * np.sin(2 * np.pi * T / 12) + rng.normal(scale=0.5, size=60)
    fc, label, status = auto_ets(y[:48])
    assert status == "fitted"
    assert np.mean(np.abs(fc - y[48:])) < 2.0, label


def test_spark_forecast_ignores_row_order_and_partitioning(spark):
    rng = np.random.default_rng(11)
    rows = []
    for s in range(6):
        y = 20 + s + 5 * np.sin(2 * np.pi * T / 12) + rng.normal(scale=1.0, size=60)
        rows += [("x", f"s{s}", dt.date(2020 + i // 12, 1 + i % 12, 1), int(max(0, round(v)))) for i, v in enumerate(y)]
    panel = spark.createDataFrame(rows, "level string, unique_id string, ds date, y bigint")
    a = model_forecast(panel, ["level", "unique_id"]).orderBy("unique_id", "ds").collect()
    shuffled = panel.orderBy(F.rand(1)).repartition(7)
    b = model_forecast(shuffled, ["level", "unique_id"]).orderBy("unique_id", "ds").collect()
    assert len(a) == 72
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_backtest_forecasts_ignore_data_after_the_cutoff(spark):
    from demandtree.operators.forecast import backtest_forecasts
    rng = np.random.default_rng(4)
    rows = []
    for s in range(3):
        y = 30 + 6 * np.sin(2 * np.pi * T / 12) + rng.normal(scale=1.0, size=60)
        rows += [(f"s{s}", dt.date(2020 + i // 12, 1 + i % 12, 1), int(max(0, round(v)))) for i, v in enumerate(y)]
    panel = spark.createDataFrame(rows, "unique_id string, ds date, y bigint")
    folds = [("validation", "2023-01-01"), ("test", "2024-01-01")]
    before = backtest_forecasts(panel, folds).orderBy("fold", "unique_id", "ds").collect()
    # Inflate every month on or after the first cutoff: the validation fold must not change.
    changed = panel.withColumn("y", F.when(F.col("ds") >= F.lit("2023-01-01").cast("date"), F.col("y") * 10)
                               .otherwise(F.col("y")))
    after = backtest_forecasts(changed, folds).orderBy("fold", "unique_id", "ds").collect()
    val_before = [tuple(r) for r in before if r.fold == "validation"]
    val_after = [tuple(r) for r in after if r.fold == "validation"]
    assert len(val_before) == 36 and val_before == val_after
    assert [tuple(r) for r in before if r.fold == "test"] != [tuple(r) for r in after if r.fold == "test"]
