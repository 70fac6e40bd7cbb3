"""Model forecasts of whole jobs on a small invented history whose future is known."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandtree.operators.pooled import pooled_forecast
from demandtree.plans import forecasting
from tests.conftest import assert_same_rows

# Units a month from January 2023 to December 2026; the last leaf sold in four months of 2026 only.
STEADY = {("East", "Acme", "A1", "Red"): 2, ("West", "Acme", "A1", "Red"): 3}
SPARSE = ("East", "Bolt", "B/2", "Blue")
NODES = {"East": 2, "West": 3, "Acme": 5, "East/Acme": 2, "West/Acme": 3, "East/Acme/A1": 2, "West/Acme/A1": 3,
         "East/Acme/A1/Red": 2, "West/Acme/A1/Red": 3}
SPARSE_NODES = ("Bolt", "East/Bolt", "East/Bolt/B%2F2", "East/Bolt/B%2F2/Blue")


def sales(with_sparse: bool):
    rows = [(f"{year}-{month:02d}-15", *leaf) for leaf, n in STEADY.items()
            for year in range(2023, 2027) for month in range(1, 13) for _ in range(n)]
    if with_sparse:
        rows += [(f"{day:02d}/{month:02d}/2026", *SPARSE) for month in (2, 5, 8, 11) for day in (13, 14, 15)]
    return rows


def stored(spark, path, with_sparse):
    columns = "sale_date string, dealer_region string, company string, model string, color string"
    spark.createDataFrame(sales(with_sparse), columns).write.parquet(f"{path}/vehicle_sales.parquet")
    return str(path)


@pytest.fixture(scope="module")
def steady(spark, tmp_path_factory):
    return stored(spark, tmp_path_factory.mktemp("steady"), False)


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    return stored(spark, tmp_path_factory.mktemp("mixed"), True)


def paths(rows, value="yhat"):
    """Forecast values by series, in month order, after a check that the months are those of 2027."""
    out = {}
    for r in sorted(rows, key=lambda r: (r.unique_id, r.ds)):
        out.setdefault(r.unique_id, []).append((r.ds, getattr(r, value)))
    for months in out.values():
        assert [ds for ds, _ in months] == [dt.date(2027, m, 1) for m in range(1, 13)]
    return {key: [y for _, y in months] for key, months in out.items()}


@pytest.mark.parametrize("job", [forecasting.auto_arima_forecast, forecasting.forecast_all_levels_arima,
                                 forecasting.auto_ets_forecast, forecasting.forecast_reconciled_hierarchy,
                                 forecasting.mintrace_reconcile])
def test_steady_series_go_on_at_every_level(spark, steady, job):
    rows = job(spark, steady).collect()
    for value in {"yhat", "yhat_reconciled", "yhat_mintrace"} & set(rows[0].__fields__):
        got = paths(rows, value)
        assert set(got) == set(NODES)
        for node, units in NODES.items():
            assert got[node] == pytest.approx([units] * 12, abs=1e-6)


def test_leaf_forecasts_hold_leaves_only(spark, steady):
    got = paths(forecasting.forecast_leaves_arima(spark, steady).collect())
    assert got == {"/".join(leaf): pytest.approx([n] * 12) for leaf, n in STEADY.items()}


def test_order_search_reports_every_series(spark, steady):
    rows = forecasting.arima_order_search(spark, steady).collect()
    assert sorted(r.unique_id for r in rows) == sorted(NODES)


def test_sparse_series_get_their_mean_and_parents_the_sum(spark, mixed):
    rows = forecasting.forecast_with_sparse_fallback(spark, mixed).collect()
    base, reconciled = paths(rows), paths(rows, "yhat_reconciled")
    for node in SPARSE_NODES:
        assert base[node] == reconciled[node] == pytest.approx([1.0] * 12)
    assert {r.unique_id for r in rows if r.method == "trailing mean"} == set(SPARSE_NODES)
    assert reconciled["East"] == pytest.approx([3.0] * 12)


def test_backtest_of_steady_leaves_has_no_error(spark, steady):
    rows = forecasting.backtest_leaves_arima(spark, steady).collect()
    assert len(rows) == len(forecasting.BACKTEST_FOLDS)
    for r in rows:
        assert (r.mae, r.rmse) == (pytest.approx(0, abs=1e-6), pytest.approx(0, abs=1e-6))


def test_best_model_is_chosen_by_its_backtest(spark, mixed):
    rows = forecasting.forecast_best_model_per_leaf(spark, mixed).collect()
    got = paths(rows)
    for r in rows:
        if r.unique_id == SPARSE_NODES[-1]:  # began after the backtest
            assert (r.forecaster, r.validation_mae, r.naive_mae) == ("auto_arima", None, None)
        else:
            assert r.validation_mae <= r.naive_mae
    assert len(got) == 3 and got["West/Acme/A1/Red"] == pytest.approx([3.0] * 12)


def test_pooled_model_covers_every_leaf(spark, mixed):
    rows = forecasting.forecast_pooled_leaf_model(spark, mixed).collect()
    leaf = lambda r: (r.region, r.company, r.model, r.color)
    for stage, year, leaves in (("backtest", 2026, {*STEADY}), ("forecast", 2027, {*STEADY, SPARSE})):
        found = [r for r in rows if r.stage == stage]
        assert sorted((leaf(r), r.ds) for r in found) == sorted((key, dt.date(year, m, 1)) for key in leaves for m in range(1, 13))
        for r in found:
            assert r.benchmark == pytest.approx(STEADY.get(leaf(r), 1)) and r.yhat == pytest.approx(r.benchmark, abs=0.3)
            assert r.y == (STEADY[leaf(r)] if stage == "backtest" else None)


def seasonal_panel(spark, n_series, years=4):
    """Invented series that sell three times as much in December as in other months."""
    rng = np.random.default_rng(1)
    rows = [(f"s{i}", dt.date(2020 + m // 12, m % 12 + 1, 1), int(rng.poisson((i % 5 + 1) * (3 if m % 12 == 11 else 1))))
            for i in range(n_series) for m in range(12 * years)]
    return spark.createDataFrame([r for r in rows if r[2]], "id string, ds date, y long")


def test_pooled_model_learns_from_other_series_and_not_from_later_months(spark):
    panel, end = seasonal_panel(spark, 60), F.lit("2022-12-01").cast("date")
    forecast = {(r.id, r.ds): r for r in pooled_forecast(panel, ["id"], end).collect()}
    sold = {(r.id, r.ds): r.y for r in panel.collect()}
    assert len(forecast) == 60 * 12 and {ds.year for _, ds in forecast} == {2023}
    errors = {name: sum((sold.get(key, 0) - r[name]) ** 2 for key, r in forecast.items()) for name in ("yhat", "benchmark")}
    assert errors["yhat"] < 0.6 * errors["benchmark"]
    later = panel.withColumn("y", F.when(F.col("ds") > end, 1000).otherwise(F.col("y")))
    assert_same_rows(pooled_forecast(later, ["id"], end).collect(), forecast.values())


def test_pooled_model_without_enough_history_is_the_mean(spark):
    panel = seasonal_panel(spark, 3, years=1)
    rows = pooled_forecast(panel, ["id"], F.lit("2020-12-01").cast("date")).collect()
    assert len(rows) == 36 and all(r.yhat == r.benchmark for r in rows)
    assert pooled_forecast(panel.limit(0), ["id"], F.lit("2020-12-01").cast("date")).collect() == []


def test_forecast_from_csv_to_csv(spark, steady, tmp_path):
    sold = spark.read.parquet(f"{steady}/vehicle_sales.parquet")
    headers = [F.lit("x").alias("Dealer Name"), F.col("color").alias("Color"), F.col("sale_date").alias("Date"),
               F.col("model").alias("Model"), F.col("company").alias("Company"), F.col("dealer_region").alias("Dealer_Region")]
    sold.select(*headers).write.option("header", "true").csv(str(tmp_path / "sales"))
    target = str(tmp_path / "forecast")
    forecast = forecasting.forecast_sales_csv(spark, str(tmp_path / "sales"), target)
    assert set(paths(forecast.collect(), "yhat_reconciled")) == set(NODES)
    written = spark.read.option("header", "true").schema(forecast.schema).csv(target)
    assert_same_rows(written.collect(), forecast.collect())
