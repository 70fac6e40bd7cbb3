"""Physical plans: the jobs stay JVM-side and scan the sales once per hierarchy."""

from __future__ import annotations

import pytest

from demandtree.plans import dashboard, forecasting, history, saved_forecasts
from tests.conftest import table_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [history.aggregate_hierarchy, history.monthly_hierarchy_panel,
                                 history.fill_series_gaps, dashboard.price_box_stats, dashboard.forecast_timeline,
                                 saved_forecasts.reconcile_bottom_up, saved_forecasts.scenario_grid,
                                 forecasting.trailing_median_forecast, forecasting.backtest_seasonal_naive])
def test_no_python_in_non_model_jobs(spark, job):
    plan = executed_plan(job(spark, table_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_hierarchy_scans_sales_once_and_parses_once(spark):
    df = history.aggregate_hierarchy(spark, table_folder("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Relation [") == 1
    assert optimized.count("d-M-yyyy") == 1
    plan = executed_plan(df)
    assert "Expand" in plan


def test_model_forecast_is_the_python_step(spark):
    df = forecasting.forecast_leaves_arima(spark, table_folder("sf0.001"))
    assert "MapInPandas" in executed_plan(df)
