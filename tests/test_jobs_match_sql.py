"""Every job that has a SQL restatement returns the same rows as DuckDB over the same tables.

Run on the smallest scale and on the folder of deliberately irregular tables
(nulls, repeated rows and repeated keys), where the edge cases live.
"""

from __future__ import annotations

import pytest

from demandtree.plans import (check_sql, check_sql_names, dashboard, forecasting, history, planning, profiling, sales_tables,
                              saved_forecasts)
from tests.conftest import assert_same_rows, duck_views, table_folder

MODULES = (history, dashboard, saved_forecasts, forecasting, profiling, planning, sales_tables)

# Jobs whose rows come in a defined order.
ORDERED = {"series_lengths", "drilldown_members", "region_sales_share", "node_history", "node_forecast_series",
           "region_forecast_by_month", "monthly_transaction_counts", "missing_sale_months"}


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and getattr(fn, "__module__", None) == m.__name__:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", check_sql_names())
def test_job_matches_sql(spark, scale, name):
    folder = table_folder(scale)
    df = job(name)(spark, folder)
    expected_con = duck_views(folder)
    rel = expected_con.sql(check_sql(name))
    assert list(df.columns) == [c.lower() for c in rel.columns] or list(df.columns) == list(rel.columns)
    assert_same_rows(df.collect(), rel.fetchall(), ordered=name in ORDERED)
