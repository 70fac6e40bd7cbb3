"""demandtree: hierarchical demand forecasting and sales analytics on Spark.

The library turns a raw table of unit sales into monthly series at every
level of a product/region hierarchy, forecasts them, reconciles the
forecasts so that children add up to their parents, and answers the
dashboard questions around a forecast (totals, shares, anomalies, what-if
scenarios).  Every function takes and returns Spark DataFrames; nothing is
collected to the driver except bounded metadata.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "models"]
