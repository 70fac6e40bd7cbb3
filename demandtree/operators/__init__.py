"""DataFrame-to-DataFrame operators: preparation, hierarchy, analytics, forecasting."""
