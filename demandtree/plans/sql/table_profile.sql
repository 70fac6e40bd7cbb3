SELECT 'vehicle_sales' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 10 AS n_columns FROM vehicle_sales
UNION ALL SELECT 'forecast_runs', count(*), 8 FROM forecast_runs
UNION ALL SELECT 'node_forecasts', count(*), 9 FROM node_forecasts
UNION ALL SELECT 'scenarios', count(*), 3 FROM scenarios
