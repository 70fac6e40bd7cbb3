WITH k AS (SELECT CAST(count(*) AS BIGINT) AS units, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
      CAST(round_even(sum(price) / count(price), 2) AS DECIMAL(22,2)) AS avg_price FROM vehicle_sales),
t AS (SELECT dealer_region AS top_region FROM vehicle_sales WHERE dealer_region IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
rr AS (SELECT r.run_id, r.ds, (SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color'
        AND l.run_id = r.run_id AND l.ds = r.ds AND l.region = r.region) AS rec FROM node_forecasts r WHERE r.level = 'region'),
ft AS (SELECT run_id, sum(rec) AS ft FROM rr GROUP BY 1)
SELECT fr.run_id, k.units, k.revenue, k.avg_price, (SELECT top_region FROM t) AS top_region,
    CAST(coalesce(ft.ft, 0) AS DOUBLE) AS forecast_total FROM forecast_runs fr CROSS JOIN k LEFT JOIN ft USING (run_id)
