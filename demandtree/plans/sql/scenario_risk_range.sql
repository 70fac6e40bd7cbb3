WITH region_rows AS (SELECT r.run_id, r.unique_id, r.ds, (SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color'
        AND l.run_id = r.run_id AND l.ds = r.ds AND l.region = r.region) AS reconciled FROM node_forecasts r WHERE r.level = 'region'),
drawn AS (SELECT *, sqrt(-2 * ln(((CAST(('0x' || substr(md5(seed || '|' || unique_id || '|' || strftime(ds, '%Y-%m-%d')), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0)))
    * cos(2 * pi() * ((CAST(('0x' || substr(md5(seed || '|' || unique_id || '|' || strftime(ds, '%Y-%m-%d')), 9, 8)) AS BIGINT) + 0.5) / 4294967296.0)) AS z
  FROM region_rows, (SELECT unnest(range(1, 1001)) AS seed)),
totals AS (SELECT run_id, scenario_name, seed,
    sum(reconciled * (1 + growth_pct / 100.0) * (1 + noise_pct / 100.0 * z)) AS total FROM drawn, scenarios GROUP BY ALL),
every AS (SELECT r.run_id, sc.scenario_name, coalesce(t.total, 0) AS total
  FROM (SELECT DISTINCT run_id FROM node_forecasts) r CROSS JOIN scenarios sc LEFT JOIN totals t USING (run_id, scenario_name))
SELECT run_id, scenario_name, quantile_cont(total, 0.05) AS p05, quantile_cont(total, 0.5) AS p50, quantile_cont(total, 0.95) AS p95
FROM every GROUP BY ALL
