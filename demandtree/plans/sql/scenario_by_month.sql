WITH rr AS (SELECT r.*, (SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color'
        AND l.run_id = r.run_id AND l.ds = r.ds AND l.region = r.region) AS rec FROM node_forecasts r WHERE r.level = 'region'),
t AS (SELECT run_id, ds, CAST(coalesce(sum(rec), 0) AS DOUBLE) AS total FROM rr GROUP BY ALL)
SELECT run_id, sc.scenario_name, ds, total,
    total * (1 + sc.growth_pct / 100.0) * (1 + sc.noise_pct / 100.0 * (sqrt(-2 * ln(((CAST(('0x' || substr(md5(42 || '|' || 'total' || '|' || strftime(ds, '%Y-%m-%d')), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0))) * cos(2 * pi() * ((CAST(('0x' || substr(md5(42 || '|' || 'total' || '|' || strftime(ds, '%Y-%m-%d')), 9, 8)) AS BIGINT) + 0.5) / 4294967296.0)))) AS simulated
FROM t CROSS JOIN scenarios sc
