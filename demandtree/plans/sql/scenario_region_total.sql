WITH rr AS (SELECT r.*, (SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color'
        AND l.run_id = r.run_id AND l.ds = r.ds AND l.region = r.region) AS rec FROM node_forecasts r WHERE r.level = 'region'),
g AS (SELECT rr.run_id, sc.scenario_name, rec * (1 + sc.growth_pct / 100.0) * (1 + sc.noise_pct / 100.0 * (sqrt(-2 * ln(((CAST(('0x' || substr(md5(42 || '|' || unique_id || '|' || strftime(ds, '%Y-%m-%d')), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0))) * cos(2 * pi() * ((CAST(('0x' || substr(md5(42 || '|' || unique_id || '|' || strftime(ds, '%Y-%m-%d')), 9, 8)) AS BIGINT) + 0.5) / 4294967296.0)))) AS sim
    FROM rr CROSS JOIN scenarios sc),
runs AS (SELECT DISTINCT run_id FROM node_forecasts)
SELECT runs.run_id, sc.scenario_name, CAST(round_even(coalesce((SELECT sum(sim) FROM g WHERE g.run_id = runs.run_id AND g.scenario_name = sc.scenario_name), 0), 0) AS DOUBLE) AS total
FROM runs CROSS JOIN scenarios sc
