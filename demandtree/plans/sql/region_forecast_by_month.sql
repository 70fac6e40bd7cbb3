WITH rr AS (SELECT r.*, (SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color'
        AND l.run_id = r.run_id AND l.ds = r.ds AND l.region = r.region) AS rec FROM node_forecasts r WHERE r.level = 'region')
SELECT run_id, ds, CAST(coalesce(sum(rec), 0) AS DOUBLE) AS total FROM rr GROUP BY ALL ORDER BY run_id, ds
