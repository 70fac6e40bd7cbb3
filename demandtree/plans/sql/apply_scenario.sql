WITH rec AS (SELECT f.*, CASE WHEN f.level = 'region/company/model/color' THEN f.yhat ELSE (
    SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color' AND l.run_id = f.run_id AND l.ds = f.ds
      AND (f.region IS NULL OR l.region = f.region) AND (f.company IS NULL OR l.company = f.company)
      AND (f.model IS NULL OR l.model = f.model) AND (f.color IS NULL OR l.color = f.color)) END AS reconciled
  FROM node_forecasts f)
SELECT run_id, level, unique_id, ds, reconciled,
    reconciled * (1 + 15 / 100.0) * (1 + 3 / 100.0 * (sqrt(-2 * ln(((CAST(('0x' || substr(md5(42 || '|' || unique_id || '|' || strftime(ds, '%Y-%m-%d')), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0))) * cos(2 * pi() * ((CAST(('0x' || substr(md5(42 || '|' || unique_id || '|' || strftime(ds, '%Y-%m-%d')), 9, 8)) AS BIGINT) + 0.5) / 4294967296.0)))) AS simulated FROM rec
