WITH rec AS (SELECT f.*, CASE WHEN f.level = 'region/company/model/color' THEN f.yhat ELSE (
    SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color' AND l.run_id = f.run_id AND l.ds = f.ds
      AND (f.region IS NULL OR l.region = f.region) AND (f.company IS NULL OR l.company = f.company)
      AND (f.model IS NULL OR l.model = f.model) AND (f.color IS NULL OR l.color = f.color)) END AS reconciled
  FROM node_forecasts f)
SELECT run_id, level, CAST(count(*) AS BIGINT) AS n_rows, avg(abs(yhat - reconciled)) AS mean_abs_gap,
    max(abs(yhat - reconciled)) AS max_abs_gap FROM rec
WHERE level <> 'region/company/model/color' AND yhat IS NOT NULL AND reconciled IS NOT NULL GROUP BY ALL
