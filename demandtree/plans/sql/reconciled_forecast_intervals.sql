WITH rows_at AS (SELECT f.*, c.confidence_pct FROM node_forecasts f
  JOIN (SELECT DISTINCT run_id, confidence_pct FROM forecast_intervals) c USING (run_id)),
leaf AS (SELECT r.*, i.yhat_lo, i.yhat_hi, (i.yhat_hi - i.yhat_lo) / 2 AS half FROM rows_at r
  LEFT JOIN forecast_intervals i USING (run_id, level, unique_id, ds, confidence_pct) WHERE r.level = 'region/company/model/color'),
sums AS (SELECT n.run_id, n.level, n.unique_id, n.ds, n.confidence_pct, sum(l.yhat) AS total, sqrt(sum(l.half * l.half)) AS spread,
    count(l.yhat) - count(l.half) AS n_unbounded
  FROM rows_at n LEFT JOIN (SELECT * FROM leaf WHERE yhat IS NOT NULL) l
    ON l.run_id = n.run_id AND l.ds = n.ds AND l.confidence_pct = n.confidence_pct
      AND (n.region IS NULL OR l.region = n.region) AND (n.company IS NULL OR l.company = n.company)
      AND (n.model IS NULL OR l.model = n.model) AND (n.color IS NULL OR l.color = n.color)
  WHERE n.level <> 'region/company/model/color' GROUP BY ALL)
SELECT run_id, level, unique_id, ds, confidence_pct, yhat AS yhat_reconciled, yhat_lo AS lower, yhat_hi AS upper,
  CAST(NULL AS BIGINT) AS n_unbounded FROM leaf
UNION ALL
SELECT run_id, level, unique_id, ds, confidence_pct, total, total - spread, total + spread, n_unbounded FROM sums
