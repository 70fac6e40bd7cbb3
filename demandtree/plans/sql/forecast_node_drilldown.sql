WITH s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d-%m-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END) AS sale_day FROM vehicle_sales),
nodes AS (SELECT run_id, level, unique_id, min(region) AS region, min(company) AS company, min(model) AS model, min(color) AS color FROM node_forecasts GROUP BY ALL),
rec AS (SELECT f.run_id, f.level, f.unique_id, CASE WHEN f.level = 'region/company/model/color' THEN f.yhat ELSE (
    SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color' AND l.run_id = f.run_id AND l.ds = f.ds
      AND (n.region IS NULL OR l.region = n.region) AND (n.company IS NULL OR l.company = n.company)
      AND (n.model IS NULL OR l.model = n.model) AND (n.color IS NULL OR l.color = n.color)) END AS reconciled
  FROM node_forecasts f JOIN nodes n USING (run_id, level, unique_id)),
act AS (SELECT coalesce(dealer_region, 'ALL') AS region, coalesce(company, 'ALL') AS company,
    coalesce(model, 'ALL') AS model, coalesce(color, 'ALL') AS color, CAST(count(*) AS BIGINT) AS y
  FROM s WHERE sale_day >= DATE '2026-01-01' GROUP BY ALL)
SELECT n.run_id, n.level, n.unique_id,
  CAST(coalesce((SELECT sum(a.y) FROM act a WHERE (n.region IS NULL OR a.region = n.region) AND (n.company IS NULL OR a.company = n.company)
     AND (n.model IS NULL OR a.model = n.model) AND (n.color IS NULL OR a.color = n.color)), 0) AS BIGINT) AS recent_units,
  CAST(coalesce((SELECT sum(r.reconciled) FROM rec r WHERE r.run_id = n.run_id AND r.level = n.level AND r.unique_id = n.unique_id), 0) AS DOUBLE) AS forecast_total
FROM nodes n
