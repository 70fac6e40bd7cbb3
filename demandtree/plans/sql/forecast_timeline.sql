WITH s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d-%m-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END) AS sale_day FROM vehicle_sales),
rec AS (SELECT f.*, CASE WHEN f.level = 'region/company/model/color' THEN f.yhat ELSE (
    SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color' AND l.run_id = f.run_id AND l.ds = f.ds
      AND (f.region IS NULL OR l.region = f.region) AND (f.company IS NULL OR l.company = f.company)
      AND (f.model IS NULL OR l.model = f.model) AND (f.color IS NULL OR l.color = f.color)) END AS reconciled
  FROM node_forecasts f),
act AS (SELECT coalesce(dealer_region, 'ALL') AS region, coalesce(company, 'ALL') AS company,
    coalesce(model, 'ALL') AS model, coalesce(color, 'ALL') AS color, CAST(date_trunc('month', sale_day) AS DATE) AS ds,
    CAST(count(*) AS BIGINT) AS y FROM s WHERE sale_day IS NOT NULL GROUP BY ALL),
nodes AS (SELECT run_id, level, unique_id, max(region) AS region, max(company) AS company, max(model) AS model, max(color) AS color FROM node_forecasts GROUP BY ALL)
SELECT n.run_id, n.level, n.unique_id, 'history' AS kind, a.ds, CAST(sum(a.y) AS DOUBLE) AS value FROM nodes n JOIN act a
  ON (n.region IS NULL OR a.region = n.region) AND (n.company IS NULL OR a.company = n.company)
  AND (n.model IS NULL OR a.model = n.model) AND (n.color IS NULL OR a.color = n.color)
GROUP BY ALL
UNION ALL SELECT run_id, level, unique_id, 'base', ds, yhat FROM rec
UNION ALL SELECT run_id, level, unique_id, 'reconciled', ds, reconciled FROM rec
