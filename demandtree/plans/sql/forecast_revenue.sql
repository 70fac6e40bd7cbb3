WITH s AS (SELECT coalesce(dealer_region, 'ALL') AS region, coalesce(company, 'ALL') AS company, coalesce(model, 'ALL') AS model, coalesce(color, 'ALL') AS color, CAST(price AS DOUBLE) AS price FROM vehicle_sales WHERE price IS NOT NULL),
p4 AS (SELECT region, company, model, color, avg(price) AS p FROM s GROUP BY ALL),
p3 AS (SELECT region, company, model, avg(price) AS p FROM s GROUP BY ALL),
p2 AS (SELECT region, company, avg(price) AS p FROM s GROUP BY ALL),
p1 AS (SELECT company, avg(price) AS p FROM s GROUP BY ALL),
leaf AS (SELECT f.*, f.yhat * coalesce(p4.p, p3.p, p2.p, p1.p, (SELECT avg(price) FROM s)) AS own
  FROM node_forecasts f
  LEFT JOIN p4 ON p4.region = f.region AND p4.company = f.company AND p4.model = f.model AND p4.color = f.color
  LEFT JOIN p3 ON p3.region = f.region AND p3.company = f.company AND p3.model = f.model
  LEFT JOIN p2 ON p2.region = f.region AND p2.company = f.company
  LEFT JOIN p1 ON p1.company = f.company
  WHERE f.level = 'region/company/model/color')
SELECT run_id, level, unique_id, ds, own AS revenue FROM leaf
UNION ALL
SELECT n.run_id, n.level, n.unique_id, n.ds, (SELECT sum(l.own) FROM leaf l WHERE l.run_id = n.run_id AND l.ds = n.ds
      AND (n.region IS NULL OR l.region = n.region) AND (n.company IS NULL OR l.company = n.company)
      AND (n.model IS NULL OR l.model = n.model) AND (n.color IS NULL OR l.color = n.color)) AS revenue
FROM node_forecasts n WHERE n.level <> 'region/company/model/color'
