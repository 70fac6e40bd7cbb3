WITH d AS (SELECT dealer_region AS region, dealer_name, count(*) AS n FROM vehicle_sales
  WHERE dealer_region IS NOT NULL AND dealer_name IS NOT NULL GROUP BY ALL),
shares AS (SELECT region, dealer_name, n / sum(n) OVER (PARTITION BY region) AS share FROM d),
leaf AS (SELECT * FROM node_forecasts WHERE level = 'region/company/model/color' AND yhat > 0),
totals AS (SELECT run_id, region, ds, CAST(round_even(sum(yhat), 0) AS BIGINT) AS total FROM leaf GROUP BY ALL),
cells AS (SELECT run_id, region, ds, unique_id, dealer_name, yhat * share AS quota FROM leaf JOIN shares USING (region)),
placed AS (SELECT *, floor(quota) AS whole,
    row_number() OVER (PARTITION BY run_id, region, ds ORDER BY round(quota - floor(quota), 9) DESC, unique_id, dealer_name) AS place,
    sum(floor(quota)) OVER (PARTITION BY run_id, region, ds) AS given FROM cells)
SELECT run_id, region, ds, unique_id, dealer_name, CAST(whole + CASE WHEN place <= total - given THEN 1 ELSE 0 END AS BIGINT) AS units
FROM placed JOIN totals USING (run_id, region, ds)
WHERE whole + CASE WHEN place <= total - given THEN 1 ELSE 0 END > 0
