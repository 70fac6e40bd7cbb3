WITH s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d-%m-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END) AS sale_day FROM vehicle_sales),
act AS (SELECT coalesce(dealer_region, 'ALL') AS region, coalesce(company, 'ALL') AS company,
    coalesce(model, 'ALL') AS model, coalesce(color, 'ALL') AS color, CAST(date_trunc('month', sale_day) AS DATE) AS ds,
    CAST(count(*) AS BIGINT) AS y FROM s WHERE sale_day IS NOT NULL GROUP BY ALL),
pairs AS (SELECT f.run_id, CAST(a.y AS DOUBLE) - f.yhat AS e FROM node_forecasts f
    JOIN act a ON a.region = f.region AND a.company = f.company AND a.model = f.model AND a.color = f.color AND a.ds = f.ds
    WHERE f.level = 'region/company/model/color' AND f.yhat IS NOT NULL)
SELECT r.run_id, r.run_name, CAST(count(p.e) AS BIGINT) AS n_rows, round_even(avg(abs(p.e)), 2) AS mae,
    round_even(sqrt(avg(p.e * p.e)), 2) AS rmse FROM forecast_runs r LEFT JOIN pairs p USING (run_id) GROUP BY r.run_id, r.run_name
