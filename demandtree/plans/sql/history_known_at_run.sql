WITH s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d-%m-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END) AS sale_day FROM vehicle_sales),
leaf AS (SELECT coalesce(dealer_region, 'ALL') AS region, coalesce(company, 'ALL') AS company,
    coalesce(model, 'ALL') AS model, coalesce(color, 'ALL') AS color,
    CAST(date_trunc('month', sale_day) AS DATE) AS ds, loaded_at FROM s WHERE sale_day IS NOT NULL)
SELECT r.run_id, concat_ws('/', replace(replace(region, '%', '%25'), '/', '%2F'), replace(replace(company, '%', '%25'), '/', '%2F'), replace(replace(model, '%', '%25'), '/', '%2F'), replace(replace(color, '%', '%25'), '/', '%2F')) AS unique_id, ds,
  CAST(count(*) FILTER (loaded_at <= r.created_at) AS BIGINT) AS y_known, CAST(count(*) AS BIGINT) AS y_now
FROM leaf JOIN forecast_runs r ON leaf.ds < r.first_ds
GROUP BY r.run_id, region, company, model, color, ds
