WITH s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d-%m-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END) AS sale_day FROM vehicle_sales),
act AS (SELECT coalesce(dealer_region, 'ALL') AS region, coalesce(company, 'ALL') AS company,
    coalesce(model, 'ALL') AS model, coalesce(color, 'ALL') AS color, CAST(date_trunc('month', sale_day) AS DATE) AS ds,
    CAST(count(*) AS BIGINT) AS y FROM s WHERE sale_day IS NOT NULL GROUP BY ALL)
SELECT i.run_id, i.confidence_pct, count(*) FILTER (p) AS n_rows, count(*) FILTER (p AND y BETWEEN yhat_lo AND yhat_hi) AS n_inside,
    count(*) FILTER (p AND y BETWEEN yhat_lo AND yhat_hi) / nullif(count(*) FILTER (p), 0) AS coverage
FROM (SELECT f.*, a.y, a.y IS NOT NULL AND yhat_lo IS NOT NULL AND yhat_hi IS NOT NULL AS p FROM forecast_intervals f
    LEFT JOIN act a ON f.level = 'region/company/model/color' AND a.ds = f.ds AND f.unique_id = concat_ws('/',
        replace(replace(region, '%', '%25'), '/', '%2F'), replace(replace(company, '%', '%25'), '/', '%2F'),
        replace(replace(model, '%', '%25'), '/', '%2F'), replace(replace(color, '%', '%25'), '/', '%2F'))) i
GROUP BY ALL
