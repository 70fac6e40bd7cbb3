WITH s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d-%m-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END) AS sale_day FROM vehicle_sales),
latest AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, sale_date NULLS LAST,
    dealer_region NULLS LAST, company NULLS LAST, model NULLS LAST, body_style NULLS LAST, color NULLS LAST, price NULLS LAST) = 1),
region_n AS (SELECT trim(dealer_region) AS v, count(*) AS n FROM vehicle_sales WHERE dealer_region IS NOT NULL GROUP BY ALL),
region_c AS (SELECT lower(v) AS k, v FROM region_n QUALIFY row_number() OVER (PARTITION BY lower(v) ORDER BY n DESC, v) = 1),
company_n AS (SELECT trim(company) AS v, count(*) AS n FROM vehicle_sales WHERE company IS NOT NULL GROUP BY ALL),
company_c AS (SELECT lower(v) AS k, v FROM company_n QUALIFY row_number() OVER (PARTITION BY lower(v) ORDER BY n DESC, v) = 1),
model_n AS (SELECT trim(model) AS v, count(*) AS n FROM vehicle_sales WHERE model IS NOT NULL GROUP BY ALL),
model_c AS (SELECT lower(v) AS k, v FROM model_n QUALIFY row_number() OVER (PARTITION BY lower(v) ORDER BY n DESC, v) = 1),
body_style_n AS (SELECT trim(body_style) AS v, count(*) AS n FROM vehicle_sales WHERE body_style IS NOT NULL GROUP BY ALL),
body_style_c AS (SELECT lower(v) AS k, v FROM body_style_n QUALIFY row_number() OVER (PARTITION BY lower(v) ORDER BY n DESC, v) = 1),
color_n AS (SELECT trim(color) AS v, count(*) AS n FROM vehicle_sales WHERE color IS NOT NULL GROUP BY ALL),
color_c AS (SELECT lower(v) AS k, v FROM color_n QUALIFY row_number() OVER (PARTITION BY lower(v) ORDER BY n DESC, v) = 1)
SELECT sale_id, sale_day, region_c.v AS region, company_c.v AS company, model_c.v AS model, body_style_c.v AS body_style, color_c.v AS color, price
FROM latest
LEFT JOIN region_c ON region_c.k = lower(trim(latest.dealer_region))
LEFT JOIN company_c ON company_c.k = lower(trim(latest.company))
LEFT JOIN model_c ON model_c.k = lower(trim(latest.model))
LEFT JOIN body_style_c ON body_style_c.k = lower(trim(latest.body_style))
LEFT JOIN color_c ON color_c.k = lower(trim(latest.color))
WHERE sale_day IS NOT NULL
