WITH s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d-%m-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END) AS sale_day FROM vehicle_sales),
leaf AS (SELECT coalesce(dealer_region, 'ALL') AS region, coalesce(company, 'ALL') AS company,
    coalesce(model, 'ALL') AS model, coalesce(color, 'ALL') AS color,
    CAST(date_trunc('month', sale_day) AS DATE) AS ds FROM s WHERE sale_day IS NOT NULL),
lv AS (
    SELECT 'region' AS level, region AS region, CAST(NULL AS VARCHAR) AS company, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'company' AS level, CAST(NULL AS VARCHAR) AS region, company AS company, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'region/company' AS level, region AS region, company AS company, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'region/company/model' AS level, region AS region, company AS company, model AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'region/company/model/color' AS level, region AS region, company AS company, model AS model, color AS color, ds FROM leaf)
SELECT level, concat_ws('/', replace(replace(region, '%', '%25'), '/', '%2F'), replace(replace(company, '%', '%25'), '/', '%2F'), replace(replace(model, '%', '%25'), '/', '%2F'), replace(replace(color, '%', '%25'), '/', '%2F')) AS unique_id, region, company, model, color, ds, CAST(count(*) AS BIGINT) AS y
FROM lv GROUP BY ALL
