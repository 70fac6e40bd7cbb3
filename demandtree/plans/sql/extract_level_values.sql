WITH s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d-%m-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END) AS sale_day FROM vehicle_sales),
leaf AS (SELECT coalesce(dealer_region, 'ALL') AS region, coalesce(company, 'ALL') AS company,
    coalesce(body_style, 'ALL') AS body_style, coalesce(model, 'ALL') AS model, coalesce(color, 'ALL') AS color,
    CAST(date_trunc('month', sale_day) AS DATE) AS ds FROM s WHERE sale_day IS NOT NULL),
lv AS (
    SELECT 'region' AS level, region AS region, CAST(NULL AS VARCHAR) AS company, CAST(NULL AS VARCHAR) AS body_style, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'company' AS level, CAST(NULL AS VARCHAR) AS region, company AS company, CAST(NULL AS VARCHAR) AS body_style, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'body_style' AS level, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS company, body_style AS body_style, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'model' AS level, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS company, CAST(NULL AS VARCHAR) AS body_style, model AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'color' AS level, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS company, CAST(NULL AS VARCHAR) AS body_style, CAST(NULL AS VARCHAR) AS model, color AS color, ds FROM leaf
    UNION ALL
    SELECT 'region/company' AS level, region AS region, company AS company, CAST(NULL AS VARCHAR) AS body_style, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'region/company/body_style' AS level, region AS region, company AS company, body_style AS body_style, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'region/company/body_style/model' AS level, region AS region, company AS company, body_style AS body_style, model AS model, CAST(NULL AS VARCHAR) AS color, ds FROM leaf
    UNION ALL
    SELECT 'region/company/body_style/model/color' AS level, region AS region, company AS company, body_style AS body_style, model AS model, color AS color, ds FROM leaf),
panel AS (SELECT level, concat_ws('/', 'Region/' || replace(replace(region, '%', '%25'), '/', '%2F'), 'Company/' || replace(replace(company, '%', '%25'), '/', '%2F'), 'BodyStyle/' || replace(replace(body_style, '%', '%25'), '/', '%2F'), 'Model/' || replace(replace(model, '%', '%25'), '/', '%2F'), 'Color/' || replace(replace(color, '%', '%25'), '/', '%2F')) AS unique_id, ds, CAST(count(*) AS BIGINT) AS y FROM lv GROUP BY ALL),
ids AS (SELECT DISTINCT unique_id, string_split(unique_id, '/') AS p FROM panel)
SELECT unique_id,
    CASE WHEN list_position(p, 'Region') IS NOT NULL AND list_position(p, 'Region') < len(p)
        THEN replace(replace(p[list_position(p, 'Region') + 1], '%2F', '/'), '%25', '%') END AS region,
    CASE WHEN list_position(p, 'Company') IS NOT NULL AND list_position(p, 'Company') < len(p)
        THEN replace(replace(p[list_position(p, 'Company') + 1], '%2F', '/'), '%25', '%') END AS company,
    CASE WHEN list_position(p, 'BodyStyle') IS NOT NULL AND list_position(p, 'BodyStyle') < len(p)
        THEN replace(replace(p[list_position(p, 'BodyStyle') + 1], '%2F', '/'), '%25', '%') END AS body_style,
    CASE WHEN list_position(p, 'Model') IS NOT NULL AND list_position(p, 'Model') < len(p)
        THEN replace(replace(p[list_position(p, 'Model') + 1], '%2F', '/'), '%25', '%') END AS model,
    CASE WHEN list_position(p, 'Color') IS NOT NULL AND list_position(p, 'Color') < len(p)
        THEN replace(replace(p[list_position(p, 'Color') + 1], '%2F', '/'), '%25', '%') END AS color
FROM ids
