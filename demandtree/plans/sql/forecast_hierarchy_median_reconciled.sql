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
    SELECT 'region/company/model/color' AS level, region AS region, company AS company, model AS model, color AS color, ds FROM leaf),
nd AS (SELECT DISTINCT level, concat_ws('/', replace(replace(region, '%', '%25'), '/', '%2F'), replace(replace(company, '%', '%25'), '/', '%2F'), replace(replace(model, '%', '%25'), '/', '%2F'), replace(replace(color, '%', '%25'), '/', '%2F')) AS unique_id, region, company, model, color FROM lv),
panel AS (SELECT level, concat_ws('/', replace(replace(region, '%', '%25'), '/', '%2F'), replace(replace(company, '%', '%25'), '/', '%2F'), replace(replace(model, '%', '%25'), '/', '%2F'), replace(replace(color, '%', '%25'), '/', '%2F')) AS unique_id, ds, CAST(count(*) AS BIGINT) AS y FROM lv GROUP BY ALL),
last AS (SELECT max(ds) AS l FROM panel),
nodes AS (SELECT DISTINCT level, unique_id FROM panel),
recent AS (SELECT p.level, p.unique_id, p.y, CAST(datediff('month', p.ds, l) AS INTEGER) AS back FROM panel p, last
           WHERE p.ds <= l AND p.ds > l - INTERVAL 12 MONTH),
horizon AS (SELECT n.level, n.unique_id, k, CAST(l + to_months(CAST(k AS INTEGER)) AS DATE) AS ds
            FROM nodes n, last, range(1, 13) t(k)),
med AS (SELECT n.level, n.unique_id,
      (list_sort(list_concat(coalesce(list(CAST(r.y AS DOUBLE)) FILTER (WHERE r.y IS NOT NULL), []),
                             list_resize([]::DOUBLE[], 12 - count(r.y), 0.0)))[6] +
       list_sort(list_concat(coalesce(list(CAST(r.y AS DOUBLE)) FILTER (WHERE r.y IS NOT NULL), []),
                             list_resize([]::DOUBLE[], 12 - count(r.y), 0.0)))[7]) / 2.0 AS yhat
      FROM nodes n LEFT JOIN recent r USING (level, unique_id) GROUP BY ALL),
base AS (SELECT h.level, h.unique_id, h.ds, med.yhat FROM horizon h JOIN med USING (level, unique_id)),
rec AS (SELECT b.level, b.unique_id, b.ds, b.yhat, (
    SELECT sum(lf.yhat) FROM base lf JOIN nd ln ON ln.level = lf.level AND ln.unique_id = lf.unique_id
    WHERE lf.level = 'region/company/model/color' AND lf.ds = b.ds
      AND (nb.region IS NULL OR ln.region = nb.region) AND (nb.company IS NULL OR ln.company = nb.company)
      AND (nb.model IS NULL OR ln.model = nb.model) AND (nb.color IS NULL OR ln.color = nb.color)) AS yhat_reconciled
  FROM base b JOIN nd nb ON nb.level = b.level AND nb.unique_id = b.unique_id)
SELECT level, unique_id, ds, yhat, yhat_reconciled FROM rec
