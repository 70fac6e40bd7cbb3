WITH n AS (SELECT DISTINCT level, unique_id, string_split(unique_id, '/') AS p FROM node_forecasts)
SELECT level, unique_id,
    CASE WHEN level = 'region' THEN replace(replace(p[1], '%2F', '/'), '%25', '%') WHEN level = 'region/company' THEN replace(replace(p[1], '%2F', '/'), '%25', '%') WHEN level = 'region/company/model' THEN replace(replace(p[1], '%2F', '/'), '%25', '%') WHEN level = 'region/company/model/color' THEN replace(replace(p[1], '%2F', '/'), '%25', '%') END AS region,
    CASE WHEN level = 'company' THEN replace(replace(p[1], '%2F', '/'), '%25', '%') WHEN level = 'region/company' THEN replace(replace(p[2], '%2F', '/'), '%25', '%') WHEN level = 'region/company/model' THEN replace(replace(p[2], '%2F', '/'), '%25', '%') WHEN level = 'region/company/model/color' THEN replace(replace(p[2], '%2F', '/'), '%25', '%') END AS company,
    CASE WHEN level = 'region/company/model' THEN replace(replace(p[3], '%2F', '/'), '%25', '%') WHEN level = 'region/company/model/color' THEN replace(replace(p[3], '%2F', '/'), '%25', '%') END AS model,
    CASE WHEN level = 'region/company/model/color' THEN replace(replace(p[4], '%2F', '/'), '%25', '%') END AS color
FROM n
