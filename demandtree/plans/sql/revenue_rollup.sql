WITH r AS (SELECT * FROM vehicle_sales WHERE price IS NOT NULL AND dealer_region IS NOT NULL
    AND company IS NOT NULL AND body_style IS NOT NULL)
SELECT 'region' AS level, dealer_region AS region, CAST(NULL AS VARCHAR) AS company, CAST(NULL AS VARCHAR) AS body_style,
    CAST(sum(price) AS DECIMAL(22,2)) AS revenue, CAST(sum(price * price) AS DOUBLE) / CAST(sum(price) AS DOUBLE) AS weighted_price FROM r GROUP BY 1, 2
UNION ALL SELECT 'region/company', dealer_region, company, NULL, sum(price), CAST(sum(price * price) AS DOUBLE) / CAST(sum(price) AS DOUBLE) FROM r GROUP BY 1, 2, 3
UNION ALL SELECT 'region/company/body_style', dealer_region, company, body_style, sum(price), CAST(sum(price * price) AS DOUBLE) / CAST(sum(price) AS DOUBLE) FROM r GROUP BY 1, 2, 3, 4
