SELECT level, region, company, model, color FROM (SELECT * FROM (
  SELECT DISTINCT 1 AS d, 'region' AS level, dealer_region AS region, CAST(NULL AS VARCHAR) AS company, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS color FROM vehicle_sales WHERE dealer_region IS NOT NULL
  UNION ALL SELECT DISTINCT 2, 'region/company', dealer_region, company, NULL, NULL FROM vehicle_sales WHERE dealer_region IS NOT NULL AND company IS NOT NULL
  UNION ALL SELECT DISTINCT 3, 'region/company/model', dealer_region, company, model, NULL FROM vehicle_sales WHERE dealer_region IS NOT NULL AND company IS NOT NULL AND model IS NOT NULL
  UNION ALL SELECT DISTINCT 4, 'region/company/model/color', dealer_region, company, model, color FROM vehicle_sales WHERE dealer_region IS NOT NULL AND company IS NOT NULL AND model IS NOT NULL AND color IS NOT NULL)
ORDER BY d, region COLLATE "C", company COLLATE "C", model COLLATE "C", color COLLATE "C")
