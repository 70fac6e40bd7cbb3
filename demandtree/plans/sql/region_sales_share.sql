SELECT dealer_region AS region, CAST(count(*) AS BIGINT) AS units,
    count(*) / sum(count(*)) OVER () AS share FROM vehicle_sales WHERE dealer_region IS NOT NULL
GROUP BY ALL ORDER BY units DESC, region
