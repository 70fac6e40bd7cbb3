SELECT CAST(count(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) AS sale_id,
    CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS sale_date,
    CAST(count(*) FILTER (WHERE dealer_region IS NULL) AS BIGINT) AS dealer_region,
    CAST(count(*) FILTER (WHERE dealer_name IS NULL) AS BIGINT) AS dealer_name,
    CAST(count(*) FILTER (WHERE company IS NULL) AS BIGINT) AS company,
    CAST(count(*) FILTER (WHERE model IS NULL) AS BIGINT) AS model,
    CAST(count(*) FILTER (WHERE body_style IS NULL) AS BIGINT) AS body_style,
    CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS color,
    CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS price,
    CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS loaded_at
FROM vehicle_sales
