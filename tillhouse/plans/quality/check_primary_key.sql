WITH keyed(table_name, key_value, content) AS (
    SELECT 'dim_calendar', calendar_id, to_json(t) FROM dim_calendar AS t
    UNION ALL
    SELECT 'dim_product', product_id, to_json(t) FROM dim_product AS t
    UNION ALL
    SELECT 'dim_store', store_id, to_json(t) FROM dim_store AS t
    UNION ALL
    SELECT 'fact_sales', sale_id, to_json(t) FROM fact_sales AS t
    UNION ALL
    SELECT 'snow_region', region_id, to_json(t) FROM snow_region AS t
    UNION ALL
    SELECT 'snow_store', store_id, to_json(t) FROM snow_store AS t
    UNION ALL
    SELECT 'snow_product', product_id, to_json(t) FROM snow_product AS t
    UNION ALL
    SELECT 'snow_sale', sale_id, to_json(t) FROM snow_sale AS t
    UNION ALL
    SELECT 'region_objects', region_id, to_json(t) FROM region_objects AS t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS version_count
FROM keyed
GROUP BY ALL
HAVING row_count > 1 OR key_value IS NULL
