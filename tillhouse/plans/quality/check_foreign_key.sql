WITH orphans(table_name, column_name, missing_value, parent_table) AS (
    SELECT 'fact_sales', 'calendar_id', calendar_id, 'dim_calendar'
    FROM fact_sales ANTI JOIN dim_calendar USING (calendar_id)
    UNION ALL
    SELECT 'fact_sales', 'product_id', product_id, 'dim_product'
    FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_sales', 'store_id', store_id, 'dim_store'
    FROM fact_sales ANTI JOIN dim_store USING (store_id)
    UNION ALL
    SELECT 'snow_store', 'region_id', region_id, 'snow_region'
    FROM snow_store ANTI JOIN snow_region USING (region_id)
    UNION ALL
    SELECT 'snow_sale', 'store_id', store_id, 'snow_store'
    FROM snow_sale ANTI JOIN snow_store USING (store_id)
    UNION ALL
    SELECT 'snow_sale', 'product_id', product_id, 'snow_product'
    FROM snow_sale ANTI JOIN snow_product USING (product_id)
)
SELECT *, count(*) AS row_count
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
