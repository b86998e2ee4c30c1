WITH store_rows AS (SELECT unnest(stores) AS store FROM region_objects)
SELECT 'region_objects' AS table_name, count(*) AS row_count FROM region_objects
UNION ALL
SELECT 'region_objects.stores', count(*) FROM store_rows
UNION ALL
SELECT 'region_objects.lines', count(*) FROM (SELECT unnest(store.lines) FROM store_rows)
UNION ALL
SELECT 'dim_calendar', count(*) FROM dim_calendar
UNION ALL
SELECT 'dim_product', count(*) FROM dim_product
UNION ALL
SELECT 'dim_store', count(*) FROM dim_store
UNION ALL
SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL
SELECT 'snow_region', count(*) FROM snow_region
UNION ALL
SELECT 'snow_store', count(*) FROM snow_store
UNION ALL
SELECT 'snow_product', count(*) FROM snow_product
UNION ALL
SELECT 'snow_sale', count(*) FROM snow_sale
