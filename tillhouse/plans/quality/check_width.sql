WITH cells(table_name, row_key, column_name, content) AS (
    SELECT 'dim_calendar', * FROM (SELECT calendar_id AS k, COLUMNS(*)::VARCHAR FROM dim_calendar)
    UNPIVOT (content FOR name IN (* EXCLUDE (k)))
    UNION ALL
    SELECT 'dim_product', * FROM (SELECT product_id AS k, COLUMNS(*)::VARCHAR FROM dim_product)
    UNPIVOT (content FOR name IN (* EXCLUDE (k)))
    UNION ALL
    SELECT 'dim_store', * FROM (SELECT store_id AS k, COLUMNS(*)::VARCHAR FROM dim_store)
    UNPIVOT (content FOR name IN (* EXCLUDE (k)))
    UNION ALL
    SELECT 'fact_sales', * FROM (SELECT sale_id AS k, COLUMNS(*)::VARCHAR FROM fact_sales)
    UNPIVOT (content FOR name IN (* EXCLUDE (k)))
    UNION ALL
    SELECT 'snow_region', * FROM (SELECT region_id AS k, COLUMNS(*)::VARCHAR FROM snow_region)
    UNPIVOT (content FOR name IN (* EXCLUDE (k)))
    UNION ALL
    SELECT 'snow_store', * FROM (SELECT store_id AS k, COLUMNS(*)::VARCHAR FROM snow_store)
    UNPIVOT (content FOR name IN (* EXCLUDE (k)))
    UNION ALL
    SELECT 'snow_product', * FROM (SELECT product_id AS k, COLUMNS(*)::VARCHAR FROM snow_product)
    UNPIVOT (content FOR name IN (* EXCLUDE (k)))
    UNION ALL
    SELECT 'snow_sale', * FROM (SELECT sale_id AS k, COLUMNS(*)::VARCHAR FROM snow_sale)
    UNPIVOT (content FOR name IN (* EXCLUDE (k)))
),
widths AS (
    SELECT table_name, column_name, row_key,
           CASE WHEN column_name = 'quarter_no' THEN 1
                WHEN column_name IN ('month_no', 'day_no', 'iso_week_no') THEN 2
                WHEN column_name = 'year_no' THEN 4
                WHEN column_name = 'region_id' THEN 6
                WHEN column_name IN ('quantity_sold', 'qty') THEN 8
                WHEN column_name = 'store_id' AND table_name LIKE 'snow%' THEN 8
                WHEN column_name IN ('store_id', 'calendar_id', 'product_id') THEN 10
                WHEN column_name = 'sale_id' THEN 12
                WHEN column_name IN ('sku_code', 'store_type') THEN 40
                WHEN column_name IN ('product_name', 'store_name', 'r_name') THEN 120
                WHEN column_name = 's_name' THEN 160
                WHEN column_name = 'p_name' THEN 200
                WHEN column_name LIKE '%name' THEN 80
           END AS declared_width,
           length(if(regexp_matches(column_name, 'name|code|type'), content, ltrim(content, '-')))
               ::INTEGER AS actual_width
    FROM cells
)
SELECT * FROM widths WHERE actual_width > declared_width
