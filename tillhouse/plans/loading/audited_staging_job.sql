WITH judged(table_name, has_null, out_of_range) AS (
    SELECT 'dim_calendar',
           calendar_id IS NULL OR full_date IS NULL OR year_no IS NULL OR quarter_no IS NULL
               OR month_no IS NULL OR day_no IS NULL,
           quarter_no NOT BETWEEN 1 AND 4 OR month_no NOT BETWEEN 1 AND 12
               OR day_no NOT BETWEEN 1 AND 31
    FROM dim_calendar
    UNION ALL
    SELECT 'dim_product',
           product_id IS NULL OR product_name IS NULL OR category_name IS NULL
               OR subcategory_name IS NULL OR brand_name IS NULL,
           false
    FROM dim_product
    UNION ALL
    SELECT 'dim_store',
           store_id IS NULL OR store_name IS NULL OR city_name IS NULL OR region_name IS NULL
               OR country_name IS NULL,
           false
    FROM dim_store
    UNION ALL
    SELECT 'fact_sales',
           sale_id IS NULL OR calendar_id IS NULL OR product_id IS NULL OR store_id IS NULL
               OR quantity_sold IS NULL OR unit_price IS NULL OR line_amount IS NULL,
           quantity_sold < 0 OR unit_price < 0 OR discount_pct NOT BETWEEN 0 AND 100
    FROM fact_sales
    UNION ALL
    SELECT 'snow_region', region_id IS NULL OR r_name IS NULL, false FROM snow_region
    UNION ALL
    SELECT 'snow_store', store_id IS NULL OR region_id IS NULL OR s_name IS NULL, false
    FROM snow_store
    UNION ALL
    SELECT 'snow_product', product_id IS NULL OR p_name IS NULL OR unit_price IS NULL, unit_price < 0
    FROM snow_product
    UNION ALL
    SELECT 'snow_sale',
           sale_id IS NULL OR store_id IS NULL OR product_id IS NULL OR qty IS NULL
               OR sale_date IS NULL,
           qty < 1
    FROM snow_sale
), counted AS (
    SELECT table_name, count(has_null) AS row_count,
           count(*) FILTER (has_null) AS null_rows,
           count(*) FILTER (out_of_range) AS range_rows,
           count(*) FILTER (has_null OR out_of_range) AS faulty_rows
    FROM (VALUES ('dim_calendar'), ('dim_product'), ('dim_store'), ('fact_sales'),
                 ('snow_region'), ('snow_store'), ('snow_product'), ('snow_sale')) AS t(table_name)
    LEFT JOIN judged USING (table_name)
    GROUP BY table_name
)
SELECT *, 80 * faulty_rows <= row_count AS released,
       CASE WHEN 80 * faulty_rows <= row_count THEN row_count ELSE 0 END AS released_rows
FROM counted
