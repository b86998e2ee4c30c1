-- Dimension keys are unique in the extracts, so only sales can repeat or conflict.
WITH days AS (
    SELECT *,
           CASE WHEN full_date IS NULL OR list_count([year_no, quarter_no, month_no, day_no]) < 4
                    THEN 'not_null'
                WHEN abs(calendar_id::HUGEINT) > 9999999999 OR abs(year_no::BIGINT) > 9999
                  OR abs(quarter_no::BIGINT) > 9 OR abs(month_no::BIGINT) > 99
                  OR abs(day_no::BIGINT) > 99 OR abs(iso_week_no::BIGINT) > 99 THEN 'width'
                WHEN quarter_no NOT BETWEEN 1 AND 4 OR month_no NOT BETWEEN 1 AND 12
                  OR day_no NOT BETWEEN 1 AND 31 THEN 'range'
                ELSE 'loaded'
           END AS outcome
    FROM dim_calendar
),
products AS (
    SELECT *,
           CASE WHEN list_count([product_name, category_name, subcategory_name, brand_name]) < 4
                    THEN 'not_null'
                WHEN abs(product_id::HUGEINT) > 9999999999 OR length(product_name) > 120
                  OR length(category_name) > 80 OR length(subcategory_name) > 80
                  OR length(brand_name) > 80 OR length(sku_code) > 40 THEN 'width'
                ELSE 'loaded'
           END AS outcome
    FROM dim_product
),
stores AS (
    SELECT *,
           CASE WHEN list_count([store_name, city_name, region_name, country_name]) < 4
                    THEN 'not_null'
                WHEN abs(store_id::HUGEINT) > 9999999999 OR length(store_name) > 120
                  OR length(city_name) > 80 OR length(region_name) > 80
                  OR length(country_name) > 80 OR length(store_type) > 40 THEN 'width'
                ELSE 'loaded'
           END AS outcome
    FROM dim_store
),
sales AS (
    SELECT *,
           CASE WHEN list_count([sale_id, calendar_id, product_id, store_id, quantity_sold]) < 5
                  OR unit_price IS NULL OR line_amount IS NULL THEN 'not_null'
                WHEN abs(sale_id::HUGEINT) > 999999999999 OR abs(calendar_id::HUGEINT) > 9999999999
                  OR abs(product_id::HUGEINT) > 9999999999 OR abs(store_id::HUGEINT) > 9999999999
                  OR abs(quantity_sold::BIGINT) > 99999999 THEN 'width'
                WHEN quantity_sold < 0 OR unit_price < 0 OR discount_pct NOT BETWEEN 0 AND 100
                    THEN 'range'
                WHEN count(*) OVER (PARTITION BY sale_id) > 1 THEN 'primary_key'
                WHEN calendar_id NOT IN (SELECT calendar_id FROM days WHERE outcome = 'loaded')
                  OR product_id NOT IN (SELECT product_id FROM products WHERE outcome = 'loaded')
                  OR store_id NOT IN (SELECT store_id FROM stores WHERE outcome = 'loaded')
                    THEN 'foreign_key'
                ELSE 'loaded'
           END AS outcome
    FROM (SELECT *, count(*) AS copies FROM fact_sales GROUP BY ALL)
)
SELECT 'fact_sales' AS table_name, sale_id AS row_key, outcome, copies FROM sales
UNION ALL
SELECT 'dim_calendar', calendar_id, outcome, 1 FROM days
UNION ALL
SELECT 'dim_product', product_id, outcome, 1 FROM products
UNION ALL
SELECT 'dim_store', store_id, outcome, 1 FROM stores
