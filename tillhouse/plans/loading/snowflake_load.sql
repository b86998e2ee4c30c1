WITH regions AS (
    SELECT *,
           CASE WHEN r_name IS NULL THEN 'not_null'
                WHEN abs(region_id::HUGEINT) > 999999 OR length(r_name) > 120 THEN 'width'
                ELSE 'loaded'
           END AS outcome
    FROM snow_region
),
stores AS (
    SELECT *,
           CASE WHEN region_id IS NULL OR s_name IS NULL THEN 'not_null'
                WHEN abs(store_id::HUGEINT) > 99999999 OR abs(region_id::HUGEINT) > 999999
                  OR length(s_name) > 160 THEN 'width'
                WHEN region_id NOT IN (SELECT region_id FROM regions WHERE outcome = 'loaded')
                    THEN 'foreign_key'
                ELSE 'loaded'
           END AS outcome
    FROM snow_store
),
products AS (
    SELECT *,
           CASE WHEN p_name IS NULL OR unit_price IS NULL THEN 'not_null'
                WHEN abs(product_id::HUGEINT) > 9999999999 OR length(p_name) > 200 THEN 'width'
                WHEN unit_price < 0 THEN 'range'
                ELSE 'loaded'
           END AS outcome
    FROM snow_product
),
sales AS (
    SELECT *,
           CASE WHEN list_count([store_id, product_id, qty]) < 3 OR sale_date IS NULL
                    THEN 'not_null'
                WHEN abs(sale_id::HUGEINT) > 999999999999 OR abs(store_id::HUGEINT) > 99999999
                  OR abs(product_id::HUGEINT) > 9999999999 OR abs(qty::BIGINT) > 99999999
                    THEN 'width'
                WHEN qty < 1 THEN 'range'
                WHEN store_id NOT IN (SELECT store_id FROM stores WHERE outcome = 'loaded')
                  OR product_id NOT IN (SELECT product_id FROM products WHERE outcome = 'loaded')
                    THEN 'foreign_key'
                ELSE 'loaded'
           END AS outcome
    FROM (SELECT *, count(*) AS copies FROM snow_sale GROUP BY ALL)
)
SELECT 'snow_sale' AS table_name, sale_id AS row_key, outcome, copies FROM sales
UNION ALL
SELECT 'snow_region', region_id, outcome, 1 FROM regions
UNION ALL
SELECT 'snow_store', store_id, outcome, 1 FROM stores
UNION ALL
SELECT 'snow_product', product_id, outcome, 1 FROM products
