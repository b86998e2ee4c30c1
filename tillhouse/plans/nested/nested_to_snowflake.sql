WITH store_rows AS (
    SELECT region_id, generate_subscripts(stores, 1)::INTEGER AS store_pos, unnest(stores) AS store
    FROM region_objects
),
line_rows AS (
    SELECT region_id, store_pos, store.store_id,
           generate_subscripts(store.lines, 1)::INTEGER AS line_pos, unnest(store.lines) AS line
    FROM store_rows
),
candidates AS (
    SELECT 'snow_region' AS table_name, region_id AS row_key, r_name AS name, region_id
    FROM region_objects
    UNION ALL BY NAME
    SELECT 'snow_store' AS table_name, store.store_id AS row_key, store.s_name AS name,
           region_id AS parent_id, region_id, store_pos
    FROM store_rows
    UNION ALL BY NAME
    SELECT 'snow_sale' AS table_name, line.sale_id AS row_key, store_id AS parent_id,
           line.prod.product_id, line.qty, line.sale_date, region_id, store_pos, line_pos
    FROM line_rows
    UNION ALL BY NAME
    SELECT 'snow_product' AS table_name, line.prod.product_id AS row_key, line.prod.p_name AS name,
           line.prod.unit_price, line.sale_date AS copied_on, region_id, store_pos, line_pos
    FROM line_rows
)
SELECT table_name, row_key, name, parent_id, product_id, qty, sale_date, unit_price,
       count(*) OVER same_key AS occurrences
FROM candidates
WHERE row_key IS NOT NULL
WINDOW same_key AS (PARTITION BY table_name, row_key)
QUALIFY row_number()
    OVER (same_key ORDER BY copied_on DESC NULLS LAST, region_id, store_pos, line_pos) = 1
