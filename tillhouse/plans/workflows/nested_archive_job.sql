WITH store_rows AS (SELECT region_id, unnest(stores) AS store FROM region_objects),
line_rows AS (SELECT region_id, store.store_id, unnest(store.lines) AS line FROM store_rows),
archived AS (
    SELECT region_id, store_id, line.sale_id, line.qty, line.sale_date,
           line.prod.product_id, line.prod.unit_price
    FROM line_rows
),
incoming AS (
    SELECT DISTINCT region_id, store_id, sale_id, qty, sale_date, product_id, unit_price
    FROM snow_sale
    JOIN snow_product USING (product_id)
    JOIN snow_store USING (store_id)
    JOIN snow_region USING (region_id)
),
merged AS (FROM archived ANTI JOIN incoming USING (sale_id) UNION ALL FROM incoming),
in_stores AS (
    SELECT region_id, store_id, 1 AS line, qty,
           qty::DECIMAL(38, 0) * if(listed.product_id IS NULL, merged.unit_price, listed.unit_price)
               AS value
    FROM merged
    LEFT JOIN snow_product AS listed ON listed.product_id = merged.product_id
    UNION ALL BY NAME
    SELECT region_id, store.store_id FROM store_rows
),
levels AS (
    SELECT 2 AS depth, * FROM in_stores
    UNION ALL BY NAME
    SELECT 1 AS depth, * FROM in_stores
    UNION ALL BY NAME
    SELECT 1 AS depth, region_id FROM region_objects
)
SELECT depth, region_id, if(depth = 2, store_id, NULL) AS store_id,
       count(DISTINCT store_id) AS store_count, count(line) AS line_count,
       coalesce(sum(qty), 0)::BIGINT AS total_qty,
       coalesce(sum(value), 0)::DECIMAL(38, 2) AS total_value
FROM levels
GROUP BY ALL
