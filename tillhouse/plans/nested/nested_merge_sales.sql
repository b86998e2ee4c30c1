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
)
SELECT *, 'kept' AS origin FROM archived ANTI JOIN incoming USING (sale_id)
UNION ALL
SELECT *, 'updated' FROM incoming SEMI JOIN archived USING (sale_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN archived USING (sale_id)
