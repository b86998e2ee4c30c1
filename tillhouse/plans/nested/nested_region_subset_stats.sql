WITH store_rows AS (SELECT region_id, unnest(stores) AS store FROM region_objects),
line_rows AS (SELECT region_id, store.store_id, unnest(store.lines) AS line FROM store_rows)
SELECT avg(line.qty) AS avg_qty, sum(line.prod.unit_price) AS sum_price
FROM line_rows
WHERE region_id IN (1, 2, 3)
