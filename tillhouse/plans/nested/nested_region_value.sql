WITH store_rows AS (SELECT region_id, unnest(stores) AS store FROM region_objects),
line_rows AS (SELECT region_id, store.store_id, unnest(store.lines) AS line FROM store_rows)
SELECT region_id, sum(coalesce(line.prod.unit_price::DECIMAL(38, 2) * line.qty, 0)) AS total_value
FROM line_rows
GROUP BY region_id
