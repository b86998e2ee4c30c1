WITH store_rows AS (SELECT region_id, unnest(stores) AS store FROM region_objects),
line_rows AS (SELECT region_id, store.store_id, unnest(store.lines) AS line FROM store_rows)
SELECT 'REG-' || lpad(region_id::VARCHAR, 3, '0') AS region_label, count(*) AS line_count, region_id
FROM line_rows
GROUP BY region_id
