WITH store_rows AS (SELECT region_id, unnest(stores) AS store FROM region_objects),
line_rows AS (SELECT region_id, store.store_id, unnest(store.lines) AS line FROM store_rows)
SELECT region_id, sum(line.qty)::BIGINT AS total_qty,
       sum(coalesce(line.qty, 0))::BIGINT AS folded_qty
FROM line_rows
GROUP BY region_id
HAVING total_qty > 15000
