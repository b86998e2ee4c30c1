WITH store_rows AS (SELECT region_id, unnest(stores) AS store FROM region_objects),
line_rows AS (SELECT region_id, store.store_id, unnest(store.lines) AS line FROM store_rows)
SELECT sum(line.qty)::BIGINT AS total_qty
FROM line_rows
WHERE line.sale_date >= DATE '2019-03-01' AND line.sale_date < DATE '2019-05-01'
  AND coalesce(line.prod.unit_price::DECIMAL(38, 2) * line.qty, 0) >= 0
