WITH store_rows AS (SELECT region_id, unnest(stores) AS store FROM region_objects),
line_rows AS (SELECT region_id, store.store_id, unnest(store.lines) AS line FROM store_rows)
SELECT region_id, 'REG-' || lpad(region_id::VARCHAR, 3, '0') AS region_label,
       sum(coalesce(line.prod.unit_price::DECIMAL(38, 2) * line.qty, 0)) AS total_value,
       sum(coalesce(line.qty, 0))::BIGINT AS total_qty
FROM region_objects
LEFT JOIN line_rows USING (region_id)
GROUP BY region_id
