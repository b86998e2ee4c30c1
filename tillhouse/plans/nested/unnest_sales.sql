WITH store_rows AS (
    SELECT region_id, r_name, generate_subscripts(stores, 1)::INTEGER AS store_pos,
           unnest(stores) AS store
    FROM region_objects
),
line_rows AS (
    SELECT region_id, r_name, store_pos, store.store_id, store.s_name,
           generate_subscripts(store.lines, 1)::INTEGER AS line_pos, unnest(store.lines) AS line
    FROM store_rows
)
SELECT * EXCLUDE (line), line.sale_id, line.qty, line.sale_date,
       line.prod.product_id, line.prod.p_name, line.prod.unit_price,
       coalesce(line.prod.unit_price::DECIMAL(38, 2) * line.qty, 0) AS line_value
FROM line_rows
