WITH store_rows AS (
    SELECT region_id, r_name, generate_subscripts(stores, 1)::INTEGER AS store_pos,
           unnest(stores) AS store
    FROM region_objects
),
line_rows AS (
    SELECT region_id, store_pos, store.store_id,
           generate_subscripts(store.lines, 1) AS line_pos, unnest(store.lines) AS line
    FROM store_rows
)
SELECT region_id, store_pos, ((line_pos + 99) // 100)::INTEGER AS piece_no, store_id,
       'lines' AS shape, count(*)::INTEGER AS line_count,
       first(line.sale_id ORDER BY line_pos) AS first_sale_id,
       last(line.sale_id ORDER BY line_pos) AS last_sale_id,
       sum(coalesce(line.qty, 0))::BIGINT AS total_qty
FROM line_rows
GROUP BY ALL
UNION ALL
SELECT region_id, store_pos, 1, store.store_id,
       if(store.lines IS NULL, 'null_lines', 'empty_lines'), 0, NULL, NULL, 0
FROM store_rows
WHERE coalesce(len(store.lines), 0) = 0
UNION ALL
SELECT region_id, 0, 1, NULL, if(stores IS NULL, 'null_stores', 'empty_stores'), 0, NULL, NULL, 0
FROM region_objects
WHERE coalesce(len(stores), 0) = 0
