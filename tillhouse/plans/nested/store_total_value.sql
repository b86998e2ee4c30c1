WITH store_rows AS (
    SELECT region_id, r_name, generate_subscripts(stores, 1)::INTEGER AS store_pos,
           unnest(stores) AS store
    FROM region_objects
)
SELECT region_id, store_pos, store.store_id, coalesce(len(store.lines), 0) AS line_count,
       coalesce(list_sum([l.prod.unit_price::DECIMAL(38, 2) * l.qty FOR l IN store.lines]), 0)
           AS total_value
FROM store_rows
