WITH store_rows AS (
    SELECT region_id, r_name, generate_subscripts(stores, 1)::INTEGER AS store_pos,
           unnest(stores) AS store
    FROM region_objects
),
line_rows AS (SELECT region_id, store_pos, unnest(store.lines) AS line FROM store_rows),
priced AS (
    SELECT region_id, store_pos, true AS is_line, line.qty::DECIMAL(38, 0) AS qty,
           line.prod.unit_price AS old_price,
           if(product_id IS NULL, old_price, snow_product.unit_price) AS new_price
    FROM line_rows
    LEFT JOIN snow_product ON snow_product.product_id = line.prod.product_id
)
SELECT region_id, store_pos, store.store_id, count(is_line) AS line_count,
       count(*) FILTER (old_price IS DISTINCT FROM new_price) AS repriced_lines,
       coalesce(sum(old_price * qty), 0) AS value_before,
       coalesce(sum(new_price * qty), 0) AS value_after
FROM store_rows
LEFT JOIN priced USING (region_id, store_pos)
GROUP BY ALL
