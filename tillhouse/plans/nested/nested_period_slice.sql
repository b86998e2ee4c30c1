WITH store_rows AS (
    SELECT region_id, r_name, generate_subscripts(stores, 1)::INTEGER AS store_pos,
           unnest(stores) AS store
    FROM region_objects
),
sliced AS (
    SELECT region_id, store_pos, store.store_id,
           [l FOR l IN store.lines
            IF l.sale_date >= DATE '2019-03-01' AND l.sale_date < DATE '2019-05-01'] AS kept
    FROM store_rows
)
SELECT region_id, store_pos, store_id, len(kept)::INTEGER AS kept_lines,
       kept[1].sale_id AS first_sale_id, kept[-1].sale_id AS last_sale_id,
       coalesce(list_sum([l.prod.unit_price::DECIMAL(38, 2) * l.qty FOR l IN kept]), 0)
           AS kept_value
FROM sliced
