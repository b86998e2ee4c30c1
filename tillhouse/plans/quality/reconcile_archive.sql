WITH store_rows AS (
    SELECT region_id, generate_subscripts(stores, 1)::INTEGER AS store_pos, unnest(stores) AS store
    FROM region_objects
),
line_rows AS (
    SELECT region_id, store_pos, store.store_id,
           generate_subscripts(store.lines, 1)::INTEGER AS line_pos, unnest(store.lines) AS line
    FROM store_rows
)
SELECT line_rows.region_id, store_pos, line_pos, flat.sale_id,
       concat_ws(',',
           if(line_rows.region_id <> flat.region_id, 'region_id', NULL),
           if(line_rows.store_id IS DISTINCT FROM flat.store_id, 'store_id', NULL),
           if(line.prod.product_id IS DISTINCT FROM flat.product_id, 'product_id', NULL),
           if(line.prod.p_name IS DISTINCT FROM flat.p_name, 'p_name', NULL),
           if(line.prod.unit_price IS DISTINCT FROM flat.unit_price, 'unit_price', NULL),
           if(line.qty IS DISTINCT FROM flat.qty, 'qty', NULL),
           if(line.sale_date IS DISTINCT FROM flat.sale_date, 'sale_date', NULL)) AS differences
FROM line_rows
JOIN (
    SELECT DISTINCT *
    FROM snow_sale
    JOIN snow_product USING (product_id)
    JOIN snow_store USING (store_id)
    JOIN snow_region USING (region_id)
) AS flat ON flat.sale_id = line.sale_id
WHERE differences <> ''
