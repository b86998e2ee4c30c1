WITH stores AS (
    SELECT *, count(*) OVER (PARTITION BY region_id) AS siblings,
           row_number() OVER (PARTITION BY region_id ORDER BY store_id) AS store_pos
    FROM snow_store
),
lines AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS siblings,
           row_number() OVER (PARTITION BY store_id ORDER BY sale_id) AS line_pos
    FROM snow_sale
    JOIN snow_product USING (product_id)
)
SELECT region_id, r_name, coalesce(stores.siblings, 0) AS store_count, store_pos, store_id, s_name,
       CASE WHEN store_id IS NOT NULL THEN coalesce(lines.siblings, 0) END AS line_count,
       line_pos, sale_id, qty, sale_date, product_id, p_name, unit_price
FROM snow_region
LEFT JOIN stores USING (region_id)
LEFT JOIN lines USING (store_id)
