SELECT avg(qty) AS avg_qty, sum(unit_price) AS sum_price
FROM snow_sale
JOIN snow_product USING (product_id)
JOIN snow_store USING (store_id)
JOIN snow_region USING (region_id)
WHERE region_id IN (1, 2, 3)
