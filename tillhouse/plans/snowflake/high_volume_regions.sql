SELECT region_id, sum(qty)::BIGINT AS total_qty
FROM snow_sale
JOIN snow_product USING (product_id)
JOIN snow_store USING (store_id)
JOIN snow_region USING (region_id)
GROUP BY region_id
HAVING total_qty > 15000
