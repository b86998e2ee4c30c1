SELECT region_id, sum(coalesce(unit_price::DECIMAL(38, 2) * qty, 0)) AS total_value
FROM snow_sale
JOIN snow_product USING (product_id)
JOIN snow_store USING (store_id)
JOIN snow_region USING (region_id)
GROUP BY region_id
