SELECT 'REG-' || lpad(region_id::VARCHAR, 3, '0') AS region_label, count(*) AS line_count
FROM snow_sale
JOIN snow_product USING (product_id)
JOIN snow_store USING (store_id)
JOIN snow_region USING (region_id)
GROUP BY region_id
