SELECT sale_id, region_id,
       'REG-' || lpad(coalesce(region_id, 0)::VARCHAR, 3, '0') AS region_label,
       coalesce(unit_price::DECIMAL(38, 2) * qty, 0) AS line_value
FROM snow_sale
LEFT JOIN snow_product USING (product_id)
LEFT JOIN snow_store USING (store_id)
