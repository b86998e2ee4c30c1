SELECT product_id, region_id, p_name,
       'REG-' || lpad(CAST(region_id AS VARCHAR), 3, '0') AS region_label,
       count(*) AS line_count,
       CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(coalesce(CAST(unit_price AS DECIMAL(26, 2)) * qty, 0)) AS DECIMAL(38, 2))
           AS total_value
FROM snow_sale
JOIN snow_product USING (product_id)
JOIN snow_store USING (store_id)
JOIN snow_region USING (region_id)
GROUP BY product_id, region_id, p_name
