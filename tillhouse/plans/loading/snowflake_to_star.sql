SELECT DISTINCT sale_id, strftime(sale_date, '%Y%m%d')::BIGINT AS calendar_id,
       year(sale_date)::INTEGER AS year_no, product_id, store_id,
       s_name AS store_name, r_name AS region_name, qty AS quantity_sold, unit_price,
       0::DECIMAL(5, 2) AS discount_pct, unit_price::DECIMAL(38, 2) * qty AS line_amount
FROM snow_sale
JOIN snow_product USING (product_id)
JOIN snow_store USING (store_id)
JOIN snow_region USING (region_id)
WHERE sale_date IS NOT NULL
