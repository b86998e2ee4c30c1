SELECT store_id, sale_date, count(*) AS line_count, sum(coalesce(qty, 0))::BIGINT AS total_qty,
       sum(coalesce(unit_price::DECIMAL(38, 2) * qty, 0)) AS total_value
FROM (SELECT DISTINCT * FROM snow_sale)
LEFT JOIN snow_product USING (product_id)
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
