SELECT sum(qty)::BIGINT AS total_qty
FROM snow_sale
JOIN snow_product USING (product_id)
JOIN snow_store USING (store_id)
JOIN snow_region USING (region_id)
WHERE sale_date >= DATE '2019-03-01' AND sale_date < DATE '2019-05-01'
