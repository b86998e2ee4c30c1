SELECT f.*, p.* EXCLUDE (product_id), p.product_id IS NOT NULL AS is_listed
FROM fact_sales f LEFT JOIN dim_product p ON p.product_id = f.product_id
