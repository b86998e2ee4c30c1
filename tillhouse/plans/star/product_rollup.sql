SELECT (3 - bit_count(grouping(category_name, subcategory_name, product_id)))::INTEGER AS depth,
       category_name, subcategory_name, product_id,
       sum(line_amount) AS sum_amount,
       count(*) AS cnt_rows,
       sum(quantity_sold::DECIMAL(38, 0) * unit_price - line_amount) AS discount_given,
       count(DISTINCT store_id) AS store_count
FROM fact_sales
JOIN dim_product USING (product_id)
GROUP BY ROLLUP (category_name, subcategory_name, product_id)
HAVING count(*) > 0
