SELECT sale_id, strftime(full_date, '%Y-%m-%d') AS sale_day, category_name, region_name,
       quantity_sold, line_amount
FROM fact_sales
JOIN dim_calendar USING (calendar_id)
JOIN dim_product USING (product_id)
JOIN dim_store USING (store_id)
WHERE sale_id <= 5
ORDER BY sale_id
