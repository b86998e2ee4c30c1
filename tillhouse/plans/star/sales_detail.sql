SELECT sale_id, full_date, category_name, region_name, quantity_sold, unit_price, line_amount
FROM fact_sales
JOIN dim_calendar USING (calendar_id)
JOIN dim_product USING (product_id)
JOIN dim_store USING (store_id)
