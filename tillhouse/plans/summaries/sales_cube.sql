SELECT grouping(year_no, category_name, region_name)::INTEGER AS rolled_up,
       year_no, category_name, region_name,
       sum(line_amount) AS sum_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales
JOIN dim_calendar USING (calendar_id)
JOIN dim_product USING (product_id)
JOIN dim_store USING (store_id)
GROUP BY CUBE (year_no, category_name, region_name)
HAVING count(*) > 0
